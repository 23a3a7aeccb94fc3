"""Quality filtering by weak supervision, using only Spark built-in functions.

Each rule is a labelling function that votes good or bad, or abstains. No single rule is decisive:
expectation-maximisation estimates each rule's accuracy on good and bad documents from the agreement between rules
(Dawid and Skene, 1979), and the weighted votes give the probability that a document is good. No labels are needed.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lanescope.llm.corpus import text_hash, select_texts, exclude_documents
from lanescope.llm.expressions import bind_once
from lanescope.operators.materialize import (
    materialize_as_parquet,
    with_columns_evaluated_once,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is it for a as on "
    "der die das und ist nicht mit von zu den ein für "
    "le la les de des du et un une que qui en "
    "el los las del y por con para se no"
).split()

# The model is fitted on one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates on the columns of :func:`compute_text_signals`. The rule abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "punctuation", "n_marks < 0.1 * word_chars", "n_marks > 0.2 * word_chars"
    ),
    QualityRule(
        "bare_marks", "n_bare_marks < 0.05 * n_words", "n_bare_marks > 0.2 * n_words"
    ),
    QualityRule(
        "capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.4 * word_chars"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations < 0.03 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.35 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    QualityRule(
        "stop_words", "n_stop_words >= 3", "n_stop_words < 2 AND n_words >= 50"
    ),
    QualityRule(
        "sentence_ends",
        "n_ended_lines > 0.5 * n_lines",
        "n_ended_lines < 0.1 * n_lines AND n_lines >= 5",
    ),
    QualityRule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
)


def compute_text_signals(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the counts used by the rules. All counts are 0 for a null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_marks`` counts characters that are not
    letters, digits or whitespace, and ``n_bare_marks`` words made up entirely of ASCII punctuation. ``n_dup_lines``
    counts duplicates of earlier lines, ``n_repeat_words`` the words covered by trigrams that occur more than once,
    and ``n_stop_words`` distinct stop words.
    """
    tokenized_df = with_columns_evaluated_once(
        select_texts(docs),
        words=_extract_matches(r"\S+"),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        marks=array_join(_extract_matches(r"[^a-z\s\p{L}\p{M}\p{N}]+"), ""),
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": length(regexp_replace("marks", "[^#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_ngrams(col("words"), 3),
        "n_lines": size("lines"),
        "n_ended_lines": size(F.filter("lines", _ends_sentence)),
        "n_marks": length("marks"),
        "n_bare_marks": size(_extract_matches(r"\p{Punct}(?<!\S\S)\p{Punct}*+(?!\S)")),
        "n_exclamations": length(regexp_replace("marks", "[^!]+", "")),
        "n_capitals": length(array_join(_extract_matches(r"\p{Lu}+"), "")),
        "n_stop_words": size(
            array_intersect("words", split(lit(" ".join(stop_words)), " "))
        ),
    }
    return tokenized_df.select(
        "doc_id",
        text_hash(),
        *[count.cast("long").alias(name) for name, count in signals.items()],
    )


def _extract_matches(pattern: str) -> Column:
    return regexp_extract_all("text", lit(pattern), 0)


def _ends_sentence(line: Column) -> Column:
    return right(rtrim(line), lit(2)).rlike(r"""[.!?"'”。]\s*$""")


def _count_words_in_repeated_ngrams(words: Column, n: int) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting longs is much cheaper than sorting strings, so only n-grams that share a hash are compared as text.
    """

    def pack_hash_and_start(start: Column) -> Column:
        return (
            shiftleft(xxhash64(*[words[start + offset] for offset in range(n)]), 32)
            + start
        )

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, n), " ").alias("phrase"),
            start.alias("start"),
        )

    keys = transform(sequence(lit(0), size(words) - n), pack_hash_and_start)
    candidates = _filter_duplicates_by_key(keys, lambda key: shiftright(key, 32))
    repeated = _filter_duplicates_by_key(
        transform(candidates, key_to_ngram), lambda ngram: ngram["phrase"]
    )
    covered_positions = flatten(
        transform(
            repeated, lambda ngram: sequence(ngram["start"], ngram["start"] + n - 1)
        )
    )
    return when(size(words) > n, size(array_distinct(covered_positions))).otherwise(0)


def _filter_duplicates_by_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. The key must be a prefix of the elements' sort order."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (key(x) == key(get(ordered, i - 1)))
            | (key(x) == key(get(ordered, i + 1))),
        )

    return bind_once(sort_array(elements), keep_adjacent_duplicates)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the class prior for good documents and each rule's accuracy on good and bad ones."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, a mapping from vote to its log-likelihood ratio of good versus bad."""
        return [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds())
        for rule_index, weights in enumerate(self.evidence()):
            log_odds += (
                when(votes[rule_index] == GOOD, weights[GOOD])
                .when(votes[rule_index] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


# Initial estimates: most documents are good, and a rule rarely flags a good one but catches half of the bad ones.
_FIRST_GOOD_SHARE = 0.8
_FIRST_ON_GOOD = 0.99
_FIRST_ON_BAD = 0.5
# The initial estimates also act as a prior with this pseudo-count, which stabilizes the fit on a tiny corpus.
_PRIOR_WEIGHT = 10
# Estimates are clamped to this range so that any vote can be outweighed and neither class collapses to zero.
_LEAST_ESTIMATE, _GREATEST_ESTIMATE = 0.1, 0.99


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, iterations: int = 50
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count of each vote pattern."""
    model = LabelModel(
        _FIRST_GOOD_SHARE, (_FIRST_ON_GOOD,) * n_rules, (_FIRST_ON_BAD,) * n_rules
    )
    sorted_patterns = sorted(pattern_counts.items())
    for _ in range(iterations):
        rule_weights, good_counts, bad_counts = model.evidence(), {}, {}
        for votes, count in sorted_patterns:
            log_odds = model.prior_log_odds() + sum(
                weights[vote] for weights, vote in zip(rule_weights, votes)
            )
            good_counts[votes] = count / (1 + math.exp(-log_odds))
            bad_counts[votes] = count - good_counts[votes]
        on_good = [
            _estimate_accuracy(good_counts, i, GOOD, _FIRST_ON_GOOD)
            for i in range(n_rules)
        ]
        # A rule may end up uninformative, but this lower bound keeps its votes from favouring the opposite class.
        on_bad = [
            max(_estimate_accuracy(bad_counts, i, BAD, _FIRST_ON_BAD), 1 - on_good[i])
            for i in range(n_rules)
        ]
        good_share = _smoothed_proportion(
            sum(good_counts.values()), sum(pattern_counts.values()), _FIRST_GOOD_SHARE
        )
        model = LabelModel(good_share, tuple(on_good), tuple(on_bad))
    return model


def _estimate_accuracy(
    counts: Mapping[tuple[int, ...], float],
    rule_index: int,
    correct_vote: int,
    prior: float,
) -> float:
    n_correct = sum(
        count for votes, count in counts.items() if votes[rule_index] == correct_vote
    )
    n_voted = sum(
        count for votes, count in counts.items() if votes[rule_index] != ABSTAIN
    )
    return _smoothed_proportion(n_correct, n_voted, prior)


def _smoothed_proportion(count: float, total: float, prior: float) -> float:
    proportion = (count + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)
    return min(max(proportion, _LEAST_ESTIMATE), _GREATEST_ESTIMATE)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the :func:`compute_text_signals` columns plus ``base_failed``, ``kept``, ``p_good`` and ``votes``.

    The model is fitted on the votes of all rows, including duplicates. ``base_failed`` flags documents that are too
    short or too repetitive regardless of their votes, including null and empty texts. Any other document is ``kept``
    if ``p_good`` is at least ``min_probability``. IDs do not affect scoring, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    signals_df = materialize_as_parquet(compute_text_signals(docs, stop_words))
    votes_df = with_columns_evaluated_once(
        signals_df, votes=array(*[rule.vote() for rule in rules])
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    scored_df = votes_df.withColumns(
        {
            "base_failed": (col("n_words") < min_words) | too_repetitive,
            "p_good": fit_label_model(pattern_counts, len(rules)).probability(
                col("votes")
            ),
        }
    )
    passes_filter = ~col("base_failed") & (col("p_good") >= min_probability)
    return scored_df.select(
        *signals_df.columns,
        "base_failed",
        passes_filter.alias("kept"),
        "p_good",
        "votes",
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, preserving all columns."""
    return exclude_documents(docs, score_quality(docs, **options).filter(~col("kept")))
