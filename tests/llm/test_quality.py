"""Test quality signals against a Python reference, and the label model against known accuracies and held-out labels."""

import random
from collections import Counter

import pytest

from lanescope.llm.quality import (
    BAD,
    GOOD,
    QualityRule,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from lanescope.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.made_up import (
    assert_same_multiset,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)

SIGNAL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "#",
        "<é>",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        "\u00a0",
    ]
    rows = (
        make_edge_case_documents()
        + [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
        + [(200, "a a a a")]
    )
    scored_df = score_quality(documents(spark, rows))
    assert_same_multiset(
        scored_df.select(*SIGNAL_COLUMNS),
        [reference_quality_signals(*row) for row in rows],
    )
    assert scored_df.filter(
        "base_failed AND kept OR kept IS NULL OR p_good NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_true_rule_accuracies():
    rng = random.Random(0)
    accuracy_on_good = (0.95, 0.9, 0.7, 0.85, 0.6)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.7, 0.9)
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


def test_keeps_documents_with_one_bad_vote_and_rejects_those_with_several(spark):
    # The low-quality samples are generated by corrupting clean text.
    bad_texts = [
        prose(1).upper().replace(" ", "!! "),
        prose(2).replace(" ", "$$$ "),
        prose(3).title().replace(" ", " | "),
    ]
    unpunctuated = prose(4).replace(". ", "\n").rstrip(".")
    rows = [
        *enumerate(bad_texts * 3),
        (50, unpunctuated),
        *((n, prose(n)) for n in range(100, 160)),
    ]
    scored_by_id = {
        row.doc_id: row for row in score_quality(documents(spark, rows)).collect()
    }
    assert scored_by_id[50].votes.count(BAD) == 1
    assert {doc_id for doc_id, row in scored_by_id.items() if not row.kept} == set(
        range(9)
    )


def test_filter_preserves_clean_documents_and_all_columns(spark):
    docs_df = documents(
        spark,
        [(n % 40 or None, prose(n, 50 + 7 * n)) for n in range(60)]
        + [(1, "too short")],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 60


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        (row.quality, row.kept)
        for row in labelled_df.filter("NOT base_failed").collect()
    )
    assert confusion[1, True] >= 99 * confusion[1, False] and confusion[
        0, False
    ] >= max(20, 19 * confusion[0, True])


def test_accepts_custom_rule_on_empty_input_and_rejects_empty_rule_list(spark):
    assert (
        score_quality(
            documents(spark, []), [QualityRule("long", "n_words > 99", "n_words < 9")]
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        score_quality(documents(spark, []), [])
