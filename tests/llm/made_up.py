"""Synthetic documents for the corpus tests. All text, including any personal data, is fictitious."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Input column names that collide with the operators' internal columns. Some are filled with nulls.
COLLIDING_COLUMNS = (
    "row block shard slot size count words lines marks spans votes kept node digest prefix tokens ids lot place "
    "n_words n_tokens text_hash row_no _block _position _source docs keys fingerprints first is_first"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, length: int = 80) -> str:
    """Generate ``length`` words of seeded random text, mixing pseudo-words with English stop words."""
    rng, words = random.Random(seed), []
    for i in range(length):
        word = "".join(rng.choices(_SYLLABLES, k=3))
        word = rng.choice("the of and to in with that".split()) if i % 3 == 1 else word
        words.append(
            word.capitalize()
            if i % 10 == 0
            else word + "." * (i % 10 == 9 or i == length - 1)
        )
    return " ".join(words)


def split_words(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER if lower else {}))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate IDs and rows, and whitespace variants."""
    return [
        (9001, None),
        (9002, ""),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (9004, "Word"),
        (9005, "word"),
        (9006, "ÉCOLE école\u00a0no break\x1cfile 😀 😀 \0 end"),
        (None, prose(9007)),
        (None, None),
        (9008, prose(9007)),
        (9009, prose(9009)),
        (9009, prose(9009)),
        (9009, prose(9010)),
        (-(2**63), prose(9010)),
        (2**63 - 1, prose(9011).replace(" ", "\r\n")),
        (9012, prose(9012, 40_000)),
        (9013, "la " * 5_000),
        (9014, "x" * 50_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    extra_cols = [
        lit(None if i % 3 else "extra").cast("string").alias(name)
        for i, name in enumerate(COLLIDING_COLUMNS)
    ]
    df = make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return df.select(
        *extra_cols[:2], "text", "doc_id", lit(1).alias("odd.name"), *extra_cols[2:]
    )


def assert_same_multiset(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal ignoring order, comparing arrays and structs as tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    actual_counts = Counter(map(to_hashable, actual.collect()))
    expected_counts = Counter(map(to_hashable, expected))
    assert (
        [str(row)[:300] for row in actual_counts - expected_counts]
        == [str(row)[:300] for row in expected_counts - actual_counts]
        == []
    )
