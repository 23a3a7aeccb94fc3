"""Tests for winnowing-based decontamination, using a brute-force n-gram lookup as the reference."""

import random
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from lanescope.llm.decontamination import drop_contaminated, find_contamination, winnow
from lanescope.llm.words import TokenizedTexts
from lanescope.operators.materialize import MAX_BROADCAST_BYTES_KEY
from tests.llm.made_up import (
    assert_same_multiset,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)
from tests.support import make_df

BENCHMARK_SCHEMA = "item_id long, text string, words string"


def split(text):
    return split_words(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_contamination(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        yield doc_id, len(words), len(hit_positions), [
            (run[0], run[-1] + 1) for run in runs
        ], sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_contamination_matches_brute_force(spark, configure, may_broadcast):
    if not may_broadcast:
        configure(MAX_BROADCAST_BYTES_KEY, "0")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(may_broadcast)
    items = [(n, prose(n, n)) for n in range(1, 25)] + [
        (n, " ".join(rng.choices("xy", k=14))) for n in (100, 101)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (None, prose(32, 12)),
        (9, prose(33, 15)),
        (34, prose(20, 20)),
        (35, "La " * 11),
    ]

    def sample_excerpt():
        words = split(rng.choice(items)[1])
        start = rng.choice([0, 0, 1, 3])
        return (
            rng.choice([" ", ", ", "_\n"])
            .join(words[start : start + rng.choice([9, 10, 11, 30])])
            .upper()
        )

    rows = [
        (n, f"{sample_excerpt()} {prose(1000 + n, n % 3)} {sample_excerpt()}")
        for n in range(200)
    ] + make_edge_case_documents()
    rows += [(n, " ".join(rng.choices("xy", k=200))) for n in (None, 1)]
    actual = find_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    ).drop("text_hash")
    assert_same_multiset(actual, reference_contamination(rows, items, 10))


def test_repeated_passage_shared_by_many_items_reports_all_item_ids(spark):
    """Guard against a join explosion: joining every hit to every item would produce 660 million rows."""
    instructions = prose(0, 20)
    items = [(n, f"{instructions} {prose(n, 3)}") for n in range(1, 3001)]
    rows = [(n, f"{instructions} " * 2000) for n in range(10)]
    actual = find_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    ).drop("text_hash")
    item_ids = sorted(str(item_id) for item_id, _ in items)
    assert_same_multiset(
        actual, [(n, 40_000, 40_000, [(0, 40_000)], item_ids) for n in range(10)]
    )


def test_winnowing_keeps_fewer_than_half_of_the_windows():
    words = TokenizedTexts(pa.array([prose(0, 5000)]))
    _, fingerprints, first, last = winnow(words, words.hashes(), 10)
    assert len(fingerprints) < 0.45 * 5000 and (last - first - 8).sum() == 5000 - 9


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, prose(1)), (None, prose(2)), (2, None), (2, None)]
    docs = documents(spark, [*clean_rows, (1, prose(3)), (None, prose(3))])
    decontaminated = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(7, prose(3, 12))])
    )
    assert decontaminated.columns == docs.columns
    assert_same_multiset(decontaminated.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    actual = find_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
    ).drop("text_hash")
    assert_same_multiset(actual, reference_contamination(rows, items, 10))
