"""Test substring deduplication against a Python reference that indexes every word n-gram."""

import random
import re
from itertools import groupby

import pytest

from lanescope.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import (
    assert_same_multiset,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)


def reference_substring_dedup(rows, size):
    def extract_ngrams(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        tokens = re.findall(r"\S+\s*", text or "", re.ASCII)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__contains__)
            if is_removed
        ]
        deduped = re.match(r"\s*", text or "", re.ASCII)[0] + "".join(
            t for n, t in enumerate(tokens) if n not in removed
        )
        yield doc_id, len(tokens), len(removed), [
            (run[0], run[-1] + 1) for run in runs
        ], deduped


@pytest.mark.parametrize("size", [1, 13, 50])
def test_deduplication_matches_reference(spark, many_blocks, size):
    rng = random.Random(size)
    passages = [
        prose(n, length)
        for n, length in enumerate([size - 1, size, size + 1, 60, 120] * 3)
    ]

    def make_random_text():
        parts = [
            rng.choice([*passages, prose(rng.randrange(10**6), 30)])
            for _ in range(rng.randint(1, 4))
        ]
        return (
            rng.choice(["", "\n"])
            + rng.choice([" ", "\n\n"]).join(parts)
            + rng.choice(["", " \t"])
        )

    rows = make_edge_case_documents() + [
        (rng.randrange(400), make_random_text()) for _ in range(200)
    ]
    assert_same_multiset(
        remove_repeated_passages(documents(spark, rows), size),
        reference_substring_dedup(rows, size),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")], [(1, "a b c a b c"), (2, "A B C")]]
)
def test_corpus_without_shared_passages_is_unchanged(spark, rows):
    deduped_df = remove_repeated_passages(documents(spark, rows), 3)
    assert_same_multiset(
        deduped_df.select("doc_id", "n_removed", "text"),
        [(doc_id, 0, text or "") for doc_id, text in rows],
    )
