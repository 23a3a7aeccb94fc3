"""Tests for the signature tree and Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanescope.llm import ragged
from lanescope.llm.jaccard_join import (
    _SimilarityJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from lanescope.llm.signature_tree import SignatureTree
from tests.llm.made_up import (
    assert_same_multiset,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
)


def shingles(text, size):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, percent):
    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j])
    ]


def reference_clusters(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    labels, degrees = list(range(len(rows))), [0] * len(rows)
    for i, j in brute_force_similar_pairs(sets, percent):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        (row[0], len(sets[n]), min(ids_by_label[labels[n]], default=None), degrees[n])
        for n, row in enumerate(rows)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def corpus():
    """Build a corpus with a multi-tile cluster, small clusters, a chain, duplicates, templates and a shared passage."""
    rng = random.Random(5)
    chain_words = prose(1, 400).split()
    texts = [
        apply_random_edits(rng, prose(0, 70), rng.randint(0, 5)) for _ in range(350)
    ]
    texts += [
        apply_random_edits(rng, prose(n % 30 + 10, 4 + n % 30 * 9), rng.randint(0, 4))
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 7)]
    texts += [prose(2), prose(2).upper(), prose(2).replace(" ", "\n ")] * 10
    texts += [f"{prose(3, 60)} {prose(n, n % 25)}" for n in range(100, 160)]
    texts += [f"{prose(4 + n % 2, 50)} {prose(n, n % 9)}" for n in range(200, 290)]
    ids = rng.sample(range(5000), len(texts))
    return [*zip(ids, texts), *make_edge_case_documents()]


def tree_of(sets):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = ragged.lengths_to_parent_indices(sizes), np.array(
        [token for token_set in sets for token in token_set]
    )
    return SignatureTree(
        sizes, tokens, (np.empty(0, dtype=int), np.empty(0, dtype=int))
    )


def collect_similar_pairs(tree, percent):
    return sorted(
        tuple(sorted(pair))
        for left, right in tree.similar_pairs(percent)
        for pair in zip(left, right)
    )


@pytest.mark.parametrize("percent", [30, 50, 85, 100])
def test_tree_finds_each_similar_pair_once_despite_bit_collisions(percent):
    rng = random.Random(percent)
    bases = [rng.sample(range(3000), rng.randint(1, 60)) for _ in range(90)]
    sets = [
        {base[0], *(token for token in base if rng.random() < 0.92)}
        for base in rng.choices(bases, k=600)
    ]
    assert (
        collect_similar_pairs(tree_of(sets), percent)
        == brute_force_similar_pairs(sets, percent)
        != []
    )


def test_tree_prunes_most_pairs_that_only_share_a_passage():
    sets = [
        {*range(40), *range(1000 * (n // 2 + 1), 1000 * (n // 2 + 1) + 20 + n // 2)}
        for n in range(1000)
    ]
    tree = tree_of(sets)
    assert collect_similar_pairs(tree, 85) == [(n, n + 1) for n in range(0, 1000, 2)]
    assert tree.pairs_visited < 1000 * 999 / 2 / 4


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 60)])
def test_clusters_and_degrees_match_brute_force(spark, many_blocks, size, percent):
    rows = corpus()
    assert_same_multiset(
        near_duplicate_groups(documents(spark, rows), size, percent),
        reference_clusters(rows, size, percent),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    rows = [
        (4, " ".join(words)),
        (2, " ".join(words[:17])),
        (3, " ".join(words[4:])),
        (1, " ".join(words)),
    ]
    assert_same_multiset(similar_pairs(documents(spark, rows), 1, 85), [(1, 2)])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    near_duplicate = prose(1, 200).replace("the", "a", 1)
    expected = [
        (1, near_duplicate),
        (3, prose(3)),
        (3, prose(4)),
        (5, prose(5)),
        (None, prose(6)),
        (7, None),
        (8, ""),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (2, prose(1, 200)),
            (3, prose(3)),
            (None, prose(5)),
            (None, prose(6)),
            (8, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_multiset(deduplicated.select("doc_id", "text"), expected)


def test_deduplication_matches_brute_force_when_core_pairs_are_skipped(spark):
    rows = list(enumerate(text for _, text in corpus()))
    representative_ids = {
        (component,) for _, _, component, _ in reference_clusters(rows, 2, 85)
    }
    assert_same_multiset(
        drop_near_duplicates(documents(spark, rows), 2, 85).select("doc_id"),
        representative_ids,
    )


def test_deduplicating_large_cluster_compares_few_pairs(spark):
    words = prose(1, 300).split()
    deleted_positions = random.Random(1).sample(list(combinations(range(300), 2)), 3000)
    rows = [
        (n, " ".join(words[:a] + words[a + 1 : b] + words[b + 1 :]))
        for n, (a, b) in enumerate(deleted_positions)
    ]

    def count_task_pairs(tiles, _):
        first_size, *other_sizes = (len(members) for members in tiles["members"])
        intra_tile_pairs = (
            first_size * (first_size - 1) // 2
            if tiles["low"][0] == tiles["high"][0]
            else 0
        )
        return pa.table(
            {
                "pairs": [
                    first_size * other_sizes[0] if other_sizes else intra_tile_pairs
                ]
            }
        )

    pair_counts = _SimilarityJoin(
        documents(spark, rows), 5, 80, every_link=False
    ).compare(count_task_pairs, "pairs long")
    assert sum(pairs for (pairs,) in pair_counts.collect()) < 3000 * 2999 / 2 / 5


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
