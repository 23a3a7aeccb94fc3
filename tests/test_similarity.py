"""Test similarity joins, column dot products and connected components against brute-force or known results."""

import random
from itertools import combinations

import numpy as np
import pytest

from lanescope.operators.components import connected_components
from lanescope.operators.gram import compute_column_dot_products
from lanescope.operators.similar_sets import _find_candidate_pairs, similar_sets
from lanescope.operators.similar_texts import find_nearest_texts
from tests.support import assert_same_rows, make_df


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_nearest_texts_match_brute_force_search(spark):
    rng = random.Random(7)
    queries, corpus = (
        {"".join(rng.choices("abc ", k=rng.randrange(10))) for _ in range(size)}
        for size in (400, 60)
    )
    queries.add("x" + "long " * 200)
    corpus.add("long " * 200 + "y")
    nearest = {
        text: min((edit_distance(text, candidate), candidate) for candidate in corpus)
        for text in queries
    }
    expected = [
        (text, candidate, distance)
        for text, (distance, candidate) in nearest.items()
        if distance <= 2
    ]
    assert 0 < len(expected) < len(queries)
    input_dfs = (
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (queries, corpus)
    )
    assert_same_rows(find_nearest_texts(*input_dfs, max_edits=2), expected)


@pytest.mark.parametrize("percent", [55, 80])
def test_similar_sets_include_duplicates_and_pairs_at_threshold(
    spark, many_partitions, percent
):
    rng = random.Random(11)
    sets = [
        {1},
        {1},
        {1, 2},
        {1, 2, 3},
        {1, 2, 3, 4},
        {1, 2, 3, 4, 5},
        *[set(range(100, 120))] * 210,
    ]
    sets += [set(rng.sample(range(100, 122), rng.randrange(12, 22))) for _ in range(30)]
    # For each set size, add a pair that barely meets the Jaccard threshold and differs in its least frequent items.
    for size in range(3, 90):
        items = range(1000 * size, 1001 * size)
        sets += [set(items), set(items[size * (100 - percent) // 100 :])]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    assert_same_rows(
        similar_sets(make_df(spark, "id long, item int", rows), "id", percent), expected
    )


def test_small_vocabulary_yields_few_candidates_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr("lanescope.operators.similar_sets.SETS_PER_TILE", 4)
    rng = random.Random(23)
    sets = [set(rng.sample(range(40), rng.randint(7, 17))) for _ in range(2000)]
    sets += [items ^ set(rng.sample(range(40), 2)) for items in sets[:200]]
    pairs = combinations(enumerate(sets), 2)
    expected = {
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
    }
    df = make_df(
        spark,
        "kind long, item int",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    candidates = _find_candidate_pairs(
        df.selectExpr("kind", "xxhash64(item) AS token"), 80
    ).collect()
    assert (
        len(expected) > 100
        and expected <= {row[:2] for row in candidates}
        and len(candidates) < 1000
    )


def test_column_dot_products_match_dense_gram_matrix(spark, many_partitions):
    rng = np.random.default_rng(13)
    matrix = rng.integers(1, 9, (300, 6)) * (
        rng.random((300, 6)) < [0.9, 0.5, 0.3, 0.05, 0.01, 0.01]
    )
    entries = [
        (int(row), f"c{column}", int(matrix[row, column]))
        for row, column in zip(*matrix.nonzero())
    ]
    overlaps = np.sign(matrix).T @ np.sign(matrix)
    gram = matrix.T @ matrix
    expected = [
        (f"c{a}", f"c{b}", overlaps[a, b], float(gram[a, b]))
        for a, b in zip(*np.triu(overlaps).nonzero())
    ]
    entries_df = make_df(spark, "line int, name string, amount long", entries)
    assert_same_rows(
        compute_column_dot_products(entries_df, ["line"], "name", "amount"), expected
    )


def test_connected_components_handles_long_chain_star_cycle_and_self_loop(spark):
    chain = random.Random(17).sample(range(1000), 1000)
    star = [(1050, leaf) for leaf in range(1000, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, *cycle, (3000, 3000)]
    expected = {(node, node // 1000 * 1000) for edge in edges for node in edge}
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )
