"""Tests for row numbers, running totals and medians when one group spans many partitions."""

import random
import statistics
from itertools import accumulate

import pytest

from lanescope.catalog import get_all_jobs
from lanescope.operators.ordering import (
    BLOCK_COL,
    MAX_ROWS_PER_GROUP_KEY,
    compute_exact_medians,
    add_row_numbers,
    add_group_running_totals,
    sort_into_blocks,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_spec_query

pytestmark = pytest.mark.usefixtures("many_partitions")

rng = random.Random(5)
SCHEMA = "key string, amount long"
ROWS = [
    *[("copies", 7)] * 1000,
    *[("even", rng.randrange(-50, 500)) for _ in range(1000)],
    *[("odd", rng.randrange(10_000)) for _ in range(801)],
    *[(f"small {rng.randrange(60)}", rng.randrange(9)) for _ in range(200)],
]
SORTED_AMOUNTS_BY_KEY = {
    key: sorted(amount for row_key, amount in ROWS if row_key == key)
    for key in {key for key, _ in ROWS}
}


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, ROWS).repartition(8)


def test_rows_are_numbered_in_order_with_nulls_first(spark, rows):
    numbered_df = add_row_numbers(
        rows.union(make_df(spark, SCHEMA, [(None, 1)])), ["key", "amount"]
    )
    assert_same_rows(
        numbered_df,
        [
            (*row, row_number)
            for row_number, row in enumerate([(None, 1), *sorted(ROWS)], 1)
        ],
    )


def test_duplicate_rows_are_distributed_across_blocks(rows):
    block_sizes = [
        size
        for _, size in collect_sorted_rows(
            sort_into_blocks(rows, ["key", "amount"]).groupBy(BLOCK_COL).count()
        )
    ]
    assert max(block_sizes) < len(ROWS) / 4


def test_running_totals_continue_across_blocks(rows):
    expected = [
        (key, amount, row_number, running_total, sum(amounts))
        for key, amounts in SORTED_AMOUNTS_BY_KEY.items()
        for row_number, (amount, running_total) in enumerate(
            zip(amounts, accumulate(amounts)), 1
        )
    ]
    assert_same_rows(
        add_group_running_totals(rows, ["key"], ["amount"], "amount"), expected
    )


@pytest.mark.parametrize("max_group_rows", ["0", "100", "10000"])
def test_medians_are_exact_for_small_and_large_groups(rows, configure, max_group_rows):
    configure(MAX_ROWS_PER_GROUP_KEY, max_group_rows)
    expected = [
        (key, float(statistics.median(amounts)))
        for key, amounts in SORTED_AMOUNTS_BY_KEY.items()
    ]
    assert_same_rows(compute_exact_medians(rows, ["key"], "amount"), expected)


def test_medians_are_exact_when_quantile_sketch_is_lossy(spark):
    group_sizes = [2499, 2500, 2501, 9000, 150_000, 150_001]
    numbers_df = spark.range(0, max(group_sizes), 1, 3).selectExpr(
        "id", f"explode(array{tuple(group_sizes)}) AS rows"
    )
    squares_df = numbers_df.filter("id < rows").selectExpr(
        "rows", "pow(id * 7919 % rows, 2) AS amount"
    )
    expected = [
        (size, float(statistics.median(n * n for n in range(size))))
        for size in group_sizes
    ]
    assert_same_rows(compute_exact_medians(squares_df, ["rows"], "amount"), expected)


@pytest.mark.parametrize(
    "name", ["flow_version_history", "unit_value_outliers", "imputed_exposure_weight"]
)
def test_job_results_are_unchanged_when_hot_keys_are_split(
    spark, awkward_dir, configure, name
):
    configure(MAX_ROWS_PER_GROUP_KEY, "50")
    assert_same_rows(
        get_all_jobs()[name](spark, awkward_dir), run_spec_query(awkward_dir, name)
    )


def test_empty_input_returns_empty_results(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert add_row_numbers(empty_df, ["amount"]).count() == 0
    assert (
        add_group_running_totals(empty_df, ["key"], ["amount"], "amount").count() == 0
    )
    assert compute_exact_medians(empty_df, ["key"], "amount").count() == 0
