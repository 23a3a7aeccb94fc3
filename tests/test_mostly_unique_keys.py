"""Tests for jobs that reduce all flows by a high-cardinality key: partition sizes, hot keys and edge cases."""

from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from lanescope.analytics.flow_quality import duplicate_flow_keys
from lanescope.maintenance.revised_flows import merge_flow_revisions, merge_revisions
from lanescope.operators.ordering import (
    MAX_ROWS_PER_GROUP_KEY,
    reduce_by_high_cardinality_key,
)
from lanescope.sources.tables import read_table
from tests.support import assert_same_rows, run_spec_query, write_tables

ONE = Decimal(1)
TWO = Decimal(2)
HUGE = Decimal("999999999999999.999")

# Synthetic test data, including malformed product codes.
EDGE_CASE_FLOWS = [
    (2024, 1, 2, "610910", ONE, None),
    (2024, 1, 2, "6109.10", ONE, None),
    (2024, 1, 2, "61091000", None, ONE),
    (2024, 1, 2, "610910", -TWO, TWO),
    (2024, 1, 2, "610910", -TWO, ONE),
    (2024, 2, 1, "610910", TWO, None),
    *[(2024, 1, 2, "0901", None, None), (2023, 1, 2, "0901", HUGE, ONE)] * 2,
    *[
        (None, 1, 2, "0901", ONE, ONE),
        (2024, None, 2, "0901", ONE, ONE),
        (2024, 1, None, "0901", ONE, ONE),
    ]
    * 2,
    *[(2024, 1, 2, code, ONE, ONE) for code in (None, "", "none")] * 2,
]


@pytest.fixture(
    params=["1000", "2", "0"], ids=["no hot key", "some hot keys", "only hot keys"]
)
def hot_keys(request, configure):
    """Vary the hot-key threshold so the same rows take the regular path, the hot-key path or a mix of both."""
    configure(MAX_ROWS_PER_GROUP_KEY, request.param)


@pytest.mark.parametrize("keys", [50_000, 100_000])
def test_partitions_stay_bounded_as_input_grows_and_exclude_hot_keys(
    spark, configure, monkeypatch, keys
):
    monkeypatch.setattr("lanescope.operators.ordering.ROWS_PER_TASK", 2000)
    configure(MAX_ROWS_PER_GROUP_KEY, "1000")
    df = spark.range(keys + 30_000).selectExpr(
        f"CASE WHEN id < {keys} THEN id WHEN id % 2 = 0 THEN -1 END AS key"
    )
    result_df = reduce_by_high_cardinality_key(
        df,
        ["key"],
        in_one_task=lambda partitioned_df: partitioned_df.withColumn(
            "task", spark_partition_id()
        ),
        in_parts=lambda hot_df: hot_df.withColumn("task", lit(None)),
    )
    partition_sizes = dict(result_df.groupBy("task").count().collect())
    assert sum(partition_sizes.values()) == keys + 30_000
    assert 30_000 <= partition_sizes.pop(None) < 30_200
    assert max(partition_sizes.values()) < 2300


def test_initial_merge_uses_one_shuffle_and_no_hash_aggregate(
    spark, awkward_dir, capsys
):
    stub_table = SimpleNamespace(
        exists=lambda: False, create=lambda rows: rows.explain()
    )
    merge_revisions(
        stub_table,
        *[
            read_table(spark, awkward_dir, name)
            for name in ("flow_revisions", "trade_flows")
        ],
    )
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_merge_sums_duplicates_preserves_null_sums_and_drops_missing_keys(
    spark, tmp_path, hot_keys
):
    data_dir = write_tables(
        tmp_path, {"trade_flows": EDGE_CASE_FLOWS, "flow_revisions": []}, files=2
    )
    expected = [
        (2024, 1, 2, "610910", -2, 4, None),
        (2024, 2, 1, "610910", 2, None, None),
        (2024, 1, 2, "0901", None, None, None),
        (2023, 1, 2, "0901", 2 * HUGE, 2, None),
    ]
    assert_same_rows(merge_flow_revisions(spark, data_dir), expected)


def test_merge_applies_revisions_to_hot_keys(spark, awkward_dir, configure):
    configure(MAX_ROWS_PER_GROUP_KEY, "2")
    assert_same_rows(
        merge_flow_revisions(spark, awkward_dir),
        run_spec_query(awkward_dir, "merge_flow_revisions"),
    )


def test_duplicate_detection_uses_one_shuffle_and_one_sort(spark, awkward_dir, capsys):
    duplicate_flow_keys(spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert (
        "Aggregate" not in plan and plan.count("Exchange") == plan.count("Sort [") == 1
    )


def test_duplicate_detection_treats_null_values_as_equal_and_ignores_missing_keys(
    spark, tmp_path, hot_keys
):
    expected = [
        (2024, 1, 2, "610910", 5, 4, -2000, 1000),
        (2024, 1, 2, "0901", 2, 1, None, None),
        (2023, 1, 2, "0901", 2, 1, 1000 * HUGE, 1000 * HUGE),
    ]
    assert_same_rows(
        duplicate_flow_keys(
            spark, write_tables(tmp_path, {"trade_flows": EDGE_CASE_FLOWS}, files=2)
        ),
        expected,
    )


def test_empty_input_returns_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"trade_flows": [], "flow_revisions": []})
    assert_same_rows(merge_flow_revisions(spark, data_dir), [])
    assert_same_rows(duplicate_flow_keys(spark, data_dir), [])
