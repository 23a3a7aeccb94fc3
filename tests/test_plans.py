"""Tests for the physical plans of queries that process every flow."""

import math

import pytest

from lanescope import Screening
from lanescope.analytics.watchlists import (
    aggregate_by_code_prefix,
    aggregate_by_watchlist,
)
from lanescope.catalog import get_all_jobs
from lanescope.models.weights import missing_weight_model, aggregate_price_history
from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import (
    MAX_BROADCAST_BYTES_KEY,
    broadcast_if_small,
    materialize,
)
from lanescope.plans.reports import importer_summary
from tests.support import assert_same_rows, run_spec_query


def explain_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_matching_avoids_shuffle_and_pushes_down_year_filter(
    spark, sample_dir, capsys, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = explain_plan(
        Screening.of(spark, sample_dir)
        .matched_imports(2024)
        .select("good", "value_usd"),
        capsys,
    )
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    (scan,) = [line for line in plan.splitlines() if "trade_flows" in line]
    assert "EqualTo(t,2024)" in scan and "q:decimal" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "importer_summary",
        "flows_touching_origins",
        "flow_attrition",
        "exposure_cube",
        "union_matches",
    ],
)
def test_flows_are_scanned_once_without_nested_loop_joins_or_python_udfs(
    spark, sample_dir, capsys, configure, name
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = explain_plan(get_all_jobs()[name](spark, sample_dir), capsys)
    assert plan.count("trade_flows") == 1
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize(
    "lanes_of",
    [
        lambda spark, data_dir: aggregate_price_history(
            Screening.of(spark, data_dir).flows()
        ),
        missing_weight_model,
    ],
    ids=["past lanes", "current lanes"],
)
def test_weight_model_skips_partial_aggregation_in_scan_stage(
    spark, awkward_dir, capsys, configure, lanes_of
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan_above_scan, _ = explain_plan(lanes_of(spark, awkward_dir), capsys).split(
        "trade_flows"
    )
    downstream_stages, scan_stage = plan_above_scan.rsplit(
        "Exchange hashpartitioning", 1
    )
    assert "Aggregate" in downstream_stages and "Aggregate" not in scan_stage


def test_price_history_splits_skewed_lane_and_counts_all_flows(
    spark, capsys, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    key_exprs = [
        "'AAA' AS exporter_iso3",
        "'BBB' AS importer_iso3",
        "if(id < 2, NULL, '610910') AS k",
    ]
    value_exprs = [
        "2020 + id % 2 AS t",
        "1000 AS value_usd",
        "10 AS weight_metric_tons",
    ]
    history_df = aggregate_price_history(
        materialize(
            spark.range(0, 100_002, numPartitions=8).selectExpr(
                *key_exprs, *value_exprs
            )
        )
    )
    expected = [
        ("AAA", "BBB", k, n, 2020.5, math.log(100), 0.0, n / 4)
        for k, n in ((None, 2), ("610910", 100_000))
    ]
    assert_same_rows(history_df, expected)
    assert "skewed" in explain_plan(history_df, capsys)


@pytest.fixture(
    params=[("1000000", "BroadcastHashJoin"), ("0", "SortMergeJoin(skew=true)")],
    ids=["small", "large"],
)
def join(request, configure):
    """Set the broadcast limit and return the expected join strategy for a hot key: broadcast or skew join."""
    broadcast_limit, expected_join = request.param
    configure("spark.sql.maxMetadataStringLength", "1000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(MAX_BROADCAST_BYTES_KEY, broadcast_limit)
    return expected_join


def test_flagging_single_chapter_flows_uses_broadcast_or_skew_join(spark, capsys, join):
    rules_df = spark.range(1).selectExpr(
        "'AAA' AS origin_iso3", "explode(array('6101', '610100')) AS hs_code"
    )
    flows_df = materialize(
        spark.range(20_000).selectExpr(
            "id", "'AAA' AS exporter_iso3", "concat('610', id % 2, '00') AS k"
        )
    )
    flagged_df = RuleIndex(rules_df).flag(flows_df)
    assert sorted((row.id, row.at_risk) for row in flagged_df.collect()) == [
        (n, n % 2 == 1) for n in range(20_000)
    ]
    assert join in explain_plan(flagged_df, capsys)


def test_rule_shared_by_all_watchlists_uses_broadcast_or_skew_join(
    spark, awkward_dir, capsys, join
):
    flows_df = Screening.of(spark, awkward_dir).imports(2024)
    assert (
        explain_plan(aggregate_by_code_prefix(flows_df), capsys).count("trade_flows")
        == 1
    )

    rules_df = spark.range(20_000).selectExpr(
        "id AS watchlist_id", "'AAA' AS origin_iso3", "'61' AS hs_code"
    )
    totals_df = aggregate_by_watchlist(flows_df, materialize(rules_df))
    assert {row.matched_rules for row in totals_df.collect()} == {1}
    plan = explain_plan(totals_df, capsys)
    assert join in plan
    assert not any(
        fragment in plan
        for fragment in (
            "trade_flows",
            "CartesianProduct",
            "NestedLoopJoin",
            "EvalPython",
        )
    )


def test_only_tables_within_size_limit_are_broadcast(spark, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(MAX_BROADCAST_BYTES_KEY, "10000")
    for text_length, expected_join in (
        (10, "BroadcastHashJoin"),
        (1000, "SortMergeJoin"),
    ):
        lookup_df = spark.range(100).selectExpr(
            "id", f"repeat('x', {text_length}) AS text"
        )
        assert expected_join in explain_plan(
            spark.range(10).join(broadcast_if_small(lookup_df), "id"), capsys
        )


def test_result_is_unchanged_when_broadcast_is_disabled(
    spark, awkward_dir, capsys, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(MAX_BROADCAST_BYTES_KEY, "0")
    summary_df = importer_summary(spark, awkward_dir)
    assert "Broadcast" not in explain_plan(summary_df, capsys)
    assert_same_rows(summary_df, run_spec_query(awkward_dir, "importer_summary"))
