"""Tests for matching lanes against watchlists, covering shuffle volume and code prefixes of every length."""

import pytest

from lanescope.analytics.watchlists import compile_watchlists, flag_lanes
from lanescope.operators.matching import RuleIndex
from tests.support import assert_same_rows, make_df

LANES_SCHEMA = "exporter_iso3 string, importer_iso3 string, k string, value_usd long"


@pytest.fixture
def index(spark):
    """Return a RuleIndex for a risk list with a single rule."""
    return RuleIndex(
        make_df(spark, "origin_iso3 string, hs_code string", [("AAA", "09")])
    )


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by all exchanges in a physical plan executed without AQE."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_product_is_not_shuffled_once_per_prefix(spark, index, configure, monkeypatch):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    captured = []
    monkeypatch.setattr(
        "lanescope.analytics.watchlists.broadcast_if_small",
        lambda df: captured.append(df) or df,
    )
    lanes_df = make_df(
        spark, LANES_SCHEMA, [("AAA", "BBB", f"61{i:04d}", 1) for i in range(10_000)]
    )
    flag_lanes(
        lanes_df,
        index,
        compile_watchlists(make_df(spark, "watch_rules", [(1, "AAA", None, "6109")])),
    )
    (hits_df,) = captured
    assert len(hits_df.collect()) == 100
    assert (
        10_000
        <= count_shuffled_rows(hits_df._jdf.queryExecution().executedPlan())
        < 31_000
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_overlapping_prefixes_count_each_watchlist_once(
    spark, index, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    prefixes = ["610910"[:length] for length in range(1, 7)]
    rules = [(len(code), "AAA", None, code) for code in prefixes] + [
        (7, "AAA", None, code) for code in prefixes[1:] * 2
    ]
    # Deliberately malformed rules that must not match any lane.
    rules += [
        (8, None, None, "61"),
        (8, "aaa", None, "61"),
        (8, "AAA", None, None),
        (8, "AAA", None, "none"),
    ]
    expected_flags = {
        "6": (False, 1, "6"),
        "61": (False, 3, "61"),
        "610": (False, 4, "610"),
        "6109": (False, 5, "6109"),
        "610910": (False, 7, "610910"),
        "610911": (False, 6, "61091"),
        "610920": (False, 5, "6109"),
        "610810": (False, 4, "610"),
        "620910": (False, 1, "6"),
        "090111": (True, 0, None),
    }
    exports = [("AAA", k) for k in (*expected_flags, "710910", "", None)] + [
        ("CCC", "610910"),
        (None, "610910"),
    ]
    lanes_df = make_df(
        spark, LANES_SCHEMA, [(exporter, "BBB", k, 1) for exporter, k in exports]
    )
    hits_df = flag_lanes(
        lanes_df, index, compile_watchlists(make_df(spark, "watch_rules", rules))
    )
    assert_same_rows(
        hits_df, [("AAA", "BBB", k, 1, *flags) for k, flags in expected_flags.items()]
    )


def test_empty_watchlists_flag_only_risk_list_matches(spark, index):
    lanes_df = make_df(
        spark, LANES_SCHEMA, [("AAA", "BBB", "090111", 1), ("AAA", "BBB", "610910", 1)]
    )
    hits_df = flag_lanes(
        lanes_df, index, compile_watchlists(make_df(spark, "watch_rules", []))
    )
    assert_same_rows(hits_df, [("AAA", "BBB", "090111", 1, True, 0, None)])
