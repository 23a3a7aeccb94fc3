"""Diff a new trade release against the stored flows, and load it.

A release replaces entire slices. A slice is all the flows reported by one exporter for one year.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when

from lanescope.catalog import job
from lanescope.functions.keys import FLOW_KEY
from lanescope.functions.measures import totals
from lanescope.operators.cleaning import convert_units, normalize_flow_keys
from lanescope.operators.materialize import KeySet, materialize
from lanescope.sources.deliveries import validate_trade_lines, delivered_flows
from lanescope.sources.flow_store import DEFAULT_EXPORTER_BUCKETS, FlowStore
from lanescope.sources.tables import read_table
from lanescope.sources.workspace import resolve_output_dir

SLICE_KEY = ["t", "i"]


def read_release(trade_lines: DataFrame) -> DataFrame:
    """Return a delivery's valid flows for all years, materialized so that they are parsed only once."""
    return materialize(
        delivered_flows(validate_trade_lines(trade_lines)).select(*FLOW_KEY, "v", "q")
    )


def compare_release(stored_flows: DataFrame, release: DataFrame) -> DataFrame:
    """Return the flow keys that the release adds, removes or changes within its slices, with old and new totals.

    Both sides are unioned and aggregated together, which needs only one shuffle, unlike two aggregations and a join.
    """
    old_flows = normalize_flow_keys(KeySet(release, SLICE_KEY).keep(stored_flows))
    combined = old_flows.withColumn("side", lit("old")).unionByName(
        release.withColumn("side", lit("new"))
    )
    sums = {
        f"{side}_{measure}": F.sum(when(col("side") == side, col(measure)))
        for side in ("old", "new")
        for measure in ("v", "q")
    }
    amounts_match = sums["old_v"].eqNullSafe(sums["new_v"]) & sums["old_q"].eqNullSafe(
        sums["new_q"]
    )
    change_kind = (
        when(bool_and(col("side") == "new"), "added")
        .when(bool_and(col("side") == "old"), "removed")
        .when(~amounts_match, "changed")
    )
    comparison = combined.groupBy(*FLOW_KEY).agg(
        change_kind.alias("change_kind"),
        *[sum_expr.alias(name) for name, sum_expr in sums.items()],
    )
    return comparison.filter(col("change_kind").isNotNull())


def replace_slices(store: FlowStore, release: DataFrame) -> None:
    """Overwrite the release's slices in the store in a single commit, rewriting only the affected partitions."""
    new_flows = release.withColumn("replaced", lit(True))
    store.update(
        release,
        lambda stored_flows: KeySet(release, SLICE_KEY)
        .exclude(stored_flows)
        .unionByName(new_flows),
    )


@job
def release_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what a delivered release would add, remove and change in the stored flows, without applying it."""
    release = read_release(read_table(spark, data_dir, "trade_lines"))
    return compare_release(read_table(spark, data_dir, "trade_flows"), release)


@job
def reload_delivered_slices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_EXPORTER_BUCKETS,
) -> DataFrame:
    """Load a release into the flow store, replacing only the year/exporter slices it covers, and return slice totals."""
    store = FlowStore(spark, f"{resolve_output_dir(spark, output)}/flow_store", buckets)
    if not store.exists():
        store.create(
            read_table(spark, data_dir, "trade_flows").withColumn(
                "replaced", lit(False)
            )
        )
    replace_slices(store, read_release(read_table(spark, data_dir, "trade_lines")))
    by_slice = convert_units(store.read()).groupBy(*SLICE_KEY)
    return by_slice.agg(
        bool_or("replaced").alias("replaced"), count("*").alias("row_count"), *totals()
    )
