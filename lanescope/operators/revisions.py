"""Process the change feed of flow revisions. Conflicts are resolved by publication order, never by arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, when

from lanescope.functions.keys import FLOW_KEY, has_digit
from lanescope.functions.measures import (
    SUMMED_AMOUNT_TYPE,
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    to_usd,
)
from lanescope.functions.times import gap_exceeds
from lanescope.operators.cleaning import normalize_flow_keys
from lanescope.operators.materialize import KeySet, materialize
from lanescope.operators.ordering import reduce_by_high_cardinality_key

UPSERT = "upsert"
DELETE_KIND = "delete"
PUBLICATION_ORDER = ("published_at", "revision_id")
LATENESS_THRESHOLD = timedelta(hours=24)

# The state of a flow key. Unrevised keys have nulls in the publication columns, so they sort before any revision.
VERSION_COLUMNS = (*PUBLICATION_ORDER, "deleted", "v", "q")


def is_late() -> Column:
    """Return whether a revision was received more than a day after its publication."""
    return gap_exceeds("published_at", "received_at", LATENESS_THRESHOLD)


def ingestion_status() -> Column:
    """Classify a revision as ``bad_kind`` or ``bad_key`` if it is invalid, and otherwise as ``late`` or ``on_time``."""
    has_key = (
        col("t").isNotNull()
        & col("i").isNotNull()
        & col("j").isNotNull()
        & has_digit("k")
    )
    return (
        when(~col("change_kind").isin(UPSERT, DELETE_KIND), "bad_kind")
        .when(~has_key.eqNullSafe(True), "bad_key")
        .when(is_late(), "late")
        .otherwise("on_time")
    )


def filter_valid_revisions(feed: DataFrame) -> DataFrame:
    """Keep upserts and deletes with a valid flow key and normalize ``k``. Redelivered rows are not deduplicated."""
    return normalize_flow_keys(
        feed.filter(col("change_kind").isin(UPSERT, DELETE_KIND))
    )


def build_initial_versions(
    keyed_flows: DataFrame, *extra_cols: str, shuffle_first: bool = False
) -> DataFrame:
    """Build the initial, unrevised version of each flow key by summing the amounts of its rows.

    Use ``shuffle_first`` for unfiltered flows. It scans the keys twice but uses less memory per task.
    """
    key_cols = [*FLOW_KEY, *extra_cols]
    sum_exprs = {amount_col: F.sum(amount_col) for amount_col in ("v", "q")}

    def sum_with_group_by(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *[expr.alias(name) for name, expr in sum_exprs.items()]
        )

    def sum_with_window(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*key_cols).orderBy(lit(0))
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = [
            expr.over(unbounded_window).alias(name) for name, expr in sum_exprs.items()
        ]
        numbered = df.select(
            *key_cols, *totals, row_number().over(key_window).alias("row_no")
        )
        return numbered.filter(col("row_no") == 1).drop("row_no")

    flows = (
        reduce_by_high_cardinality_key(
            keyed_flows, key_cols, sum_with_window, sum_with_group_by
        )
        if shuffle_first
        else sum_with_group_by(keyed_flows)
    )
    return flows.select(
        *key_cols,
        lit(None).cast("timestamp").alias("published_at"),
        lit(None).cast("long").alias("revision_id"),
        lit(False).alias("deleted"),
        *sum_exprs,
    )


def build_revised_versions(
    valid_revisions: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Convert each valid revision into a version row for its flow key."""
    return valid_revisions.select(
        *FLOW_KEY,
        *extra_cols,
        *PUBLICATION_ORDER,
        (col("change_kind") == DELETE_KIND).alias("deleted"),
        *[col(amount_col).cast(SUMMED_AMOUNT_TYPE) for amount_col in ("v", "q")],
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest published version of each flow key. Partial aggregation limits skew from hot keys."""
    return (
        versions.groupBy(*FLOW_KEY)
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("latest"))
        .select(*FLOW_KEY, "latest.*")
    )


def version_deltas(before: Column, after: Column) -> list[Column]:
    """Return the change in ``flow_count``, value and weight between two versions of a flow key.

    Both arguments are structs of the version columns. A null or deleted version counts as zero.
    """

    def get_measures(version: Column) -> list[Column]:
        amounts = (lit(1), to_usd(version["v"]), version["q"])
        return [
            coalesce(when(~version["deleted"], amount), lit(0)) for amount in amounts
        ]

    changes = zip(
        ("flow_count", VALUE_COLUMN, WEIGHT_COLUMN),
        get_measures(before),
        get_measures(after),
    )
    return [(new - old).alias(name) for name, old, new in changes]


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming versions into the current state, keeping the latest version of each flow key.

    Deleted keys are kept as tombstones so that an older, late-arriving upsert cannot restore them. Unrevised flows
    are only anti-joined against the revised keys, which avoids a shuffle if those keys are small enough to broadcast.
    """
    was_revised = col("revision_id").isNotNull()
    latest_versions = materialize(
        get_latest_versions(current.filter(was_revised).unionByName(incoming))
    )
    return (
        KeySet(latest_versions, FLOW_KEY)
        .exclude(current.filter(~was_revised))
        .unionByName(latest_versions)
    )
