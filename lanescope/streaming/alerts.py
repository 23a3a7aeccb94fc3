"""Alerts for listed products that a member country imports from a given origin for the first time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import VALUE_COLUMN
from lanescope.operators.cleaning import convert_units
from lanescope.operators.materialize import KeySet, materialize
from lanescope.operators.revisions import UPSERT, filter_valid_revisions
from lanescope.plans.screening import Screening
from lanescope.sources.stored_table import StoredTable
from lanescope.sources.workspace import resolve_output_dir
from lanescope.streaming.runner import (
    Stream,
    checkpoint_path,
    append_batch_with_compaction,
    read_stream,
)

# The non-key columns of an alert. The first two determine which observation is the earliest.
_OBSERVATION_COLUMNS = ("received_at", "revision_id", "t", VALUE_COLUMN)


def get_earliest_observations(observations: DataFrame) -> DataFrame:
    """Return the earliest observation for each lane."""
    return (
        observations.groupBy(*LANE_KEY)
        .agg(F.min(struct(*_OBSERVATION_COLUMNS)).alias("first"))
        .select(*LANE_KEY, "first.*")
    )


def build_new_alerts(
    observations: DataFrame, traded_lanes: DataFrame, logged_alerts: DataFrame
) -> DataFrame:
    """Build a batch's alert log entries: one per lane with no trade history and no earlier logged observation.

    The large tables are first filtered to the batch's lanes, so they are scanned but not shuffled.
    """
    earliest_in_batch = materialize(get_earliest_observations(observations))
    batch_lanes = KeySet(earliest_in_batch, LANE_KEY)
    existing_alerts = get_earliest_observations(batch_lanes.keep(logged_alerts))
    previous_alert = col("alerted")
    return (
        earliest_in_batch.join(
            batch_lanes.keep(traded_lanes), list(LANE_KEY), "left_anti"
        )
        .join(
            existing_alerts.select(
                *LANE_KEY, struct(*_OBSERVATION_COLUMNS).alias("alerted")
            ),
            list(LANE_KEY),
            "left",
        )
        .filter(
            previous_alert.isNull() | (struct(*_OBSERVATION_COLUMNS) < previous_alert)
        )
        .select(
            *LANE_KEY,
            *_OBSERVATION_COLUMNS,
            previous_alert.isNotNull().alias("is_correction"),
        )
    )


def watch_for_new_lanes(feed: DataFrame, screening: Screening, output: str) -> Stream:
    """Append one alert per new lane to the ``alerts`` table under ``output``.

    An earlier observation that arrives in a later batch is logged with ``is_correction``, not as a second alert.
    """
    upserts = filter_valid_revisions(feed).filter(
        (col("change_kind") == UPSERT) & (col("v") > 0)
    )
    observations = convert_units(screening.bearing_on_exposure(upserts)).select(
        *LANE_KEY, *_OBSERVATION_COLUMNS
    )
    traded_lanes = materialize(screening.imports_at_risk().select(*LANE_KEY).distinct())
    schema = observations.withColumn("is_correction", lit(False)).schema
    alert_log = StoredTable(feed.sparkSession, f"{output}/alerts", schema=schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_with_compaction(
            alert_log,
            build_new_alerts(batch_df, traded_lanes, alert_log.read()),
            batch_id,
        )

    writer = observations.writeStream.foreachBatch(write_batch)
    return Stream(
        feed.sparkSession,
        writer,
        checkpoint_path(output, "alerts"),
        lambda: get_earliest_observations(alert_log.read()),
    )


@job
def stream_new_lane_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert a member country's authority when the feed first shows it importing a listed product from a new origin."""
    feed = read_stream(spark, data_dir, "flow_revisions")
    alerts = watch_for_new_lanes(
        feed, Screening.of(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()
    return alerts.select(*LANE_KEY, "revision_id", "received_at", "t", VALUE_COLUMN)
