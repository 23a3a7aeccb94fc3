"""Ingest the revision feed and monitor its activity."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, month, year

from lanescope.catalog import job
from lanescope.functions.times import gap_exceeds, period_number, utc_date
from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import materialize
from lanescope.operators.revisions import (
    DELETE_KIND,
    UPSERT,
    ingestion_status,
    is_late,
    filter_valid_revisions,
)
from lanescope.operators.rules import filter_outermost_rules
from lanescope.plans.screening import Screening
from lanescope.sources.flow_store import exporter_bucket
from lanescope.sources.stored_table import StoredTable
from lanescope.sources.workspace import resolve_output_dir
from lanescope.streaming.runner import (
    Stream,
    append_batch,
    checkpoint_path,
    upsert_aggregate_partitions,
    read_stream,
)

BURST_GAP = timedelta(minutes=30)


def deduplicate_revisions(feed: DataFrame) -> DataFrame:
    """Drop duplicate revisions, no matter how far apart they arrive.

    State grows by one entry per revision. If files are known to arrive in order of receipt, a watermark on
    ``received_at`` can bound it: duplicates carry the original receipt time, so any that arrive after their state
    has been evicted are dropped as late data.
    """
    return feed.dropDuplicates(["revision_id", "received_at"])


def filter_on_time_revisions(feed: DataFrame) -> DataFrame:
    """Return the valid, on-time revisions, deduplicated."""
    return deduplicate_revisions(filter_valid_revisions(feed).filter(~is_late()))


def ingest_feed(feed: DataFrame, output: str) -> Stream:
    """Append each revision with its ``status`` to the ``accepted`` or ``quarantine`` table under ``output``."""
    spark = feed.sparkSession
    validated_df = deduplicate_revisions(feed).withColumn("status", ingestion_status())
    accepted_table = StoredTable(
        spark, f"{output}/accepted", schema=validated_df.schema
    )
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", schema=validated_df.schema
    )
    is_valid = col("status").isin("on_time", "late")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        append_batch(accepted_table, batch_df.filter(is_valid), batch_id)
        append_batch(quarantine_table, batch_df.filter(~is_valid), batch_id)

    writer = validated_df.writeStream.foreachBatch(write_batch)
    checkpoint = checkpoint_path(output, "accepted")
    return Stream(
        spark,
        writer,
        checkpoint,
        lambda: accepted_table.read().unionByName(quarantine_table.read()),
    )


def track_daily_revisions(feed: DataFrame, screening: Screening, output: str) -> Stream:
    """Maintain ``daily_revisions`` under ``output``: on-time revision counts by publication day and exporter."""
    enriched_df = filter_on_time_revisions(feed).join(
        screening.country_codes.toDF("i", "exporter_iso3"), "i"
    )
    # A revision matches at most one outermost rule, so the left join cannot duplicate rows.
    flagged_df = RuleIndex(filter_outermost_rules(screening.rules)).match(
        enriched_df, "left"
    )
    daily_counts = flagged_df.groupBy(
        utc_date("published_at").alias("published_day"), "exporter_iso3"
    ).agg(
        count_if(col("change_kind") == UPSERT).alias("upsert_count"),
        count_if(col("change_kind") == DELETE_KIND).alias("delete_count"),
        count("hs_code").alias("at_risk_count"),
    )
    year_month = 100 * year("published_day") + month("published_day")
    return upsert_aggregate_partitions(
        daily_counts,
        ["published_day", "exporter_iso3"],
        year_month,
        output,
        "daily_revisions",
    )


def track_bursts(feed: DataFrame, output: str, gap: timedelta = BURST_GAP) -> Stream:
    """Maintain ``bursts`` under ``output``: each exporter's revisions, sessionized with an inactivity ``gap``.

    A session window would send all revisions of a high-volume exporter to one task. Instead, they are pre-aggregated
    into tumbling windows (slots) of length ``gap``. A slot cannot contain a longer gap, so bursts can be derived from
    the slot aggregates alone.
    """
    slots = (
        filter_on_time_revisions(feed)
        .groupBy("i", period_number("published_at", gap).alias("slot"))
        .agg(
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
            count("*").alias("revision_count"),
            F.min("t").alias("earliest_year"),
            F.max("t").alias("latest_year"),
        )
    )
    return upsert_aggregate_partitions(
        slots,
        ["i", "slot"],
        exporter_bucket(),
        output,
        "bursts",
        partial(_merge_slots_into_bursts, gap=gap),
    )


def _merge_slots_into_bursts(slots: DataFrame, gap: timedelta) -> DataFrame:
    exporter_window = Window.partitionBy("i").orderBy("slot")
    starts_new_burst = gap_exceeds(
        lag("last_published_at").over(exporter_window), "first_published_at", gap
    )
    return (
        slots.withColumn("follows_pause", starts_new_burst)
        .withColumn("burst", count_if("follows_pause").over(exporter_window))
        .groupBy("i", "burst")
        .agg(
            F.min("first_published_at").alias("first_published_at"),
            F.max("last_published_at").alias("last_published_at"),
            F.sum("revision_count").alias("revision_count"),
            F.min("earliest_year").alias("earliest_year"),
            F.max("latest_year").alias("latest_year"),
        )
        .drop("burst")
    )


@job
def stream_revision_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the revision feed: drop duplicates, quarantine invalid revisions and flag late ones."""
    stream = ingest_feed(
        read_stream(spark, data_dir, "flow_revisions"),
        resolve_output_dir(spark, output),
    )
    return stream.catch_up().select("revision_id", "published_at", "status")


@job
def stream_daily_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count revisions per day and exporter, including how many affect listed goods."""
    feed = read_stream(spark, data_dir, "flow_revisions")
    return track_daily_revisions(
        feed, Screening.of(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()


@job
def stream_revision_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each exporter's revisions into bursts, so that reports can be rerun once a submission is complete."""
    return track_bursts(
        read_stream(spark, data_dir, "flow_revisions"),
        resolve_output_dir(spark, output),
    ).catch_up()
