"""Streaming jobs that screen incoming trade files using the same transformations as the batch reports."""

from pyspark.sql import DataFrame, SparkSession

from lanescope.catalog import job
from lanescope.operators.cleaning import filter_year
from lanescope.operators.exposure import aggregate_by_good
from lanescope.plans.reports import build_subset_report, build_summary_report
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR
from lanescope.sources.workspace import resolve_output_dir
from lanescope.streaming.runner import (
    Stream,
    checkpoint_path,
    write_aggregate_snapshot,
    read_stream,
)


def append_matches(
    raw_flows: DataFrame, screening: Screening, output: str, year: int = REPORT_YEAR
) -> Stream:
    """Append the year's matches to ``subset`` under ``output``. The file sink's log ensures exactly-once writes."""
    spark = raw_flows.sparkSession
    path = f"{output}/subset"
    matches = screening.index.match(screening.clean(filter_year(raw_flows, year)))
    subset = build_subset_report(matches).drop("match_side", "matched_country_iso3")
    writer = subset.writeStream.format("parquet").option("path", path)
    reader = spark.read.schema(subset.schema)
    return Stream(
        spark, writer, checkpoint_path(output, "subset"), lambda: reader.parquet(path)
    )


def track_importer_summary(
    raw_flows: DataFrame, screening: Screening, output: str
) -> Stream:
    """Maintain the ``summary`` table under ``output``. The streaming state holds one sum per year, member and good."""
    totals_by_good = aggregate_by_good(
        screening.index.match(screening.clean(raw_flows, screening.into_members)), "t"
    )
    return write_aggregate_snapshot(
        totals_by_good, output, "summary", lambda df: build_summary_report(df, "t")
    )


@job
def stream_trade_subset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Screen incoming trade files and append each match to the output directory exactly once."""
    flows = read_stream(spark, data_dir, "trade_flows")
    return append_matches(
        flows, Screening.of(spark, data_dir), resolve_output_dir(spark, output), year
    ).catch_up()


@job
def stream_importer_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each member's yearly exposure and top good as flows arrive, including late data for earlier years."""
    flows = read_stream(spark, data_dir, "trade_flows")
    return track_importer_summary(
        flows, Screening.of(spark, data_dir), resolve_output_dir(spark, output)
    ).catch_up()
