"""Load deliveries into stored tables and quarantine malformed lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanescope.catalog import job
from lanescope.concurrency import run_concurrently
from lanescope.operators.cleaning import filter_year
from lanescope.operators.materialize import broadcast_if_small, materialize
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR
from lanescope.sources import deliveries
from lanescope.sources.stored_table import StoredTable
from lanescope.sources.tables import read_table, replace_table
from lanescope.sources.workspace import resolve_output_dir


def load_new_files(table: StoredTable, trade_lines: DataFrame, year: int) -> None:
    """Append the flows for ``year``, skipping files already loaded for that year."""
    if table.exists():
        loaded_files = filter_year(table.read(), year).select("file_name").distinct()
        trade_lines = trade_lines.join(
            broadcast_if_small(loaded_files), "file_name", "left_anti"
        )
    table.append(
        filter_year(
            deliveries.delivered_flows(deliveries.validate_trade_lines(trade_lines)),
            year,
        )
    )


@job
def load_trade_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Load the year's flows from delivered trade files into a typed table. Reloading a file is a no-op."""
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/delivered_flows")
    load_new_files(table, read_table(spark, data_dir, "trade_lines"), year)
    return table.read()


@job
def quarantine_trade_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed trade lines with their rejection reasons, so they can be returned to the provider."""
    rejected_lines = deliveries.get_rejected_lines(
        deliveries.validate_trade_lines(read_table(spark, data_dir, "trade_lines"))
    )
    return replace_table(
        rejected_lines, f"{resolve_output_dir(spark, output)}/quarantined_lines"
    )


@job
def load_lookup_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the delivered country, risk-list and mapping files as typed tables, and return every parsed field."""
    output = resolve_output_dir(spark, output)
    is_lookup_file = col("file_name").isin(*deliveries.LOOKUP_FILES.values())
    records = materialize(
        deliveries.parse_lookup_records(
            read_table(spark, data_dir, "lookup_lines").filter(is_lookup_file)
        )
    )
    tables = deliveries.split_lookup_tables(records)
    run_concurrently(
        spark,
        [
            partial(replace_table, table, f"{output}/{name}")
            for name, table in tables.items()
        ],
    )
    return deliveries.explode_lookup_fields(records)


@job
def clean_trade_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write flows for screening, partitioned by year, with code keys, both ISO3 codes, and amounts in USD and tons."""
    return replace_table(
        Screening.of(spark, data_dir).flows(),
        f"{resolve_output_dir(spark, output)}/clean_flows",
        ["t"],
    )
