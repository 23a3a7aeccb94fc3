"""Materialized exposure tables: backfilled by year and refreshed incrementally when flows are revised."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lanescope.catalog import job
from lanescope.functions.keys import FLOW_KEY
from lanescope.functions.measures import VALUE_COLUMN, WEIGHT_COLUMN
from lanescope.operators.cleaning import (
    convert_units,
    filter_year,
    normalize_flow_keys,
    get_distinct_years,
)
from lanescope.operators.countries import join_trade_countries
from lanescope.operators.exposure import EXPOSURE_KEY, aggregate_exposure
from lanescope.operators.materialize import KeySet, materialize
from lanescope.operators.revisions import (
    get_latest_versions,
    build_revised_versions,
    filter_valid_revisions,
)
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR
from lanescope.sources.flow_store import FlowStore
from lanescope.sources.stored_table import StoredTable
from lanescope.sources.workspace import resolve_output_dir

YEARS_PER_PASS = 5


def finished_years(table: StoredTable) -> list[int]:
    """Return the years marked as complete in the exposure table, including years with no matches."""
    return table.note("finished_years", [])


def materialize_years(
    table: StoredTable, screening: Screening, years: Iterable[int]
) -> None:
    """Compute and overwrite the given years in one pass, committing their rows and completion markers atomically."""
    years = list(years)
    exposure = aggregate_exposure(
        screening.matched_imports().filter(col("t").isin(years)), "t"
    )
    completed_years = sorted({*finished_years(table), *years})
    table.replace_partitions(
        exposure, [(year,) for year in years], finished_years=completed_years
    )


def backfill(
    table: StoredTable, screening: Screening, years_per_pass: int = YEARS_PER_PASS
) -> list[int]:
    """Materialize all pending trade years and return them. An interruption loses at most one pass."""
    completed_years = finished_years(table)
    pending_years = [
        year
        for year in get_distinct_years(screening.tables["trade_flows"])
        if year not in completed_years
    ]
    for start in range(0, len(pending_years), years_per_pass):
        materialize_years(
            table, screening, pending_years[start : start + years_per_pass]
        )
    return pending_years


def upsert_revisions(
    version_store: FlowStore, screening: Screening, year: int
) -> DataFrame:
    """Upsert the revisions that affect exposure into ``version_store``, and return those revisions."""
    valid_revisions = filter_valid_revisions(
        filter_year(screening.tables["flow_revisions"], year)
    )
    incoming_revisions = materialize(
        get_latest_versions(
            build_revised_versions(screening.bearing_on_exposure(valid_revisions))
        )
    )
    if version_store.exists():
        version_store.update(
            incoming_revisions,
            lambda existing: get_latest_versions(
                existing.unionByName(incoming_revisions)
            ),
        )
    else:
        version_store.create(incoming_revisions)
    return incoming_revisions


def refreshed_exposure(
    stored_exposure: DataFrame,
    incoming_revisions: DataFrame,
    latest_versions: DataFrame,
    screening: Screening,
    year: int,
) -> DataFrame:
    """Return the stored exposure with the incoming revisions applied.

    ``latest_versions`` holds the latest version of each revised flow across this and all earlier batches. Only country
    pairs with an incoming revision are recomputed. They are rebuilt from flows and versions rather than from deltas,
    so the refresh is idempotent. The flows and rules must be the same ones that produced the stored rows.
    """
    affected_pairs = KeySet(
        join_trade_countries(incoming_revisions, screening.country_codes),
        ["importer_iso3", "exporter_iso3"],
    )
    affected_versions = affected_pairs.keep(
        join_trade_countries(latest_versions, screening.country_codes)
    )
    flows = affected_pairs.keep(
        screening.bearing_on_exposure(normalize_flow_keys(screening.raw_flows(year)))
    )
    upserts = affected_versions.filter(~col("deleted")).select(*flows.columns)
    merged_flows = convert_units(
        KeySet(affected_versions, FLOW_KEY).exclude(flows).unionByName(upserts)
    )
    return affected_pairs.exclude(stored_exposure).unionByName(
        aggregate_exposure(screening.index.match(merged_flows))
    )


def compare_exposure(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two exposure tables, returning the old and new amounts and a change ``status`` per row."""
    old = old.withColumnsRenamed(
        {VALUE_COLUMN: f"old_{VALUE_COLUMN}", WEIGHT_COLUMN: f"old_{WEIGHT_COLUMN}"}
    )
    is_unchanged = (col(VALUE_COLUMN) == col(f"old_{VALUE_COLUMN}")) & (
        col(WEIGHT_COLUMN) == col(f"old_{WEIGHT_COLUMN}")
    )
    status = (
        when(col(f"old_{VALUE_COLUMN}").isNull(), "added")
        .when(col(VALUE_COLUMN).isNull(), "removed")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return new.join(old, list(EXPOSURE_KEY), "full").withColumn("status", status)


@job
def backfill_exposure_years(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years_per_pass: int = YEARS_PER_PASS,
) -> DataFrame:
    """Backfill the exposure table for every trade year, skipping completed years when resuming."""
    table = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output)}/yearly_exposure",
        partition_by=["t"],
    )
    screening = Screening.of(spark, data_dir)
    backfill(table, screening, years_per_pass)
    if not table.exists():
        # With no trade years the backfill writes nothing, so create an empty table with the expected schema.
        materialize_years(table, screening, [])
    return table.read()


@job
def refresh_exposure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Apply revisions to a year's stored exposure and compare the result with the unrevised figures."""
    output = resolve_output_dir(spark, output)
    unrevised_table = StoredTable(spark, f"{output}/unrevised_exposure_{year}")
    current_table = StoredTable(spark, f"{output}/exposure_{year}")
    screening = Screening.of(spark, data_dir)
    if not unrevised_table.exists():
        unrevised_table.overwrite(screening.exposure(year))
    version_store = FlowStore(spark, f"{output}/revised_flows_{year}")
    incoming_revisions = upsert_revisions(version_store, screening, year)
    base_table = current_table if current_table.exists() else unrevised_table
    current_table.overwrite(
        refreshed_exposure(
            base_table.read(), incoming_revisions, version_store.read(), screening, year
        )
    )
    return compare_exposure(unrevised_table.read(), current_table.read())
