"""End-to-end pipeline that screens one year of flows in a single pass and writes the nine CSV reports."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lanescope.catalog import job
from lanescope.concurrency import run_concurrently
from lanescope.functions.measures import VALUE_COLUMN, WEIGHT_COLUMN, ranking_order
from lanescope.operators.blocs import roll_up_blocs, summarize_blocs, select_top_goods
from lanescope.operators.countries import get_listed_origins, unresolved_countries
from lanescope.operators.exposure import (
    flag_exporter_group,
    aggregate_by_good,
    aggregate_exposure,
)
from lanescope.operators.materialize import materialize, materialize_and_count
from lanescope.plans.guards import mapped_goods, require_non_empty_stages
from lanescope.plans.reports import (
    SUBSET_ORDER,
    exposure_order,
    build_subset_report,
    build_summary_report,
)
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR, TOP_GOODS
from lanescope.sources import deliveries
from lanescope.sources.csv_reports import (
    read_report_csv,
    read_report_lines,
    write_report_csv,
)
from lanescope.sources.schemas import SCHEMAS
from lanescope.sources.tables import TableFolder, create_preset_tables, read_input_table
from lanescope.sources.text_lines import read_lines, read_unnumbered_lines
from lanescope.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A report DataFrame, with amounts still numeric, and the sort order to apply on write."""

    rows: DataFrame
    order: Sequence[Column | str]


def build_reports(
    screening: Screening, year: int = REPORT_YEAR, top: int = TOP_GOODS
) -> dict[str, Report]:
    """Build all reports, keyed by name, in one scan of the flows. Raises ``EmptyStageError`` if a stage is empty."""
    matches_df = materialize(screening.matches(year))
    exposure_df, exposure_count = materialize_and_count(
        aggregate_exposure(screening.into_members(matches_df))
    )
    # Non-empty exposure implies that all four stages have rows, so check them only to report which one failed.
    if not exposure_count:
        require_non_empty_stages(
            origins=get_listed_origins(screening.listed),
            mapped_goods=mapped_goods(screening),
            subset=matches_df,
            scoped_matches=exposure_df,
        )
    reports = {
        "subset": Report(build_subset_report(matches_df), SUBSET_ORDER),
        "by_origin": Report(
            flag_exporter_group(exposure_df, screening.tables["bloc_members"]),
            exposure_order(),
        ),
        "summary": Report(build_summary_report(exposure_df), ["importer_iso3"]),
    }
    bloc_exposure_df = materialize(roll_up_blocs(exposure_df, screening.membership))
    good_totals_df = materialize(aggregate_by_good(bloc_exposure_df))
    for bloc in screening.blocs:
        name = f"{bloc.lower()}_bloc"
        bloc_filter = col("importer_iso3") == bloc
        # Ranking needs a single partition. This is safe because a bloc has at most one row per listed good.
        bloc_goods_df = good_totals_df.filter(bloc_filter).coalesce(1)
        top_goods_df = select_top_goods(bloc_goods_df, top).select(
            "good", VALUE_COLUMN, WEIGHT_COLUMN
        )
        reports[name] = Report(bloc_exposure_df.filter(bloc_filter), exposure_order())
        reports[f"{name}_summary"] = Report(
            summarize_blocs(bloc_goods_df, [bloc]), ["importer_iso3"]
        )
        reports[f"{name}_top_products"] = Report(top_goods_df, ranking_order("good"))
    return reports


def warn_of_unresolved_countries(screening: Screening) -> None:
    """Log a warning for each unresolved country on the risk list, since its trade is missing from the reports."""
    for country, row_count in unresolved_countries(screening.listed).toLocalIterator():
        log.warning(
            "No ISO3 code for the listed country %r (%d flagged rows)",
            country,
            row_count,
        )


def publish_reports(
    screening: Screening, output: str, year: int = REPORT_YEAR, top: int = TOP_GOODS
) -> dict[str, Report]:
    """Write each report to its own directory under ``output``, overwriting existing data, and return the reports.

    Nothing is written if a stage is empty.
    """
    spark = screening.tables["trade_flows"].sparkSession
    reports, _ = run_concurrently(
        spark,
        [
            partial(build_reports, screening, year, top),
            partial(warn_of_unresolved_countries, screening),
        ],
    )
    run_concurrently(
        spark,
        [
            partial(write_report_csv, *report, f"{output}/{name}")
            for name, report in reports.items()
        ],
    )
    return reports


def read_inputs(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    validate: bool = False,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Read input tables from a mapping of table name to path. Aliases and bloc members default to the presets.

    With ``validate``, the flows and the three lookup tables are parsed as raw CSV deliveries and malformed lines are
    dropped. Otherwise, ``multi_line`` allows line breaks inside quoted fields of the flows.
    """
    tables = create_preset_tables(spark)
    for name, path in input_paths.items():
        if validate and name == "trade_flows":
            tables[name] = _parse_trade_flows(read_unnumbered_lines(spark, path))
        elif validate and name in deliveries.LOOKUP_FILES:
            tables[name] = deliveries.build_lookup_table(
                deliveries.parse_lookup_records(read_lines(spark, path)), name
            )
        else:
            tables[name] = read_input_table(spark, path, name, multi_line)
    return tables


def publish_from_paths(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    output: str,
    year: int = REPORT_YEAR,
    top: int = TOP_GOODS,
    validate: bool = False,
    multi_line: bool = False,
    **choices,
) -> dict[str, Report]:
    """Read the input files and publish all reports. ``choices`` are passed to :class:`Screening` as options."""
    return publish_reports(
        Screening(read_inputs(spark, input_paths, validate, multi_line), **choices),
        output,
        year,
        top,
    )


def _parse_trade_flows(trade_lines_df: DataFrame) -> DataFrame:
    return deliveries.delivered_flows(
        deliveries.validate_trade_lines(trade_lines_df)
    ).select(*SCHEMAS["trade_flows"].names)


@job
def report_bundle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write all nine CSV reports from the stored tables and read back their lines."""
    output = resolve_output_dir(spark, output)
    return read_report_lines(
        spark, output, publish_reports(Screening.of(spark, data_dir), output, year)
    )


@job
def reports_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write all nine CSV reports from a raw delivery and read back the published importer summary."""
    stored_tables = TableFolder(spark, data_dir)
    tables = {
        "trade_flows": _parse_trade_flows(stored_tables["trade_lines"]),
        **deliveries.split_lookup_tables(
            materialize(deliveries.parse_lookup_records(stored_tables["lookup_lines"]))
        ),
        "alias_overrides": stored_tables["alias_overrides"],
        "bloc_members": stored_tables["bloc_members"],
    }
    output = resolve_output_dir(spark, output)
    summary_report = publish_reports(Screening(tables), output, year)["summary"]
    return read_report_csv(spark, f"{output}/summary", summary_report.rows.columns)


@job
def export_importer_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write matched flows as CSV partitioned by importer, one extract per member's authority, and read them back."""
    screening = Screening.of(spark, data_dir)
    subset_df = build_subset_report(materialize(screening.matched_imports(year)))
    path = f"{resolve_output_dir(spark, output)}/extracts"
    write_report_csv(subset_df, SUBSET_ORDER, path, folder_per="importer_iso3")
    written_df = read_report_csv(spark, path, subset_df.columns)
    return written_df.select(
        "importer_iso3",
        "exporter_iso3",
        "k",
        "good",
        "hs_code",
        VALUE_COLUMN,
        WEIGHT_COLUMN,
    )
