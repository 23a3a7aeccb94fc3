"""Individual screening steps exposed as standalone jobs, for tracing the lineage of published figures.

Steps that produce a lookup table also show how much of the year's trade depends on each entry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanescope.catalog import job
from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    flow_total_aggregates,
)
from lanescope.operators import cleaning, countries, exposure, matching, rules
from lanescope.operators.materialize import materialize
from lanescope.operators.ordering import add_row_numbers
from lanescope.plans.reports import (
    SUBSET_ORDER,
    exposure_order,
    importer_summary,
    build_subset_report,
)
from lanescope.plans.screening import Screening
from lanescope.presets import FORCED_LABOR_FLAGS, REPORT_YEAR
from lanescope.sources import csv_reports
from lanescope.sources.tables import read_table
from lanescope.sources.workspace import resolve_output_dir


def _left_join_totals(
    lookup_df: DataFrame, totals_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join flow count, value and weight totals onto ``lookup_df``, filling nulls with zero."""
    measure_cols = ["flow_count", VALUE_COLUMN, WEIGHT_COLUMN]
    return (
        lookup_df.join(totals_df, list(join_keys), "left")
        .select(*lookup_df.columns, *measure_cols)
        .fillna(0, measure_cols)
    )


def _add_trade_totals(
    lookup_df: DataFrame, lookup_col: str, flows_df: DataFrame, flow_col: str
) -> DataFrame:
    """Aggregate flow count, value and weight by ``flow_col`` and join them to ``lookup_df`` on ``lookup_col``."""
    return _left_join_totals(
        lookup_df,
        flows_df.groupBy(col(flow_col).alias(lookup_col)).agg(*flow_total_aggregates()),
        [lookup_col],
    )


@job
def filter_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Filter the raw flows to one year."""
    return cleaning.filter_year(read_table(spark, data_dir, "trade_flows"), year)


@job
def drop_blank_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw flows whose product code contains no digits."""
    return cleaning.drop_blank_codes(read_table(spark, data_dir, "trade_flows"), "k")


@job
def normalize_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the normalized product code to each raw flow."""
    return cleaning.normalize_code_columns(
        read_table(spark, data_dir, "trade_flows"), code_key="k"
    )


@job
def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw flow amounts to USD and metric tons."""
    return cleaning.convert_units(read_table(spark, data_dir, "trade_flows"))


@job
def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw flows with their amounts formatted for report output."""
    return cleaning.format_amount_columns(
        convert_units(spark, data_dir), [VALUE_COLUMN, WEIGHT_COLUMN]
    )


@job
def attach_trade_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join exporter and importer ISO3 codes to the raw flows, dropping flows with an unknown country."""
    screening = Screening.of(spark, data_dir)
    return countries.join_trade_countries(
        screening.tables["trade_flows"], screening.country_codes
    )


@job
def scope_importers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Filter the year's cleaned flows to member imports."""
    return Screening.of(spark, data_dir).imports(year)


@job
def country_code_lookup(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List each country code with its ISO3 code and export totals, to show which obsolete codes are still in use."""
    screening = Screening.of(spark, data_dir)
    codes_df = countries.build_country_code_lookup(screening.tables["countries"])
    return _add_trade_totals(codes_df, "country_code", screening.flows(year), "i")


@job
def override_aliases(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List each alias after overrides with its country's export totals; zero exports suggest an incorrect override."""
    screening = Screening.of(spark, data_dir)
    return _add_trade_totals(
        screening.aliases.drop("candidate_count"),
        "iso3",
        screening.flows(year),
        "exporter_iso3",
    )


@job
def union_bloc_members(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List each reported bloc's members with their import totals; a member with no imports is missing from reports."""
    screening = Screening.of(spark, data_dir)
    return _add_trade_totals(
        screening.membership, "iso3", screening.imports(year), "importer_iso3"
    )


@job
def filter_flagged_goods(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List flagged risk list rows with export totals for their country and good, counting each flow once."""
    screening = Screening.of(spark, data_dir)
    outermost_rules_df = rules.flag_outermost_rules(screening.rules, "good").filter(
        "is_outermost"
    )
    matches_df = matching.RuleIndex(outermost_rules_df).match(screening.flows(year))
    totals_df = matches_df.groupBy(
        col("origin_iso3").alias("country_iso3"), "good"
    ).agg(*flow_total_aggregates())
    return _left_join_totals(
        screening.listed.drop("country_norm"), totals_df, ["country_iso3", "good"]
    )


@job
def listed_origins(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List the origins on the risk list with their total exports."""
    screening = Screening.of(spark, data_dir)
    return _add_trade_totals(
        countries.get_listed_origins(screening.listed),
        "iso3",
        screening.flows(year),
        "exporter_iso3",
    )


@job
def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop watchlist rules that are missing an origin or a code."""
    return cleaning.drop_incomplete_rows(
        read_table(spark, data_dir, "watch_rules"), "origin_iso3", "hs_code"
    )


@job
def normalize_name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the normalized good name to each watchlist rule."""
    return cleaning.normalize_name_columns(
        read_table(spark, data_dir, "watch_rules"), good_norm="good"
    )


@job
def expand_risk_rules(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Expand flagged listings to one row per product code, with match totals that reconcile to the subset report."""
    screening = Screening.of(spark, data_dir)
    expanded_df = screening.rules_of(
        screening.flagged(screening.lookup("risk_list"))
    ).select("country", *rules.RULE_KEY)
    return _left_join_totals(
        expanded_df,
        screening.matches(year).groupBy(*rules.RULE_KEY).agg(*flow_total_aggregates()),
        rules.RULE_KEY,
    )


@job
def distinct_risk_rules(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List each distinct rule with its matched member import totals, which reconcile to the by-origin report."""
    screening = Screening.of(spark, data_dir)
    import_totals_df = (
        screening.matched_imports(year)
        .groupBy(*rules.RULE_KEY)
        .agg(*flow_total_aggregates())
    )
    return _left_join_totals(screening.rules, import_totals_df, rules.RULE_KEY)


@job
def prefix_join(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Join the year's cleaned flows to every distinct rule they match."""
    return Screening.of(spark, data_dir).matches(year)


@job
def annotate_matches(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Annotate each match with the side of the flow and the country that matched."""
    return matching.annotate_matches(prefix_join(spark, data_dir, year)).drop(
        "origin_iso3"
    )


@job
def project_report_columns(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the rows and columns of the subset report, unsorted."""
    return build_subset_report(prefix_join(spark, data_dir, year))


@job
def union_matches(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Union the matches for each individual flag to show which flag produced each match."""
    rules_by_flag = {
        flag: Screening.of(spark, data_dir, flags=[flag]).rules
        for flag in FORCED_LABOR_FLAGS
    }
    return matching.union_matches(
        Screening.of(spark, data_dir).flows(year), rules_by_flag
    )


@job
def order_subset(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Add row numbers in report order to the members' subset rows, which feed the importer extracts."""
    return add_row_numbers(
        build_subset_report(
            materialize(Screening.of(spark, data_dir).matched_imports(year))
        ),
        SUBSET_ORDER,
    )


@job
def sum_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate matched member imports by importer, exporter, good and rule code."""
    return Screening.of(spark, data_dir).exposure(year)


@job
def flag_exporter_group(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, group: str = "EFTA"
) -> DataFrame:
    """Flag exposure rows whose exporter belongs to the given group."""
    screening = Screening.of(spark, data_dir)
    return exposure.flag_exporter_group(
        screening.exposure(year), screening.tables["bloc_members"], group
    )


@job
def order_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Add row numbers in report order to the exposure rows."""
    return add_row_numbers(sum_exposure(spark, data_dir, year), exposure_order())


@job
def importer_good_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate each member's exposure by good."""
    return exposure.aggregate_by_good(
        Screening.of(spark, data_dir).matched_imports(year)
    )


@job
def importer_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each member's total exposure."""
    return importer_summary(spark, data_dir, year).drop("top_good", "top_value_usd")


@job
def top_good_per_importer(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the good with the highest exposure for each member."""
    return importer_summary(spark, data_dir, year).select(
        "importer_iso3", "top_good", "top_value_usd"
    )


@job
def bloc_good_totals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate each bloc's exposure by good."""
    return (
        Screening.of(spark, data_dir)
        .bloc_goods(year)
        .withColumnRenamed("importer_iso3", "bloc")
    )


@job
def write_report_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write only the by-origin report and read back its lines."""
    output = resolve_output_dir(spark, output)
    csv_reports.write_report_csv(
        flag_exporter_group(spark, data_dir, year),
        exposure_order(),
        f"{output}/by_origin",
    )
    return csv_reports.read_report_lines(spark, output, ["by_origin"])
