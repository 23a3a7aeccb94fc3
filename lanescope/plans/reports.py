"""Report DataFrames: matched flows, exposure by origin, and importer and bloc summaries."""

from pyspark.sql import Column, DataFrame, SparkSession

from lanescope.catalog import job
from lanescope.functions.keys import FLOW_KEY, LANE_KEY
from lanescope.functions.measures import VALUE_COLUMN, WEIGHT_COLUMN, ranking_order
from lanescope.operators import countries
from lanescope.operators.blocs import (
    rank_within_bloc,
    summarize_blocs,
    select_top_goods,
)
from lanescope.operators.exposure import (
    flag_exporter_group,
    aggregate_by_good,
    summarize_importers,
)
from lanescope.operators.matching import annotate_matches, repeat_per_listing
from lanescope.operators.materialize import broadcast_if_small, materialize_and_count
from lanescope.operators.ordering import add_row_numbers
from lanescope.plans.guards import mapped_goods, require_non_empty_stages
from lanescope.plans.screening import Screening
from lanescope.presets import BLOCS, REPORT_YEAR, TOP_GOODS

SUBSET_COLUMNS = (
    *FLOW_KEY,
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    "exporter_iso3",
    "importer_iso3",
    "match_side",
    "matched_country_iso3",
    "good",
    "hs_code",
)
SUBSET_ORDER = (
    "matched_country_iso3",
    "good",
    "hs_code",
    *FLOW_KEY,
    VALUE_COLUMN,
    WEIGHT_COLUMN,
)
# Break ties between exposure rows with equal value and weight.
EXPOSURE_TIEBREAKERS = ("good", "exporter_iso3", "hs_code")

# Options that reproduce previously published figures: codes lose their leading zeros, and both blocs have all members.
LEGACY_OPTIONS = {
    "drop_leading_zeros": True,
    "blocs": dict.fromkeys(BLOCS, BLOCS["EEA"]),
}


def exposure_order() -> list[Column | str]:
    """Return the sort order for exposure reports: by importer, then by descending exposure."""
    return ["importer_iso3", *ranking_order(*EXPOSURE_TIEBREAKERS)]


def build_subset_report(matches_df: DataFrame) -> DataFrame:
    """Build the subset report, repeating each match once per listing of its rule."""
    return annotate_matches(repeat_per_listing(matches_df)).select(*SUBSET_COLUMNS)


def build_summary_report(exposure_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate exposure or matches into the importer summary: totals, plus the top good and its value."""
    return summarize_importers(
        aggregate_by_good(exposure_df, *group_cols), *group_cols
    ).drop("top_weight_metric_tons")


@job
def trade_subset(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return unaggregated flow-rule matches for all importers, as an audit trail for the totals.

    Fails if no listed origin resolves or no flow matches.
    """
    screening = Screening.of(spark, data_dir)
    matches_df, match_count = materialize_and_count(screening.matches(year))
    if not match_count:
        require_non_empty_stages(
            origins=countries.get_listed_origins(screening.listed), subset=matches_df
        )
    return add_row_numbers(build_subset_report(matches_df), SUBSET_ORDER)


@job
def exposure_by_origin(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate each member's at-risk imports by origin, listed good and code prefix, largest first.

    A flow counts once per matching rule. Fails if no flagged good maps to a code or no flow into a member matches.
    """
    screening = Screening.of(spark, data_dir)
    exposure_df = add_row_numbers(screening.exposure(year), exposure_order())
    if exposure_df.isEmpty():
        require_non_empty_stages(
            mapped_goods=mapped_goods(screening), scoped_matches=exposure_df
        )
    flagged_df = flag_exporter_group(exposure_df, screening.tables["bloc_members"])
    return flagged_df.select(*flagged_df.drop("row_no").columns, "row_no")


@job
def importer_summary(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each member's total exposure and the good that contributes most to it."""
    return build_summary_report(Screening.of(spark, data_dir).matched_imports(year))


@job
def bloc_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate EU and EEA exposure by origin, good and code prefix, treating each bloc as a single importer."""
    return rank_within_bloc(
        Screening.of(spark, data_dir).bloc_exposure(year), *EXPOSURE_TIEBREAKERS
    )


@job
def bloc_summary(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each bloc's total exposure and its top good, with that good's value and weight."""
    screening = Screening.of(spark, data_dir)
    return summarize_blocs(screening.bloc_goods(year), screening.blocs)


@job
def bloc_top_goods(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, count: int = TOP_GOODS
) -> DataFrame:
    """Rank the listed goods with the highest exposure in each bloc."""
    ranked_df = select_top_goods(Screening.of(spark, data_dir).bloc_goods(year), count)
    return ranked_df.withColumnRenamed("importer_iso3", "bloc")


@job
def legacy_bloc_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reproduce legacy bloc figures, where product codes lost their leading zeros and the EU included EFTA importers."""
    return Screening.of(spark, data_dir, **LEGACY_OPTIONS).bloc_exposure(year)


@job
def flows_touching_origins(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Extract all flows from or to a listed origin, regardless of product, as context for investigations."""
    screening = Screening.of(spark, data_dir)
    origins_df = broadcast_if_small(countries.get_listed_origins(screening.listed))
    return countries.flows_touching_origins(
        screening.flows(year).select(*LANE_KEY, VALUE_COLUMN, WEIGHT_COLUMN), origins_df
    )
