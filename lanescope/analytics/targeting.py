"""Ranking and sampling of at-risk imports to help member authorities prioritize inspections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, least, lit, row_number

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    WIDE_INTEGER_TYPE,
    safe_divide,
    totals,
)
from lanescope.operators.matching import aggregate_lanes
from lanescope.operators.ordering import add_group_running_totals
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

PRIORITIES_PER_IMPORTER = 20
PARETO_PERCENT = 80
SAMPLE_POINTS = 25


def rank_priorities(
    matches: DataFrame, top_n: int = PRIORITIES_PER_IMPORTER
) -> DataFrame:
    """Return the (origin, good) pairs that rank in each importer's ``top_n`` by value or by weight."""
    importer_window = Window.partitionBy("importer_iso3")

    def rank_by(primary_col: str, secondary_col: str) -> Column:
        rank_window = importer_window.orderBy(
            desc(primary_col), desc(secondary_col), "good", "exporter_iso3"
        )
        return row_number().over(rank_window).cast("long")

    return (
        matches.groupBy("importer_iso3", "exporter_iso3", "good")
        .agg(*totals())
        .withColumn("value_place", rank_by(VALUE_COLUMN, WEIGHT_COLUMN))
        .withColumn("weight_place", rank_by(WEIGHT_COLUMN, VALUE_COLUMN))
        .withColumn(
            "value_share",
            safe_divide(VALUE_COLUMN, F.sum(VALUE_COLUMN).over(importer_window)),
        )
        .filter(least("value_place", "weight_place") <= top_n)
    )


def select_pareto_lanes(lanes: DataFrame, percent: int = PARETO_PERCENT) -> DataFrame:
    """Select lanes in descending order of value until their cumulative value reaches ``percent`` of the total."""
    ranked = add_group_running_totals(
        lanes.withColumn("market", lit("all")),
        ["market"],
        [desc(VALUE_COLUMN), *LANE_KEY],
        VALUE_COLUMN,
    )
    preceding_total = (col("running_total") - col(VALUE_COLUMN)).cast(WIDE_INTEGER_TYPE)
    return ranked.filter(
        preceding_total * 100 < col("group_total").cast(WIDE_INTEGER_TYPE) * percent
    ).select(
        *LANE_KEY,
        VALUE_COLUMN,
        "row_no",
        col("running_total").alias("running_value_usd"),
        safe_divide("running_total", "group_total").alias("running_share"),
    )


def sample_by_value(lanes: DataFrame, num_points: int = SAMPLE_POINTS) -> DataFrame:
    """Draw a systematic sample of each importer's lanes, with probability proportional to value.

    The cumulative value is split into ``num_points`` equal intervals, each sampled at its midpoint. ``hits`` is the
    number of sample points that fall within a lane.
    """
    group_total = col("group_total").cast(WIDE_INTEGER_TYPE)

    def count_points_up_to(value: Column) -> Column:
        return call_function(
            "div",
            value.cast(WIDE_INTEGER_TYPE) * (2 * num_points) + group_total,
            group_total * 2,
        )

    hits = count_points_up_to(col("running_total")) - count_points_up_to(
        col("running_total") - col(VALUE_COLUMN)
    )
    with_running_totals = add_group_running_totals(
        lanes, ["importer_iso3"], ["exporter_iso3", "k"], VALUE_COLUMN
    )
    lane_hits = with_running_totals.select(
        "importer_iso3",
        "exporter_iso3",
        "k",
        VALUE_COLUMN,
        hits.cast("int").alias("hits"),
    )
    return lane_hits.filter(col("hits") > 0)


@job
def authority_priorities(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank the top at-risk (origin, good) pairs for each member's authority, by value and by weight."""
    return rank_priorities(Screening.of(spark, data_dir).matched_imports(year))


@job
def core_exposure_lanes(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find the smallest set of trade lanes that accounts for 80 percent of the members' at-risk imports."""
    return select_pareto_lanes(
        aggregate_lanes(Screening.of(spark, data_dir).imports_at_risk(year))
    )


@job
def audit_sample(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Draw a deterministic, value-weighted sample of at-risk lanes for each authority to inspect."""
    return sample_by_value(
        aggregate_lanes(Screening.of(spark, data_dir).imports_at_risk(year))
    )
