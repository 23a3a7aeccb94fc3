"""Exposure trends over time. Flows are pre-aggregated by year, so time series windows hold at most one row per year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lag, row_number, when

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    has_weight,
    ranking_order,
    safe_divide,
    total,
)
from lanescope.operators.exposure import aggregate_by_good
from lanescope.operators.matching import aggregate_lanes
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR


def compute_yearly_growth(yearly_goods: DataFrame) -> DataFrame:
    """Compute the prior-year value, growth factor, rolling three-year sum and rank per importer, good and year."""
    history_window = Window.partitionBy("importer_iso3", "good").orderBy("t")
    rank_window = Window.partitionBy("importer_iso3", "t").orderBy(
        *ranking_order("good")
    )
    previous_value = F.sum(VALUE_COLUMN).over(history_window.rangeBetween(-1, -1))
    return yearly_goods.withColumn("previous_value_usd", previous_value).select(
        "importer_iso3",
        "good",
        "t",
        VALUE_COLUMN,
        "previous_value_usd",
        safe_divide(VALUE_COLUMN, "previous_value_usd").alias("growth_factor"),
        F.sum(VALUE_COLUMN)
        .over(history_window.rangeBetween(-2, 0))
        .alias("three_year_value_usd"),
        row_number().over(rank_window).cast("long").alias("place"),
    )


def decompose_value_change(flows: DataFrame, year: int) -> DataFrame:
    """Decompose each importer's year-over-year change in value into five additive components.

    For a lane active in both years, the change is split into volume and price effects only if every flow has a weight.
    """
    period_aggregates = [
        F.sum(when(col("t") == period_year, col(amount_col))).alias(
            f"{period}_{measure}"
        )
        for period, period_year in (("old", year - 1), ("new", year))
        for measure, amount_col in (("value", VALUE_COLUMN), ("weight", WEIGHT_COLUMN))
    ]
    period_flows = flows.filter(
        (col(VALUE_COLUMN) > 0) & col("t").between(year - 1, year)
    )
    lanes = period_flows.groupBy(*LANE_KEY).agg(
        *period_aggregates, bool_and(has_weight()).alias("weighed")
    )
    # Both expressions are null for a lane that is active in only one of the two years.
    value_change = col("new_value") - col("old_value")
    volume_effect = col("old_value") * safe_divide(
        col("new_weight") - col("old_weight"), "old_weight"
    )
    has_all_weights = col("weighed")
    return lanes.groupBy("importer_iso3").agg(
        (total("new_value") - total("old_value")).alias("change_usd"),
        total("new_value", where=col("old_value").isNull()).alias("new_usd"),
        (-total("old_value", where=col("new_value").isNull())).alias("ended_usd"),
        total(volume_effect, where=has_all_weights).alias("volume_usd"),
        total(value_change - volume_effect, where=has_all_weights).alias("price_usd"),
        total(value_change, where=~has_all_weights).alias("unsplit_usd"),
    )


def find_trade_spells(yearly_lanes: DataFrame) -> DataFrame:
    """Find each lane's spells (runs of consecutive trading years) and the gap in years before each spell."""
    lane_window = Window.partitionBy(*LANE_KEY)
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    spell_id = col("t") - row_number().over(lane_window.orderBy("t"))
    return (
        yearly_lanes.withColumn("spell", spell_id)
        .groupBy(*LANE_KEY, "spell")
        .agg(
            F.min("t").alias("first_year"),
            F.max("t").alias("last_year"),
            F.sum(VALUE_COLUMN).alias(VALUE_COLUMN),
        )
        .withColumn(
            "gap_years",
            col("first_year")
            - lag("last_year").over(lane_window.orderBy("first_year"))
            - 1,
        )
        .drop("spell")
    )


@job
def exposure_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each member's yearly exposure to each good, with its growth and rank."""
    return compute_yearly_growth(
        aggregate_by_good(Screening.of(spark, data_dir).matched_imports(), "t")
    )


@job
def exposure_change_drivers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Attribute each member's year-over-year change in exposure to new lanes, ended lanes, volume and price."""
    return decompose_value_change(Screening.of(spark, data_dir).imports_at_risk(), year)


@job
def lane_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading years per at-risk lane, to distinguish long-term from short-term suppliers."""
    return find_trade_spells(
        aggregate_lanes(Screening.of(spark, data_dir).imports_at_risk(), "t")
    )
