"""Predict the probability that a member starts importing a product from a listed origin for the first time.

A candidate lane pairs a member that imports a product with a listed origin that exports it, so a product has at most
one candidate per member and listed origin. Few lanes open in any one year, so the model trains on all past years.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.models.features import (
    build_lane_histories,
    traded_in_year,
    sum_value_over_years,
)
from lanescope.models.logistic import (
    LABEL_COLUMN,
    fit_logistic_regression,
    evaluate_holdout,
)
from lanescope.operators.materialize import broadcast_if_small, materialize
from lanescope.plans.screening import Screening
from lanescope.presets import FIRST_COMPLETE_YEAR, REPORT_YEAR

# Log count and log value of recent lanes for the origin's supply of the product, the member's demand for it, and all
# trade on the route between the two. The year captures the trend in the rate of new lanes.
FEATURE_COLUMNS = (
    "supply_lanes",
    "supply_value",
    "demand_lanes",
    "demand_value",
    "route_lanes",
    "route_value",
    "t",
)
RECENT_YEARS = 3
REG_PARAM = 0.0001


def build_candidate_lanes(
    screening: Screening, known_years: range, target_years: range
) -> DataFrame:
    """Build the lanes that could open in each target year ``t``, with features computed from earlier years only.

    ``label`` indicates whether the lane opened, and is null for years after ``known_years``.
    """

    def build_snapshot(year: int) -> Column:
        prior_years = range(known_years.start, year)
        return struct(
            lit(year).alias("t"),
            sum_value_over_years(prior_years[-RECENT_YEARS:]).alias("recent_value"),
            (sum_value_over_years(prior_years) > 0).alias("has_traded"),
            traded_in_year(year, known_years).alias("opened"),
        )

    def aggregate_activity(
        snapshots: DataFrame, prefix: str, *group_columns: str
    ) -> DataFrame:
        aggregates = log1p(count("*")).alias(f"{prefix}_lanes"), log1p(
            F.sum("recent_value")
        ).alias(f"{prefix}_value")
        return (
            snapshots.filter(col("recent_value") > 0)
            .groupBy("t", *group_columns)
            .agg(*aggregates)
        )

    histories = materialize(build_lane_histories(screening.flows(), known_years))
    snapshot_columns = [*LANE_KEY, inline(array(*map(build_snapshot, target_years)))]
    at_risk_lanes = screening.index.at_risk(histories).select(snapshot_columns)
    member_imports = screening.into_members(histories).select(snapshot_columns)
    route_features = broadcast_if_small(
        aggregate_activity(member_imports, "route", "exporter_iso3", "importer_iso3")
    )
    return materialize(
        aggregate_activity(at_risk_lanes, "supply", "exporter_iso3", "k")
        .join(
            aggregate_activity(member_imports, "demand", "importer_iso3", "k"),
            ["t", "k"],
        )
        .filter(col("exporter_iso3") != col("importer_iso3"))
        .join(screening.into_members(at_risk_lanes), ["t", *LANE_KEY], "left")
        .join(route_features, ["t", "exporter_iso3", "importer_iso3"], "left")
        .fillna(
            {
                "route_lanes": 0.0,
                "route_value": 0.0,
                "has_traded": False,
                "opened": False,
            }
        )
        .filter(~col("has_traded"))
        .select(
            *LANE_KEY,
            *FEATURE_COLUMNS,
            when(col("t") <= known_years[-1], col("opened")).alias(LABEL_COLUMN),
        )
    )


def _load_candidates_up_to(
    spark: SparkSession, data_dir: str, known_years: range, last_year: int
) -> DataFrame:
    """Load candidate lanes for every year up to ``last_year`` that has at least one year of history."""
    return build_candidate_lanes(
        Screening.of(spark, data_dir),
        known_years,
        range(known_years.start + 1, last_year + 1),
    )


@job
def next_supplier_prediction(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    first_year: int = FIRST_COMPLETE_YEAR,
) -> DataFrame:
    """Rank listed origins for each member and product by their probability of becoming a new supplier next year."""
    candidates = _load_candidates_up_to(
        spark, data_dir, range(first_year, year + 1), year + 1
    )
    probability = fit_logistic_regression(
        candidates.filter(col("t") <= year), FEATURE_COLUMNS, REG_PARAM
    )
    rank_window = Window.partitionBy("importer_iso3", "k").orderBy(
        desc("probability"), "exporter_iso3"
    )
    return (
        candidates.filter(col("t") > year)
        .select(
            "importer_iso3", "k", "exporter_iso3", "t", probability.alias("probability")
        )
        .withColumn("place", row_number().over(rank_window))
    )


@job
def supplier_model_backtest(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    first_year: int = FIRST_COMPLETE_YEAR,
    held_out_years: int = 3,
) -> DataFrame:
    """Backtest the supplier model on the most recent years, against a baseline that ranks by supply value."""
    candidates = _load_candidates_up_to(
        spark, data_dir, range(first_year, year + 1), year
    )
    is_holdout = col("t") > year - held_out_years
    probability = fit_logistic_regression(
        candidates.filter(~is_holdout), FEATURE_COLUMNS, REG_PARAM
    )
    return evaluate_holdout(
        candidates.filter(is_holdout), probability, baseline="supply_value"
    )
