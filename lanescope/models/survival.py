"""Predict the probability that a trade lane is still active next year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, log, struct

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import VALUE_COLUMN
from lanescope.models.features import build_lane_histories, traded_in_year, value_in
from lanescope.models.logistic import LABEL_COLUMN, fit_logistic_regression
from lanescope.operators.materialize import materialize
from lanescope.plans.screening import Screening
from lanescope.presets import FIRST_COMPLETE_YEAR, REPORT_YEAR

FEATURE_COLUMNS = ("log_value", "active_before", "at_risk")


def predict_survival(histories: DataFrame, years: range) -> DataFrame:
    """Return the lanes active in the last year, with their value and ``survival_probability``.

    ``histories`` must cover ``years`` and have an ``at_risk`` flag. The model is an unregularized logistic regression,
    trained on every active lane in each year for which both the previous and the next year are known.
    """

    def build_snapshot(year: int) -> Column:
        return struct(
            value_in(year).alias(VALUE_COLUMN),
            traded_in_year(year - 1, years).alias("active_before"),
            traded_in_year(year + 1, years).alias(LABEL_COLUMN),
        )

    def build_examples(df: DataFrame, snapshot_years: range) -> DataFrame:
        snapshots = df.select(
            *LANE_KEY, "at_risk", inline(array(*map(build_snapshot, snapshot_years)))
        )
        return snapshots.filter(col(VALUE_COLUMN) > 0).withColumn(
            "log_value", log(VALUE_COLUMN)
        )

    histories = materialize(histories)
    probability = fit_logistic_regression(
        build_examples(histories, years[1:-1]), FEATURE_COLUMNS, tolerance=1e-12
    )
    return build_examples(histories, years[-1:]).select(
        *LANE_KEY, "at_risk", VALUE_COLUMN, probability.alias("survival_probability")
    )


@job
def lane_survival_model(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    first_year: int = FIRST_COMPLETE_YEAR,
) -> DataFrame:
    """Predict which of this year's at-risk lanes into members will stay active next year and merit investigation."""
    screening = Screening.of(spark, data_dir)
    years = range(first_year, year + 1)
    predictions = predict_survival(
        screening.index.flag(build_lane_histories(screening.flows(), years)), years
    )
    return screening.into_members(predictions.filter("at_risk")).drop("at_risk")
