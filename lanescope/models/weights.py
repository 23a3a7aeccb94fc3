"""Impute missing tonnage by predicting a lane's weight from its value.

The log price per ton is modeled as a product level plus an exporter premium plus a yearly drift, then adjusted towards
the lane's own price history where one exists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    var_pop,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    has_unit_value,
    has_weight,
    safe_divide,
)
from lanescope.operators.materialize import broadcast_if_small, materialize
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

# Log price residuals are clipped to this magnitude to limit the impact of outliers, such as kilograms reported as tons.
MAX_RESIDUAL = 1.5
# Shrinkage: an effect is halved at this number of observations (lanes for an exporter, flows for a lane).
EXPORTER_PRIOR_WEIGHT = 3.0
LANE_PRIOR_WEIGHT = 0.5

_MEDIAN_ACCURACY = 200


def repartition_by_lane(flows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the lane key and the given columns, and rebalance by lane into partitions of Spark's advisory size.

    A lane has about one flow per year, so aggregating right after the scan would hold most of a task's input in memory.
    The key is shuffled as one struct, a partitioning the aggregation does not rely on, so Spark can split skewed lanes.
    """
    keyed_flows = flows.select(struct(*LANE_KEY).alias("lane"), *columns)
    return keyed_flows.hint("rebalance", "lane").select(
        "lane.*", *keyed_flows.columns[1:]
    )


def aggregate_price_history(flows: DataFrame) -> DataFrame:
    """Return each lane's priced flow count, mean year, and trimmed mean log price (excluding the min and max)."""
    priced_flows = repartition_by_lane(
        flows.filter(has_unit_value()),
        "t",
        log(safe_divide(VALUE_COLUMN, WEIGHT_COLUMN)).alias("price"),
    )
    log_price = col("price")
    flow_count = count("*")
    trimmed_mean = (F.sum(log_price) - F.min(log_price) - F.max(log_price)) / (
        flow_count - 2
    )
    return priced_flows.groupBy(*LANE_KEY).agg(
        flow_count.alias("flows"),
        avg("t").alias("mean_year"),
        when(flow_count > 2, trimmed_mean)
        .otherwise(avg(log_price))
        .alias("past_price"),
        (covar_pop("t", log_price) * flow_count).alias("co_movement"),
        (var_pop("t") * flow_count).alias("year_spread"),
    )


def predict_weights(
    training_flows: DataFrame, lanes: DataFrame, year: int
) -> DataFrame:
    """Add ``predicted_weight`` to the lanes of a year, using only their value and the training flows."""
    price_history = materialize(aggregate_price_history(training_flows))
    drift, global_mean_price, global_mean_year = price_history.agg(
        coalesce(safe_divide(F.sum("co_movement"), F.sum("year_spread")), lit(0.0)),
        coalesce(avg("past_price"), lit(0.0)),
        coalesce(avg("mean_year"), lit(year)),
    ).first()
    fallback_level = global_mean_price + drift * (year - global_mean_year)
    price_history = price_history.select(
        *LANE_KEY,
        "flows",
        (col("past_price") + drift * (year - col("mean_year"))).alias("own_price")
    )

    product_levels = broadcast_if_small(
        price_history.groupBy("k").agg(
            percentile_approx("own_price", 0.5, _MEDIAN_ACCURACY).alias("level")
        )
    )
    premium = F.sum(_clip_residual(col("own_price") - col("level"))) / (
        count("*") + EXPORTER_PRIOR_WEIGHT
    )
    exporter_premiums = broadcast_if_small(
        price_history.join(product_levels, "k")
        .groupBy("exporter_iso3")
        .agg(premium.alias("premium"))
    )

    expected_log_price = coalesce("level", lit(fallback_level)) + coalesce(
        "premium", lit(0.0)
    )
    lane_correction = (
        _clip_residual(col("own_price") - expected_log_price)
        * col("flows")
        / (col("flows") + LANE_PRIOR_WEIGHT)
    )
    predicted_price = exp(expected_log_price + coalesce(lane_correction, lit(0.0)))
    return (
        lanes.join(price_history, list(LANE_KEY), "left")
        .join(product_levels, "k", "left")
        .join(exporter_premiums, "exporter_iso3", "left")
        .select(
            *lanes.columns,
            (col(VALUE_COLUMN) / predicted_price).alias("predicted_weight")
        )
    )


def _clip_residual(residual: Column) -> Column:
    return greatest(least(residual, lit(MAX_RESIDUAL)), lit(-MAX_RESIDUAL))


@job
def missing_weight_model(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict every lane's weight from earlier years' prices, alongside the reported weight where it is complete."""
    flows = Screening.of(spark, data_dir).flows()
    reported_weight = when(bool_and(has_weight()), F.sum(WEIGHT_COLUMN))
    current_flows = repartition_by_lane(
        flows.filter((col("t") == year) & (col(VALUE_COLUMN) > 0)),
        VALUE_COLUMN,
        WEIGHT_COLUMN,
    )
    lanes = current_flows.groupBy(*LANE_KEY).agg(
        F.sum(VALUE_COLUMN).alias(VALUE_COLUMN), reported_weight.alias(WEIGHT_COLUMN)
    )
    return predict_weights(flows.filter(col("t") < year), lanes, year)
