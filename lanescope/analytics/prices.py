"""Unit value (price per ton) analysis: typical ranges, outlier detection and imputation of missing weights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    percentile_approx,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY, heading
from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    flow_total_aggregates,
    has_unit_value,
    safe_divide,
    total,
    total_weight,
    totals,
)
from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import KeySet, broadcast_if_small, materialize
from lanescope.operators.ordering import compute_exact_medians
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

OUTLIER_FACTOR = 10
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Prevents floating-point error from flagging a price of exactly ten times the median as an outlier.
_FLOAT_TOLERANCE_FACTOR = 1 + 1e-13


def with_unit_values(flows_df: DataFrame) -> DataFrame:
    """Filter to flows with a positive value and weight, and add their price per ton as ``unit_value``."""
    return flows_df.filter(has_unit_value()).withColumn(
        "unit_value", col(VALUE_COLUMN) / col(WEIGHT_COLUMN).cast("double")
    )


def find_price_outliers(
    flows_df: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return flows priced more than ``factor`` times above or below the median for their product and year."""
    priced_df = with_unit_values(flows_df)
    medians_df = broadcast_if_small(
        compute_exact_medians(priced_df, ["t", "k"], "unit_value")
    )
    price = col("unit_value")
    median = col("median")
    max_ratio = factor * _FLOAT_TOLERANCE_FACTOR
    return (
        priced_df.join(medians_df, ["t", "k"])
        .filter((price > median * max_ratio) | (price * max_ratio < median))
        .select(
            "t",
            *LANE_KEY,
            VALUE_COLUMN,
            WEIGHT_COLUMN,
            "unit_value",
            median.alias("median_unit_value")
        )
    )


def impute_weights(flows_df: DataFrame, reference_flows_df: DataFrame) -> DataFrame:
    """Return each importer's reported weight, and the imputed weight of flows that have a value but no weight.

    Imputation uses the median price in ``reference_flows_df`` for the same exporter and product, falling back to the
    product median. Medians are computed only for products with missing weights.
    """
    needs_imputation = col(WEIGHT_COLUMN).isNull() & (col(VALUE_COLUMN) > 0)
    imputation_keys = [
        when(needs_imputation, col(name)).alias(name) for name in ("exporter_iso3", "k")
    ]
    subtotals_df = materialize(
        flows_df.groupBy("importer_iso3", *imputation_keys).agg(
            *flow_total_aggregates()
        )
    )
    missing_weight_df = subtotals_df.filter(col("k").isNotNull())

    prices_df = materialize(
        KeySet(missing_weight_df, ["k"])
        .keep(with_unit_values(reference_flows_df))
        .select("exporter_iso3", "k", "unit_value")
    )
    exporter_medians_df = compute_exact_medians(
        prices_df, ["exporter_iso3", "k"], "unit_value"
    ).withColumnRenamed("median", "own_price")
    product_medians_df = compute_exact_medians(
        prices_df, ["k"], "unit_value"
    ).withColumnRenamed("median", "world_price")
    imputed_weight = col(VALUE_COLUMN) / coalesce("own_price", "world_price")
    imputed_df = (
        missing_weight_df.join(exporter_medians_df, ["exporter_iso3", "k"], "left")
        .join(product_medians_df, "k", "left")
        .withColumn("estimate", imputed_weight)
    )

    reported_df = subtotals_df.filter(col("k").isNull()).select(
        "importer_iso3", WEIGHT_COLUMN
    )
    return (
        imputed_df.unionByName(reported_df, allowMissingColumns=True)
        .groupBy("importer_iso3")
        .agg(
            total_weight().alias("reported_weight_metric_tons"),
            total("estimate").alias("imputed_weight_metric_tons"),
            total("flow_count", where=col("estimate").isNotNull()).alias(
                "filled_flows"
            ),
            total("flow_count", where=col("estimate").isNull()).alias("unfilled_flows"),
        )
    )


def compare_listed_prices(flows_df: DataFrame, rule_index: RuleIndex) -> DataFrame:
    """Compare each listed exporter's price for a product with the weighted average of its unlisted exporters."""
    exporter_products_df = rule_index.flag(
        flows_df.filter(has_unit_value()).groupBy("exporter_iso3", "k").agg(*totals())
    )
    product_window = Window.partitionBy("k")
    is_unlisted = ~col("at_risk")
    unlisted_value, unlisted_weight = (
        F.sum(when(is_unlisted, col(name))).over(product_window)
        for name in (VALUE_COLUMN, WEIGHT_COLUMN)
    )
    prices_df = exporter_products_df.select(
        "exporter_iso3",
        "k",
        "at_risk",
        safe_divide(VALUE_COLUMN, WEIGHT_COLUMN).alias("unit_value"),
        safe_divide(unlisted_value, unlisted_weight).alias("unlisted_unit_value"),
        count_if(is_unlisted).over(product_window).alias("unlisted_exporters"),
    )
    return (
        prices_df.filter("at_risk")
        .drop("at_risk")
        .withColumn("price_ratio", safe_divide("unit_value", "unlisted_unit_value"))
    )


def approximate_price_quantiles(flows_df: DataFrame) -> DataFrame:
    """Compute approximate price quantiles per year and heading, using mergeable sketches of bounded size."""
    quantiles = percentile_approx(
        "unit_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [quantiles[i].alias(name) for i, name in enumerate(QUANTILES)]
    grouped_flows = with_unit_values(flows_df).groupBy(
        "t", heading("k").alias("heading")
    )
    return grouped_flows.agg(count("*").alias("flow_count"), *quantile_cols)


@job
def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flows whose price per ton is an outlier for their product, which suggests incorrect units or codes."""
    return find_price_outliers(Screening.of(spark, data_dir).flows())


@job
def imputed_exposure_weight(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the at-risk tonnage omitted from each member's report because of missing weights."""
    screening = Screening.of(spark, data_dir)
    return impute_weights(screening.imports_at_risk(year), screening.flows(year))


@job
def listed_price_gap(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare the price per ton of listed origins with that of unlisted exporters, to detect undercutting."""
    screening = Screening.of(spark, data_dir)
    return compare_listed_prices(screening.flows(year), screening.index)


@job
def approx_unit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price-per-ton quantiles by heading and year, as a baseline for declared values."""
    return approximate_price_quantiles(Screening.of(spark, data_dir).flows())
