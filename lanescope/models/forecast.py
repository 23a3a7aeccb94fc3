"""Linear trend forecasts of exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from lanescope.catalog import job
from lanescope.functions.measures import VALUE_COLUMN, WIDE_INTEGER_TYPE, total
from lanescope.plans.screening import Screening
from lanescope.presets import FIRST_COMPLETE_YEAR, REPORT_YEAR

_SERIES_KEY = ("importer_iso3", "exporter_iso3", "good")


def fit_trends(matches: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Fit a least-squares line to the yearly values of each importer, exporter and good, and forecast the next year.

    A missing year counts as 0 and contributes nothing to either sum in the closed-form solution, so no gap filling is
    needed. Years are centered on the midpoint and doubled, which keeps the arithmetic in exact integers until division.
    """
    if last_year <= first_year:
        raise ValueError("A trend needs at least two years.")
    years = range(first_year, last_year + 1)
    sum_of_squares = sum((2 * year - first_year - last_year) ** 2 for year in years)
    next_year_offset = len(years) + 1

    yearly_totals = (
        matches.filter(col("t").between(first_year, last_year))
        .groupBy(*_SERIES_KEY, "t")
        .agg(total().alias(VALUE_COLUMN))
    )
    value = col(VALUE_COLUMN).cast(WIDE_INTEGER_TYPE)
    sum_of_products = F.sum(value * (2 * col("t") - first_year - last_year))
    forecast = (
        F.sum(value) * sum_of_squares
        + sum_of_products * (len(years) * next_year_offset)
    ).cast("double") / (len(years) * sum_of_squares)
    return yearly_totals.groupBy(*_SERIES_KEY).agg(
        count("*").cast("int").alias("active_years"),
        (sum_of_products.cast("double") * 2 / sum_of_squares).alias("slope_usd"),
        greatest(forecast, lit(0.0)).alias("forecast_usd"),
    )


@job
def exposure_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    first_year: int = FIRST_COMPLETE_YEAR,
) -> DataFrame:
    """Fit a trend to each member's exposure by origin and good, and project it to the next year."""
    return fit_trends(Screening.of(spark, data_dir).matched_imports(), first_year, year)
