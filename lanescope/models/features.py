"""Feature engineering helpers shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import VALUE_COLUMN, total


def build_lane_histories(flows: DataFrame, years: range) -> DataFrame:
    """Pivot positive-value flows in ``years`` to one row per lane, with a total value column per year (0 if none)."""
    positive_flows = flows.filter(
        (col(VALUE_COLUMN) > 0) & col("t").between(years[0], years[-1])
    )
    return positive_flows.groupBy(*LANE_KEY).agg(
        *[total(where=col("t") == year).alias(f"value_{year}") for year in years]
    )


def value_in(year: int) -> Column:
    """Return a year's value column from :func:`build_lane_histories`."""
    return col(f"value_{year}")


def sum_value_over_years(years: range) -> Column:
    """Sum the value columns from :func:`build_lane_histories` over the given years."""
    return sum(map(value_in, years), lit(0).cast("long"))


def traded_in_year(year: int, known_years: range) -> Column:
    """Return whether a lane from :func:`build_lane_histories` traded in a year, or null outside ``known_years``."""
    return value_in(year) > 0 if year in known_years else lit(None).cast("boolean")
