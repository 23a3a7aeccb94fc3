"""Sums and ratios of trade amounts.

Values are whole dollars and weights are decimals, so totals are exact and independent of row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bround,
    coalesce,
    col,
    count,
    desc,
    format_number,
    lit,
    when,
)

from lanescope.functions.keys import as_column

VALUE_COLUMN = "value_usd"
WEIGHT_COLUMN = "weight_metric_tons"
AMOUNT_TYPE = "decimal(18,3)"
SUMMED_AMOUNT_TYPE = "decimal(28,3)"
# Wide enough for a dollar total multiplied by a small factor, which could overflow a BIGINT.
WIDE_INTEGER_TYPE = "decimal(25,0)"


def to_usd(thousands_usd: Column | str) -> Column:
    """Convert thousands of dollars with three decimal places to whole dollars, without loss of precision."""
    return (as_column(thousands_usd) * 1000).cast("long")


def total(amount: Column | str = VALUE_COLUMN, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, ignoring nulls. Return 0 if there is nothing to sum."""
    amount = as_column(amount)
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def total_weight(
    weight: Column | str = WEIGHT_COLUMN, where: Column | None = None
) -> Column:
    """Sum like :func:`total`, but cast to a fixed decimal type so that re-aggregation does not widen the precision."""
    return total(weight, where).cast(SUMMED_AMOUNT_TYPE)


def totals() -> list[Column]:
    """Return aggregate expressions for total value and weight, aliased to their standard column names."""
    return [total().alias(VALUE_COLUMN), total_weight().alias(WEIGHT_COLUMN)]


def flow_total_aggregates() -> list[Column]:
    """Return aggregate expressions for flow count, total value and total weight."""
    return [count("*").alias("flow_count"), *totals()]


def subtotal_aggregates(where: Column | None = None) -> list[Column]:
    """Return expressions that re-aggregate the columns produced by :func:`flow_total_aggregates`."""
    return [
        total("flow_count", where).alias("flow_count"),
        total(VALUE_COLUMN, where).alias(VALUE_COLUMN),
        total_weight(WEIGHT_COLUMN, where).alias(WEIGHT_COLUMN),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator`` as doubles; return null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def has_weight() -> Column:
    """Check whether a flow has a positive weight. The result is never null."""
    return coalesce(col(WEIGHT_COLUMN) > 0, lit(False))


def has_unit_value() -> Column:
    """Check whether a flow has a positive value and weight, so that its price per ton is defined."""
    return (col(VALUE_COLUMN) > 0) & (col(WEIGHT_COLUMN) > 0)


def ranking_order(*tiebreakers: str) -> list[Column]:
    """Return the standard sort order for rankings: value descending, weight descending, then tiebreakers ascending."""
    return [desc(VALUE_COLUMN), desc(WEIGHT_COLUMN), *map(asc, tiebreakers)]


def whole_number_text(amount: Column | str) -> Column:
    """Format an amount as an integer with thousands separators, rounding half to even and never producing -0.

    Null and non-numeric values become "".
    """
    rounded = bround(as_column(amount).try_cast("decimal(38,12)"), 0)
    return coalesce(format_number(rounded, 0), lit(""))
