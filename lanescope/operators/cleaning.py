"""Row filters and column normalization that prepare tables for screening and reports for writing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanescope.functions.keys import FLOW_KEY, code_key, has_digit, name_key
from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    to_usd,
    whole_number_text,
)


def filter_year(flows: DataFrame, year: int) -> DataFrame:
    """Filter flows or revisions to a single year."""
    return flows.filter(col("t") == year)


def drop_incomplete_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, the predicate is pushed down to the file scan."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def drop_blank_codes(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose normalized code would be empty. A rule with an empty code would match every product."""
    return df.filter(has_digit(column))


def normalize_name_columns(df: DataFrame, **source_columns: str) -> DataFrame:
    """Set each target column to the normalized name from its source column, as in ``good_norm="good"``."""
    return df.withColumns(
        {target: name_key(source) for target, source in source_columns.items()}
    )


def normalize_code_columns(df: DataFrame, **source_columns: str) -> DataFrame:
    """Set each target column to the normalized code from its source column, as in ``hs_code="hts_code_us"``."""
    return df.withColumns(
        {target: code_key(source) for target, source in source_columns.items()}
    )


def normalize_flow_keys(df: DataFrame) -> DataFrame:
    """Keep flows or revisions that have a year, both country codes and a non-blank code ``k``, and normalize ``k``."""
    return normalize_code_columns(
        drop_blank_codes(drop_incomplete_rows(df, *FLOW_KEY), "k"), k="k"
    )


def convert_units(flows: DataFrame) -> DataFrame:
    """Replace ``v`` in thousand USD by ``value_usd``, and ``q`` by ``weight_metric_tons``."""
    return flows.withColumns({VALUE_COLUMN: to_usd("v"), WEIGHT_COLUMN: col("q")}).drop(
        "v", "q"
    )


def format_amount_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Format amounts as whole numbers with thousands separators. Columns missing from ``df`` are skipped."""
    return df.withColumns(
        {name: whole_number_text(name) for name in columns if name in df.columns}
    )


def get_distinct_years(df: DataFrame, column: str = "t") -> list[int]:
    """Return the distinct non-null years in ascending order, e.g. to find the partitions an update must rewrite."""
    return sorted(
        year for (year,) in df.select(column).distinct().collect() if year is not None
    )
