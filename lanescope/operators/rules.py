"""Compile a risk list and a tariff mapping into rules keyed by origin, good and product code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    lpad,
    regexp_extract,
    replace,
    sequence,
    sort_array,
    transform,
    when,
)

from lanescope.functions.keys import PRODUCT_DIGITS, code_key
from lanescope.operators.cleaning import (
    drop_blank_codes,
    drop_incomplete_rows,
    normalize_code_columns,
    normalize_name_columns,
)
from lanescope.presets import FLAG_MARKER, FORCED_LABOR_FLAGS

RULE_KEY = ("origin_iso3", "good", "hs_code")

_RANGE_BOUND_PATTERN = rf" *([0-9]{{1,{PRODUCT_DIGITS}}}) *"
_RANGE_PATTERN = rf"\A{_RANGE_BOUND_PATTERN}-{_RANGE_BOUND_PATTERN}\z"
# Sorts after every digit, so "61~" is greater than all codes with prefix 61 and less than all subsequent codes.
_PREFIX_END_SENTINEL = "~"


def is_flagged(
    flags: Sequence[str] = FORCED_LABOR_FLAGS, marker: str = FLAG_MARKER
) -> Column:
    """Return whether any of the flag columns exactly equals ``marker``."""
    return lit(marker).isin(*map(col, flags))


def filter_flagged_goods(
    risk_list: DataFrame,
    flags: Sequence[str] = FORCED_LABOR_FLAGS,
    marker: str = FLAG_MARKER,
) -> DataFrame:
    """Keep the risk list rows that are flagged in any of the given columns."""
    return risk_list.filter(is_flagged(flags, marker))


def normalize_tariff_mapping(
    good_codes: DataFrame, expand_ranges: bool = False
) -> DataFrame:
    """Return the valid rows of the tariff mapping, with ``good_norm`` and ``hs_code`` added.

    With ``expand_ranges``, an entry such as ``07 - 09`` produces one row each for 07, 08 and 09 instead of 0709.
    """
    valid_mapping = drop_blank_codes(
        drop_incomplete_rows(good_codes, "good"), "hts_code_us"
    )
    normalized = normalize_name_columns(valid_mapping, good_norm="good")
    if expand_ranges:
        return normalized.withColumn(
            "hs_code", explode(_expand_code_entry(col("hts_code_us")))
        )
    return normalize_code_columns(normalized, hs_code="hts_code_us")


def _expand_code_entry(entry: Column) -> Column:
    start, end = (
        regexp_extract(entry, _RANGE_PATTERN, group_index) for group_index in (1, 2)
    )
    is_range = (start != "") & (length(start) == length(end)) & (start <= end)
    numbers = sequence(start.try_cast("int"), end.try_cast("int"))
    codes = transform(
        numbers, lambda number: lpad(number.cast("string"), length(start), "0")
    )
    return when(is_range, codes).otherwise(array(code_key(entry)))


def get_good_code_pairs(mapping: DataFrame) -> DataFrame:
    """Return the distinct ``good_norm`` and ``hs_code`` pairs in a normalized mapping."""
    return mapping.select("good_norm", "hs_code").distinct()


def good_code_crosswalk(mapping: DataFrame) -> DataFrame:
    """Return each good in a normalized mapping with its sorted, distinct codes."""
    return mapping.groupBy("good_norm").agg(
        sort_array(collect_set("hs_code")).alias("hs_codes")
    )


def expand_risk_rules(listings: DataFrame, good_code_pairs: DataFrame) -> DataFrame:
    """Expand each listing into one row per code of its ``good``. Listings with a missing or unmapped good are dropped."""
    return normalize_name_columns(
        drop_incomplete_rows(listings, "good"), good_norm="good"
    ).join(good_code_pairs, "good_norm")


def deduplicate_risk_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by origin, good and code, recording the source row count in ``listings``."""
    return rules.groupBy(*RULE_KEY).agg(count("*").alias("listings"))


def flag_outermost_rules(rules: DataFrame, *scope_cols: str) -> DataFrame:
    """Add ``outermost_code``, the shortest prefix of a rule's code among the rules with the same origin and scope.

    ``is_outermost`` marks exactly one rule with that code. A flow that matches any rule in a scope therefore matches
    exactly one marked rule, so flows can be counted once without a deduplication shuffle.
    Deduplicate the rules first, so each window partition has at most one row per good and code of up to six digits.
    """
    return _flag_outermost(rules, "origin_iso3", *scope_cols)


def filter_outermost_rules(rules: DataFrame, *scope_cols: str) -> DataFrame:
    """Return the minimal set of rules that matches the same flows, with at most one match per flow and scope."""
    return get_outermost_codes(rules, "origin_iso3", *scope_cols)


def get_outermost_codes(codes: DataFrame, *scope_cols: str) -> DataFrame:
    """Return the distinct ``hs_code`` values in each scope that have no shorter prefix in that scope."""
    return (
        _flag_outermost(codes, *scope_cols)
        .filter("is_outermost")
        .select(*scope_cols, "hs_code")
    )


def _flag_outermost(rules: DataFrame, *scope_cols: str) -> DataFrame:
    code_window = Window.partitionBy(*scope_cols).orderBy("hs_code")
    preceding_window = code_window.rowsBetween(Window.unboundedPreceding, -1)
    max_prefix_end = F.max(concat("hs_code", lit(_PREFIX_END_SENTINEL))).over(
        preceding_window
    )
    is_covered = coalesce(col("_reach") > col("hs_code"), lit(False))
    covering_code = replace("_reach", lit(_PREFIX_END_SENTINEL))
    return rules.withColumn("_reach", max_prefix_end).select(
        *rules.columns,
        (~is_covered).alias("is_outermost"),
        when(is_covered, covering_code)
        .otherwise(col("hs_code"))
        .alias("outermost_code"),
    )
