"""Resolve numeric country codes and free-text country names to ISO3 codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)

from lanescope.functions.keys import name_key
from lanescope.operators.cleaning import normalize_name_columns
from lanescope.sources.schemas import LINE_ORDER_COL


def _filter_valid_countries(countries: DataFrame) -> DataFrame:
    """Keep countries with a code and an ISO3, adding ``priority``: the line order if available, otherwise the code."""
    valid_countries = countries.filter(
        col("country_code").isNotNull() & (col("country_iso3") != "")
    )
    return valid_countries.withColumn(
        "priority",
        col(LINE_ORDER_COL if LINE_ORDER_COL in countries.columns else "country_code"),
    )


def build_country_code_lookup(countries: DataFrame) -> DataFrame:
    """Return one row per ``country_code`` with its ``country_iso3``. Several codes may share an ISO3.

    Rows missing either value are ignored. Duplicate codes resolve to the last source line, or to the greatest ISO3
    if the line order is unavailable.
    """
    preferred_iso3 = F.max(struct("priority", "country_iso3"))["country_iso3"]
    return (
        _filter_valid_countries(countries)
        .groupBy("country_code")
        .agg(preferred_iso3.alias("country_iso3"))
    )


def join_trade_countries(
    flows: DataFrame, code_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``exporter_iso3`` and ``importer_iso3``. Flows with an unknown country are dropped unless ``how="left"``."""
    code_lookup = code_lookup.select("country_code", "country_iso3")
    return (
        flows.join(code_lookup.toDF("j", "importer_iso3"), "j", how)
        .join(code_lookup.toDF("i", "exporter_iso3"), "i", how)
        .select(*flows.columns, "exporter_iso3", "importer_iso3")
    )


def build_alias_candidates(countries: DataFrame) -> DataFrame:
    """Return the non-empty name keys for each country's name, ISO2 and ISO3, with the source row's priority."""
    name_variants = explode(array("country_name", "country_iso2", "country_iso3"))
    names = _filter_valid_countries(countries).withColumn("name", name_variants)
    candidates = names.select(name_key("name"), "country_iso3", "priority").toDF(
        "name_key", "iso3", "priority"
    )
    return candidates.filter(col("name_key") != "")


def apply_alias_overrides(candidates: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each name key to one ISO3, using its override if present and otherwise the highest-priority candidate."""
    all_candidates = candidates.withColumn("is_override", lit(False)).unionByName(
        overrides.withColumns({"priority": lit(0), "is_override": lit(True)})
    )
    candidate_iso3_codes = collect_set(when(~col("is_override"), col("iso3")))
    return all_candidates.groupBy("name_key").agg(
        F.max(struct("is_override", "priority", "iso3"))["iso3"].alias("iso3"),
        bool_or("is_override").alias("is_override"),
        size(candidate_iso3_codes).cast("long").alias("candidate_count"),
    )


def resolve_countries(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``country_norm`` and ``country_iso3`` based on ``country``. The ISO3 is null for unknown names."""
    alias_lookup = aliases.select(
        col("name_key").alias("country_norm"), col("iso3").alias("country_iso3")
    )
    resolved = normalize_name_columns(listings, country_norm="country").join(
        alias_lookup, "country_norm", "left"
    )
    return resolved.select(*listings.columns, "country_norm", "country_iso3")


def unresolved_countries(resolved: DataFrame) -> DataFrame:
    """Return the country names that did not resolve to an ISO3, with a row count for each."""
    return (
        resolved.filter(col("country_iso3").isNull())
        .groupBy("country")
        .agg(count("*").alias("flagged_rows"))
    )


def get_listed_origins(resolved: DataFrame) -> DataFrame:
    """Return the distinct ``iso3`` values of the resolved rows, whether or not their goods map to product codes."""
    return (
        resolved.filter(col("country_iso3").isNotNull())
        .select(col("country_iso3").alias("iso3"))
        .distinct()
    )


def add_country_flag(
    df: DataFrame, country_col: str, countries: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose ``country_col`` appears in the ``iso3`` column of ``countries``, which may contain duplicates."""
    matching_countries = countries.select(col("iso3").alias("_iso3")).filter(
        col("_iso3") == col(country_col).outer()
    )
    return df.withColumn(flag_col, matching_countries.exists())


def flows_touching_origins(flows: DataFrame, origins: DataFrame) -> DataFrame:
    """Keep flows whose exporter or importer is a listed origin. Two hash lookups avoid a join on an OR condition."""
    flagged = add_country_flag(flows, "exporter_iso3", origins, "exporter_listed")
    flagged = add_country_flag(flagged, "importer_iso3", origins, "importer_listed")
    return flagged.filter(col("exporter_listed") | col("importer_listed"))
