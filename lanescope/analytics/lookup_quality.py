"""Coverage and quality checks for the risk list, the tariff mapping and the country lookup tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    length,
    lit,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import (
    HEADING_DIGITS,
    PRODUCT_DIGITS,
    extract_digits,
    name_key,
)
from lanescope.functions.measures import VALUE_COLUMN, safe_divide, total
from lanescope.operators.cleaning import drop_incomplete_rows, normalize_name_columns
from lanescope.operators.countries import get_listed_origins
from lanescope.operators.materialize import materialize
from lanescope.operators.rules import RULE_KEY
from lanescope.operators.similar_texts import find_nearest_texts
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

MAX_EDIT_DISTANCE = 2


def find_lookup_gaps(screening: Screening, year: int) -> DataFrame:
    """Return one row per ``gap_kind`` and unmatched key. Columns that do not apply to a gap kind are null."""
    tables = screening.tables
    country_codes_df = screening.country_codes
    known_countries_df = country_codes_df.select(col("country_iso3").alias("iso3"))
    goods_df = drop_incomplete_rows(
        screening.flagged(screening.lookup("risk_list")), "good"
    ).select("good")
    mapped_goods_df = screening.mapping.select("good_norm")
    flow_countries_df = (
        tables["trade_flows"]
        .select(explode(array("i", "j")).alias("country_code"))
        .dropna()
    )
    matched_rules_df = screening.matches(year).select(*RULE_KEY).distinct()
    unmatched_rules_df = screening.rules.select(*RULE_KEY).join(
        matched_rules_df, list(RULE_KEY), "left_anti"
    )
    gaps_by_kind = {
        "good_without_code": goods_df.join(
            mapped_goods_df, name_key("good") == col("good_norm"), "left_anti"
        ),
        "origin_not_in_countries": get_listed_origins(screening.listed).join(
            known_countries_df, "iso3", "left_anti"
        ),
        "member_not_in_countries": tables["bloc_members"]
        .select("iso3")
        .join(known_countries_df, "iso3", "left_anti"),
        "unknown_country_code": flow_countries_df.join(
            country_codes_df, "country_code", "left_anti"
        ),
        "rule_without_flow": unmatched_rules_df.withColumnRenamed(
            "origin_iso3", "iso3"
        ),
    }
    labeled_dfs = [
        df.withColumn("gap_kind", lit(kind)) for kind, df in gaps_by_kind.items()
    ]
    all_gaps_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return all_gaps_df.select(
        "gap_kind", "iso3", "country_code", "good", "hs_code"
    ).distinct()


def split_exposure_by_code_level(
    exposure_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Break down each good's exposure by HS code level. A ``widened`` code was truncated to six digits."""
    is_truncated = length(extract_digits("hts_code_us")) > PRODUCT_DIGITS
    code_level = (
        when(length("hs_code") < HEADING_DIGITS, "chapter")
        .when(length("hs_code") < PRODUCT_DIGITS, "heading")
        .when(bool_and(is_truncated), "widened")
        .otherwise("exact")
    )
    code_levels_df = mapping_df.groupBy("good_norm", "hs_code").agg(
        code_level.alias("breadth")
    )
    code_totals_df = exposure_df.groupBy("good", "hs_code").agg(
        total().alias(VALUE_COLUMN)
    )
    return (
        normalize_name_columns(code_totals_df, good_norm="good")
        .join(code_levels_df, ["good_norm", "hs_code"])
        .groupBy("good", "breadth")
        .agg(count("*").alias("code_count"), total().alias(VALUE_COLUMN))
        .withColumn(
            "share_of_good",
            safe_divide(
                VALUE_COLUMN, F.sum(VALUE_COLUMN).over(Window.partitionBy("good"))
            ),
        )
    )


def suggest_names(
    names_df: DataFrame,
    reference_df: DataFrame,
    name_kind: str,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Return each name key missing from ``reference_df``, with its closest match within ``max_edits``, if any.

    Both DataFrames must have a single column of name keys.
    """
    names_df = names_df.toDF("text")
    reference_df = reference_df.toDF("text")
    unmatched_df = materialize(
        names_df.filter(col("text") != "").subtract(reference_df)
    )
    return unmatched_df.join(
        find_nearest_texts(unmatched_df, reference_df.distinct(), max_edits),
        "text",
        "left",
    ).select(
        lit(name_kind).alias("name_kind"),
        col("text").alias("name_key"),
        col("nearest").alias("suggestion"),
        col("distance").alias("edit_distance"),
    )


@job
def coverage_gaps(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List what the reports silently drop: unmapped goods, unknown countries and rules with no matching flows."""
    return find_lookup_gaps(Screening.of(spark, data_dir), year)


@job
def mapping_breadth(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Break down each good's exposure by broad, widened and exact codes, since broad codes overstate it."""
    screening = Screening.of(spark, data_dir)
    return split_exposure_by_code_level(
        screening.matched_imports(year), screening.mapping
    )


@job
def name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known name for listed countries and goods that fail to resolve, to speed up mapping."""
    screening = Screening.of(spark, data_dir)
    flagged_df = screening.flagged(screening.lookup("risk_list"))
    country_suggestions_df = suggest_names(
        flagged_df.select(name_key("country")),
        screening.aliases.select("name_key"),
        "country",
    )
    good_suggestions_df = suggest_names(
        flagged_df.select(name_key("good")),
        screening.mapping.select("good_norm"),
        "good",
    )
    return country_suggestions_df.unionByName(good_suggestions_df)
