"""Data quality checks on the raw trade flows, and the impact of any issues on the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import FLOW_KEY, is_product_code, without_leading_zeros
from lanescope.functions.measures import (
    VALUE_COLUMN,
    flow_total_aggregates,
    subtotal_aggregates,
    to_usd,
    total,
)
from lanescope.operators.cleaning import (
    convert_units,
    normalize_flow_keys,
    normalize_code_columns,
)
from lanescope.operators.countries import join_trade_countries, add_country_flag
from lanescope.operators.matching import RuleIndex
from lanescope.operators.ordering import reduce_by_high_cardinality_key
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR
from lanescope.sources.tables import create_literal_df, read_table


def summarize_screening_outcomes(screening: Screening, year: int) -> DataFrame:
    """Aggregate all raw flows by outcome: the first screening step that drops them, or ``matched``."""
    in_year = col("t").eqNullSafe(year)
    # Flows from other years already have an outcome. Null out their join keys so they skip the lookups.
    flows_df = screening.raw_flows().withColumns(
        {key: when(in_year, col(key)) for key in ("i", "j", "k")}
    )
    flows_df = normalize_code_columns(convert_units(flows_df), k="k")
    flows_df = join_trade_countries(flows_df, screening.country_codes, "left")
    flows_df = add_country_flag(
        flows_df, "importer_iso3", screening.members, "to_member"
    )
    flows_df = add_country_flag(
        flows_df, "exporter_iso3", screening.index.origins(), "from_origin"
    )
    outcome_conditions = {
        "other_year": ~in_year,
        "blank_code": col("k") == "",
        "unknown_exporter": col("exporter_iso3").isNull(),
        "unknown_importer": col("importer_iso3").isNull(),
        "importer_not_member": ~col("to_member"),
        "origin_not_listed": ~col("from_origin"),
        "product_not_listed": ~col("at_risk"),
        "matched": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in outcome_conditions.items()]
    ).alias("outcome")
    totals_df = (
        screening.index.flag(flows_df).groupBy(outcome).agg(*flow_total_aggregates())
    )
    all_outcomes_df = create_literal_df(
        flows_df.sparkSession, ["outcome"], [(name,) for name in outcome_conditions]
    )
    return (
        totals_df.unionByName(all_outcomes_df, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(*subtotal_aggregates())
    )


def profile_flows(raw_flows_df: DataFrame, country_codes_df: DataFrame) -> DataFrame:
    """Count the rows failing each quality check, and the distinct products, per year and exporter code."""
    flows_df = join_trade_countries(
        normalize_code_columns(raw_flows_df, product="k"), country_codes_df, "left"
    )
    has_code = col("product") != ""
    failure_conditions = {
        "unknown_country_rows": col("exporter_iso3").isNull()
        | col("importer_iso3").isNull(),
        "blank_code_rows": ~has_code,
        "odd_code_rows": has_code & ~is_product_code("k"),
        "missing_value_rows": col("v").isNull(),
        "missing_weight_rows": col("q").isNull(),
        "nonpositive_rows": (col("v") <= 0) | (col("q") <= 0),
    }
    return flows_df.groupBy("t", "i").agg(
        count("*").alias("row_count"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
        count_distinct(when(has_code, col("product"))).alias("product_count"),
    )


def find_duplicate_keys(raw_flows_df: DataFrame) -> DataFrame:
    """Return flow keys with multiple rows. A ``variant_count`` of 1 means exact duplicates; higher means conflicts."""
    return reduce_by_high_cardinality_key(
        normalize_flow_keys(raw_flows_df),
        FLOW_KEY,
        _find_duplicates_by_window,
        _find_duplicates_by_aggregate,
    )


def _find_duplicates_by_window(keyed: DataFrame) -> DataFrame:
    """Find duplicates with windows that share one sort. The dense rank of a key's last row is its variant count."""
    ordered_window = Window.partitionBy(*FLOW_KEY).orderBy("v", "q")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates_df = keyed.withColumn(
        "row_count", count("*").over(unbounded_window)
    ).filter(col("row_count") > 1)
    ranked_df = duplicates_df.select(
        *FLOW_KEY,
        "row_count",
        dense_rank().over(ordered_window).cast("long").alias("variant_count"),
        to_usd(F.min("v").over(unbounded_window)).alias("min_value_usd"),
        to_usd(F.max("v").over(unbounded_window)).alias("max_value_usd"),
        row_number().over(ordered_window).alias("row_no"),
    )
    return ranked_df.filter(col("row_no") == col("row_count")).drop("row_no")


def _find_duplicates_by_aggregate(keyed: DataFrame) -> DataFrame:
    """Find duplicates in skewed data: pre-aggregate identical rows before the shuffle and spread variants across tasks."""
    variants_df = keyed.groupBy(*FLOW_KEY, "v", "q").agg(count("*").alias("copies"))
    key_stats_df = variants_df.groupBy(*FLOW_KEY).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variant_count"),
        to_usd(F.min("v")).alias("min_value_usd"),
        to_usd(F.max("v")).alias("max_value_usd"),
    )
    return key_stats_df.filter(col("row_count") > 1)


def measure_leading_zero_impact(
    imports_df: DataFrame, rule_index: RuleIndex
) -> DataFrame:
    """Aggregate each rule's false negatives and false positives when product codes lose their leading zeros."""
    original_code = col("k")
    stripped_code = without_leading_zeros("k")
    code_variants = array(
        struct(
            lit("missed").alias("error"),
            original_code.alias("k"),
            stripped_code.alias("other_reading"),
        ),
        struct(
            lit("false").alias("error"),
            stripped_code.alias("k"),
            original_code.alias("other_reading"),
        ),
    )
    affected_df = imports_df.filter(original_code.startswith("0")).select(
        "exporter_iso3", VALUE_COLUMN, inline(code_variants)
    )
    errors_df = rule_index.match(affected_df).filter(
        ~col("other_reading").startswith(col("hs_code"))
    )
    is_missed = col("error") == "missed"
    return errors_df.groupBy("exporter_iso3", "good", "hs_code").agg(
        count_if(is_missed).alias("missed_flows"),
        total(where=is_missed).alias("missed_value_usd"),
        count_if(~is_missed).alias("false_flows"),
        total(where=~is_missed).alias("false_value_usd"),
    )


@job
def flow_attrition(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile input with output by reporting the row count and value that the screening drops or keeps."""
    return summarize_screening_outcomes(Screening.of(spark, data_dir), year)


@job
def trade_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the raw flows by year and exporter, to show whose data needs attention."""
    screening = Screening.of(spark, data_dir)
    return profile_flows(screening.tables["trade_flows"], screening.country_codes)


@job
def duplicate_flow_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flow keys, which inflate exposure, and distinguish exact duplicates from conflicting records."""
    return find_duplicate_keys(read_table(spark, data_dir, "trade_flows"))


@job
def leading_zero_impact(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Measure the exposure that is missed or falsely matched when product codes are parsed as numbers."""
    screening = Screening.of(spark, data_dir)
    return measure_leading_zero_impact(screening.imports(year), screening.index)
