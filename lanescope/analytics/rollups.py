"""Multi-level exposure aggregations for analysis by importer, origin, good and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    lit,
    when,
    xxhash64,
)

from lanescope.catalog import job
from lanescope.functions.keys import (
    CHAPTER_DIGITS,
    HEADING_DIGITS,
    PRODUCT_DIGITS,
    heading,
)
from lanescope.functions.measures import (
    VALUE_COLUMN,
    flow_total_aggregates,
    safe_divide,
    subtotal_aggregates,
    total,
)
from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import materialize
from lanescope.operators.rules import filter_outermost_rules
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

CODE_LEVELS = (CHAPTER_DIGITS, HEADING_DIGITS, PRODUCT_DIGITS)
HEAVY_HITTER_MIN_SHARE = 0.0015
# An HLL sketch with 2**14 registers has a standard error below one percent.
SKETCH_SIZE_LOG2 = 14


def cube_exposure(imports: DataFrame, rules: DataFrame) -> DataFrame:
    """Cube each year's at-risk flows by importer, exporter and good; null marks a rolled-up dimension.

    Each rule is assigned to its own good and to an "all goods" group, and nested rules are removed within each group.
    A flow then matches once per good and once overall, so plain sums never double count it.
    """
    expanded_rules = rules.select(
        "origin_iso3", "hs_code", explode(array("good", lit(None))).alias("good")
    )
    matches = RuleIndex(filter_outermost_rules(expanded_rules, "good")).match(imports)
    base_totals = matches.groupBy("t", "importer_iso3", "exporter_iso3", "good").agg(
        *flow_total_aggregates()
    )
    country_groupings = [
        ["importer_iso3", "exporter_iso3"],
        ["importer_iso3"],
        ["exporter_iso3"],
        [],
    ]
    grouping_sets = [["t", *country_cols, "good"] for country_cols in country_groupings]
    return base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *subtotal_aggregates()
    )


def roll_up_product_hierarchy(flagged_imports: DataFrame) -> DataFrame:
    """Aggregate total and ``at_risk`` import value at the chapter, heading and product levels."""
    at_risk_origin = when(col("at_risk"), col("exporter_iso3")).alias("origin")
    return (
        flagged_imports.groupBy("k", at_risk_origin)
        .agg(total().alias(VALUE_COLUMN))
        .withColumn("code_level", explode(lit(list(CODE_LEVELS))))
        .groupBy("code_level", left("k", "code_level").alias("code"))
        .agg(
            total().alias("import_value_usd"),
            total(where=col("origin").isNotNull()).alias("at_risk_value_usd"),
            count_distinct("origin").alias("at_risk_origins"),
        )
        .withColumn(
            "at_risk_share", safe_divide("at_risk_value_usd", "import_value_usd")
        )
    )


def estimate_distinct_sources(flows: DataFrame) -> DataFrame:
    """Count flows and estimate distinct (exporter, product) pairs, cubed by importer and year.

    One HLL sketch is built per importer and year; the coarser levels merge those sketches.
    """
    sketch = hll_sketch_agg(xxhash64("exporter_iso3", "k"), SKETCH_SIZE_LOG2)
    base_sketches = flows.groupBy("importer_iso3", "t").agg(
        count("*").alias("flow_count"), sketch.alias("sketch")
    )
    return base_sketches.cube("importer_iso3", "t").agg(
        F.sum("flow_count").alias("flow_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("source_count"),
    )


def find_heavy_hitter_headings(
    flows: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the (exporter, heading) pairs that account for at least ``min_share`` of the total positive value.

    Countries and headings have bounded cardinality, so exact partial aggregates are as small as a sketch would be.
    """
    positive_flows = flows.filter(col(VALUE_COLUMN) > 0)
    heading_totals = materialize(
        positive_flows.groupBy("exporter_iso3", heading("k").alias("heading")).agg(
            F.sum(VALUE_COLUMN).alias(VALUE_COLUMN)
        )
    )
    grand_total = heading_totals.agg(F.sum(col(VALUE_COLUMN).cast("double"))).scalar()
    return heading_totals.filter(col(VALUE_COLUMN) >= grand_total * min_share)


@job
def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute each year's exposure for every combination of importer, origin and good, without double counting."""
    screening = Screening.of(spark, data_dir)
    return cube_exposure(screening.imports(), screening.rules)


@job
def product_tree_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the at-risk share of member imports at the chapter, heading and product levels."""
    screening = Screening.of(spark, data_dir)
    return roll_up_product_hierarchy(screening.index.flag(screening.imports(year)))


@job
def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct at-risk (origin, product) pairs for each member, per year and overall."""
    return estimate_distinct_sources(Screening.of(spark, data_dir).imports_at_risk())


@job
def heavy_origin_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (origin, heading) pairs that dominate world trade in listed goods."""
    screening = Screening.of(spark, data_dir)
    heavy_hitters = find_heavy_hitter_headings(screening.flows_at_risk())
    return heavy_hitters.withColumnRenamed(VALUE_COLUMN, "estimated_value_usd")
