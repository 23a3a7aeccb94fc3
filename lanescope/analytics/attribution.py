"""Exposure attribution without double counting.

The reports count a flow once per matching rule, so goods that share product codes match the same imports. These jobs
measure that overlap and produce additive totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    length,
    sort_array,
    struct,
)

from lanescope.catalog import job
from lanescope.functions.arrays import array_pairs
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import (
    VALUE_COLUMN,
    flow_total_aggregates,
    safe_divide,
    subtotal_aggregates,
    total,
    total_weight,
)
from lanescope.operators.components import connected_components
from lanescope.operators.matching import RuleIndex
from lanescope.operators.materialize import materialize
from lanescope.operators.rules import flag_outermost_rules
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR


def compute_deduplicated_exposure(
    imports_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return each importer's total imports and at-risk imports, counted both once per flow and once per rule."""
    is_outermost = col("is_outermost")
    return (
        RuleIndex(flag_outermost_rules(rules_df))
        .match(imports_df, "left")
        .groupBy("importer_iso3")
        .agg(
            total(where=is_outermost | is_outermost.isNull()).alias("import_value_usd"),
            count_if(is_outermost).alias("at_risk_flows"),
            total(where=is_outermost).alias("at_risk_value_usd"),
            total_weight(where=is_outermost).alias("at_risk_weight_metric_tons"),
            total(where=is_outermost.isNotNull()).alias("per_rule_value_usd"),
        )
        .withColumn(
            "at_risk_share", safe_divide("at_risk_value_usd", "import_value_usd")
        )
    )


def attribute_to_most_specific(
    imports_df: DataFrame, rule_index: RuleIndex
) -> DataFrame:
    """Aggregate exposure, attributing each flow to the rule with the longest code and breaking ties by good name."""
    lanes_df = (
        rule_index.at_risk(imports_df).groupBy(*LANE_KEY).agg(*flow_total_aggregates())
    )
    most_specific_rule = F.min(
        struct((-length("hs_code")).alias("breadth"), "good", "hs_code")
    )
    attributed_df = (
        rule_index.match(lanes_df)
        .groupBy(*lanes_df.columns)
        .agg(most_specific_rule.alias("rule"))
    )
    return attributed_df.groupBy(
        "importer_iso3", "exporter_iso3", "rule.good", "rule.hs_code"
    ).agg(*subtotal_aggregates())


def aggregate_flows_by_good_set(
    imports_df: DataFrame, rule_index: RuleIndex
) -> DataFrame:
    """Aggregate at-risk flows by the sorted set of ``goods`` they match, counting each flow once.

    There is at most one set per rule, so downstream cost is independent of the number of flows.
    """
    exporter_products_df = (
        rule_index.at_risk(imports_df)
        .groupBy("exporter_iso3", "k")
        .agg(*flow_total_aggregates())
    )
    matched_df = (
        rule_index.match(exporter_products_df)
        .groupBy(*exporter_products_df.columns)
        .agg(sort_array(collect_set("good")).alias("goods"))
    )
    return matched_df.groupBy("goods").agg(*subtotal_aggregates())


def compute_good_overlaps(good_sets_df: DataFrame) -> DataFrame:
    """Aggregate the flows shared by each pair of goods. Pairs are generated per set of goods, not per flow."""
    pairs_df = good_sets_df.select(
        "*", inline(array_pairs("goods")).alias("good_a", "good_b")
    )
    return pairs_df.groupBy("good_a", "good_b").agg(*subtotal_aggregates())


def find_good_components(good_sets_df: DataFrame) -> DataFrame:
    """Assign each good a ``family``: its connected component in the graph of goods that share flows."""
    good_sets_df = materialize(good_sets_df.withColumn("node", array_min("goods")))
    components_df = connected_components(good_sets_df.select("node", explode("goods")))
    node_values_df = good_sets_df.groupBy("node").agg(total().alias(VALUE_COLUMN))
    component_window = Window.partitionBy("component")
    return components_df.join(node_values_df, "node", "left").select(
        col("node").alias("good"),
        col("component").alias("family"),
        count("*").over(component_window).alias("family_size"),
        F.sum(VALUE_COLUMN).over(component_window).alias("family_value_usd"),
    )


@job
def exposure_counted_once(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each member's exposure with every flow counted once, alongside its imports and per-rule total."""
    screening = Screening.of(spark, data_dir)
    return compute_deduplicated_exposure(screening.imports(year), screening.rules)


@job
def most_specific_rule_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Attribute each at-risk flow to its most specific rule only, so that totals by good are additive."""
    screening = Screening.of(spark, data_dir)
    attributed_df = attribute_to_most_specific(screening.imports(year), screening.index)
    return attributed_df.select(*attributed_df.drop("flow_count").columns, "flow_count")


@job
def good_overlap_pairs(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find pairs of listed goods that match the same imports, and the amount that is double counted."""
    screening = Screening.of(spark, data_dir)
    return compute_good_overlaps(
        aggregate_flows_by_good_set(screening.imports(year), screening.index)
    )


@job
def good_families(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Group goods that share imports into families whose exposure can be summed without double counting."""
    screening = Screening.of(spark, data_dir)
    return find_good_components(
        aggregate_flows_by_good_set(screening.imports(year), screening.index)
    )
