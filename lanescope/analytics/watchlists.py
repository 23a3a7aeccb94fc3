"""User-defined rule sets. They grow with the number of users, so they are never joined to individual flows.

Both flows and rules are pre-aggregated by origin and code. This bounds the fan-out of every join, no matter how many
watchlists contain a popular code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    left,
    length,
    substring,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import HEADING_DIGITS, LANE_KEY, covering_codes, heading
from lanescope.functions.measures import (
    VALUE_COLUMN,
    flow_total_aggregates,
    subtotal_aggregates,
    total,
)
from lanescope.operators.cleaning import (
    drop_blank_codes,
    drop_incomplete_rows,
    normalize_code_columns,
)
from lanescope.operators.matching import RuleIndex, aggregate_lanes
from lanescope.operators.materialize import broadcast_if_small, materialize
from lanescope.operators.rules import flag_outermost_rules
from lanescope.operators.similar_sets import similar_sets
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR
from lanescope.sources.tables import read_table

MIN_SIMILARITY_PERCENT = 80

_RULE_KEY = ["origin_iso3", "hs_code"]
_SOURCE_KEY = ["exporter_iso3", "k"]


def compile_watchlists(watch_rules: DataFrame) -> DataFrame:
    """Return each watchlist's distinct (origin, normalized code) pairs. Origins are kept as is; ``good`` is ignored."""
    valid_rules = drop_blank_codes(
        drop_incomplete_rows(watch_rules, "origin_iso3"), "hs_code"
    )
    return (
        normalize_code_columns(valid_rules, hs_code="hs_code")
        .select("watchlist_id", *_RULE_KEY)
        .distinct()
    )


def remove_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop compiled rules covered by a shorter code prefix, and count how many rules each remaining one covers."""
    flagged_rules = flag_outermost_rules(rules, "watchlist_id")
    by_outermost_code = flagged_rules.groupBy(
        "watchlist_id", "origin_iso3", col("outermost_code").alias("hs_code")
    )
    return by_outermost_code.agg((count("*") - 1).alias("covered_rules"))


def aggregate_by_code_prefix(flows: DataFrame) -> DataFrame:
    """Aggregate flows by origin and every prefix of their product code."""
    source_totals = flows.groupBy(*_SOURCE_KEY).agg(*flow_total_aggregates())
    return (
        _explode_code_prefixes(source_totals)
        .groupBy(*_RULE_KEY)
        .agg(*subtotal_aggregates())
    )


def aggregate_by_watchlist(flows: DataFrame, watch_rules: DataFrame) -> DataFrame:
    """Compute the rule count, matched rule count and flow totals per watchlist, counting each flow once."""
    prefix_totals = broadcast_if_small(aggregate_by_code_prefix(flows))
    rules = flag_outermost_rules(compile_watchlists(watch_rules), "watchlist_id").join(
        prefix_totals, _RULE_KEY, "left"
    )
    # ID-only rows do not affect the aggregates, but keep watchlists with no valid rules in the output.
    with_all_watchlists = rules.unionByName(
        watch_rules.select("watchlist_id"), allowMissingColumns=True
    )
    return with_all_watchlists.groupBy("watchlist_id").agg(
        count("hs_code").alias("rule_count"),
        count("flow_count").alias("matched_rules"),
        *subtotal_aggregates(where=col("is_outermost")),
    )


def flag_lanes(lanes: DataFrame, index: RuleIndex, rules: DataFrame) -> DataFrame:
    """Return lanes matching the risk list or any compiled watchlist rule, with a risk flag and a watchlist count."""
    lanes = materialize(lanes)
    flagged_rules = flag_outermost_rules(rules, "watchlist_id")
    watchlist_counts = flagged_rules.groupBy(*_RULE_KEY).agg(
        count_if("is_outermost").alias("lists")
    )
    # Matching codes are prefixes of the product code, so take the max length; a max over strings would force a sort.
    longest_code = left("k", F.max(length("hs_code")))
    watchlist_matches = (
        _join_matching_codes(lanes.select(*_SOURCE_KEY).distinct(), watchlist_counts)
        .groupBy(*_SOURCE_KEY)
        .agg(
            total("lists").alias("watchlist_count"),
            longest_code.alias("longest_watch_code"),
        )
    )
    return (
        index.flag(lanes)
        .join(broadcast_if_small(watchlist_matches), _SOURCE_KEY, "left")
        .filter(col("at_risk") | col("watchlist_count").isNotNull())
        .fillna(0, "watchlist_count")
        .select(
            *LANE_KEY,
            VALUE_COLUMN,
            col("at_risk").alias("on_risk_list"),
            "watchlist_count",
            "longest_watch_code",
        )
    )


def _join_matching_codes(sources: DataFrame, codes: DataFrame) -> DataFrame:
    """Join each (exporter, product) pair to its matching codes, shuffling on two prefixes instead of all six.

    A code's join key is its heading, or its first digit if it is shorter. Each key has at most 111 codes per origin.
    """
    code_length = length("hs_code")
    source_prefixes = _explode_code_prefixes(sources).filter(
        code_length.isin(1, HEADING_DIGITS)
    )
    join_prefix = when(
        code_length < HEADING_DIGITS, substring("hs_code", 1, 1)
    ).otherwise(heading("hs_code"))
    keyed_codes = codes.withColumnRenamed("origin_iso3", "exporter_iso3").withColumn(
        "stem", join_prefix
    )
    candidates = source_prefixes.select(
        *_SOURCE_KEY, col("hs_code").alias("stem")
    ).join(keyed_codes, ["exporter_iso3", "stem"])
    return candidates.filter(col("k").startswith(col("hs_code")))


def _explode_code_prefixes(sources: DataFrame) -> DataFrame:
    """Explode each (exporter, product) pair into one row per code prefix, up to six."""
    prefixes = explode(covering_codes("k")).alias("hs_code")
    return sources.select("*", col("exporter_iso3").alias("origin_iso3"), prefixes)


@job
def watchlist_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Screen member imports against all watchlists at once and aggregate exposure per watchlist."""
    screening = Screening.of(spark, data_dir)
    return aggregate_by_watchlist(
        screening.imports(year), screening.tables["watch_rules"]
    )


@job
def watchlist_lane_hits(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Show whether each flagged trade lane matches the risk list and how many watchlists it matches."""
    screening = Screening.of(spark, data_dir)
    rules = compile_watchlists(screening.tables["watch_rules"])
    return flag_lanes(aggregate_lanes(screening.flows(year)), screening.index, rules)


@job
def minimal_watch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each watchlist to a minimal equivalent rule set by dropping duplicates and codes covered by a prefix."""
    return remove_redundant_rules(
        compile_watchlists(read_table(spark, data_dir, "watch_rules"))
    )


@job
def similar_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of watchlists that share at least 80 percent of their rules, as candidates for merging."""
    rules = compile_watchlists(read_table(spark, data_dir, "watch_rules"))
    pairs = similar_sets(rules, "watchlist_id", MIN_SIMILARITY_PERCENT)
    return pairs.toDF("watchlist_a", "watchlist_b", "shared_rules", "similarity")
