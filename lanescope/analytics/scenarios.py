"""Exposure under alternative scenarios: different risk flags, other risk list editions, and expanded code ranges.

Each scenario is encoded in the rules, so every job scans the flows only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
)

from lanescope.catalog import job
from lanescope.functions.measures import flow_total_aggregates, total, totals
from lanescope.operators.countries import add_country_flag
from lanescope.operators.matching import RuleIndex
from lanescope.operators.rules import is_flagged, filter_outermost_rules
from lanescope.plans.screening import Screening
from lanescope.presets import FORCED_LABOR_FLAGS, REPORT_YEAR

FLAG_SCENARIOS = {
    "child_labor": ("child_labor",),
    "forced_labor": ("forced_labor",),
    "forced_child_labor": ("forced_child_labor",),
    "default": FORCED_LABOR_FLAGS,
    "any": ("child_labor", *FORCED_LABOR_FLAGS),
}

# Spelling varies between editions, so goods are identified by their normalized name.
_RULE_KEY = ("origin_iso3", "good_norm", "hs_code")


def compare_flag_scenarios(
    screening: Screening, year: int, scenarios: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate at-risk flows by importer for each named set of flag columns, counting a flow once per scenario."""
    scenario_labels = [
        when(is_flagged(flags, screening.marker), name)
        for name, flags in scenarios.items()
    ]
    listings = screening.lookup("risk_list").withColumn(
        "scenario", explode(array_compact(array(*scenario_labels)))
    )
    index = RuleIndex(filter_outermost_rules(screening.rules_of(listings), "scenario"))
    return (
        index.match(screening.imports(year))
        .groupBy("scenario", "importer_iso3")
        .agg(*flow_total_aggregates())
    )


def compare_risk_lists(
    screening: Screening, new_list: DataFrame, year: int
) -> DataFrame:
    """Aggregate exposure by importer, origin and good, labeled as added, removed or kept by ``new_list``."""
    old_list = screening.lookup("risk_list")
    listings = old_list.withColumn("is_new", lit(False)).unionByName(
        new_list.select(*old_list.columns, lit(True).alias("is_new"))
    )
    status = (
        when(bool_and("is_new"), "added")
        .when(bool_or("is_new"), "kept")
        .otherwise("removed")
    )
    rules = (
        screening.rules_of(screening.flagged(listings))
        .groupBy(*_RULE_KEY)
        .agg(status.alias("status"))
    )
    matches = RuleIndex(filter_outermost_rules(rules, "good_norm", "status")).match(
        screening.imports(year)
    )
    return matches.groupBy("importer_iso3", "exporter_iso3", "good_norm", "status").agg(
        *totals()
    )


def screen_by_edition(screening: Screening, editions: DataFrame) -> DataFrame:
    """Aggregate each year's at-risk imports using the latest edition published as of that year."""
    later_editions = F.filter(
        "all_editions", lambda edition: edition > col("edition_year")
    )
    rules = (
        filter_outermost_rules(
            screening.rules_of(screening.flagged(editions)), "edition_year"
        )
        .withColumn("all_editions", editions.agg(collect_set("edition_year")).scalar())
        .withColumn("replaced_in", array_min(later_editions))
        .drop("all_editions")
    )
    is_effective = (col("t") >= col("edition_year")) & coalesce(
        col("t") < col("replaced_in"), lit(True)
    )
    matches = RuleIndex(rules).match(screening.imports()).filter(is_effective)
    return matches.groupBy("t", "importer_iso3", "edition_year").agg(
        *flow_total_aggregates()
    )


def compare_trade_around_listing(
    screening: Screening, editions: DataFrame
) -> DataFrame:
    """Sum exports to members and non-members per origin and good, for its first listed year and the year before."""
    rules = screening.rules_of(screening.flagged(editions))
    first_listed = rules.groupBy(*_RULE_KEY).agg(
        F.min("edition_year").alias("listed_year")
    )
    matches = RuleIndex(
        filter_outermost_rules(first_listed, "good_norm", "listed_year")
    ).match(screening.flows())
    periods = {
        "before": col("t") == col("listed_year") - 1,
        "after": col("t") == col("listed_year"),
    }
    markets = {"member": col("to_member"), "other": ~col("to_member")}
    aggregates = [
        total(where=in_market & in_period).alias(f"{market}_{period}_usd")
        for market, in_market in markets.items()
        for period, in_period in periods.items()
    ]
    period_matches = matches.filter(periods["before"] | periods["after"])
    with_member_flag = add_country_flag(
        period_matches, "importer_iso3", screening.members, "to_member"
    )
    return with_member_flag.groupBy("origin_iso3", "good_norm", "listed_year").agg(
        *aggregates
    )


@job
def exposure_with_ranges(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute exposure with the mapping's code ranges expanded, so that broadly defined goods are not missed."""
    return Screening.of(spark, data_dir, expand_ranges=True).exposure(year)


@job
def flag_scenario_exposure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each member's exposure under different sets of risk flags."""
    return compare_flag_scenarios(Screening.of(spark, data_dir), year, FLAG_SCENARIOS)


@job
def list_swap_impact(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Show the exposure added and removed when the latest edition replaces the current risk list."""
    screening = Screening.of(spark, data_dir)
    editions = screening.lookup("risk_editions")
    latest_edition = editions.filter(
        col("edition_year") == editions.agg(F.max("edition_year")).scalar()
    )
    return compare_risk_lists(screening, latest_edition, year)


@job
def exposure_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each year's imports against the risk list edition in effect that year."""
    screening = Screening.of(spark, data_dir)
    return screen_by_edition(screening, screening.lookup("risk_editions"))


@job
def listing_trade_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether an origin's exports of a good moved from members to other markets when it was first listed."""
    screening = Screening.of(spark, data_dir)
    return compare_trade_around_listing(screening, screening.lookup("risk_editions"))
