"""Detect possible rerouting of goods to members through third countries after their origin was listed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from lanescope.catalog import job
from lanescope.functions.measures import VALUE_COLUMN
from lanescope.operators.countries import add_country_flag
from lanescope.operators.matching import match_products
from lanescope.operators.materialize import materialize
from lanescope.operators.rules import filter_outermost_rules
from lanescope.plans.screening import Screening

_LISTING_KEY = ["good_norm", "listed_year"]


def find_rerouting_hubs(screening: Screening, editions_df: DataFrame) -> DataFrame:
    """Find the hubs through which each listed origin may have rerouted its exports of a good to members.

    A hub is flagged if, in the year of first listing, origin-to-member exports fell while origin-to-hub and
    hub-to-member exports both rose. Members and countries listed for the good in that edition are excluded as hubs.
    The suspect value is the smallest of the three changes and is not apportioned across hubs or origins.
    """
    rules_df = screening.rules_of(screening.flagged(editions_df)).withColumnRenamed(
        "edition_year", "listed_year"
    )
    rules_df = materialize(rules_df.select("origin_iso3", "hs_code", *_LISTING_KEY))
    first_listed_df = rules_df.groupBy("origin_iso3", "hs_code", "good_norm").agg(
        F.min("listed_year").alias("listed_year")
    )
    yoy_changes_df = materialize(
        _compute_listing_year_increases(screening, first_listed_df)
    )

    yoy_change = col("rise")
    is_to_members = col("hub_iso3").isNull()
    origin_col, hub_col = (
        col("exporter_iso3").alias(name) for name in ("origin_iso3", "hub_iso3")
    )
    direct_df = yoy_changes_df.filter(is_to_members & (yoy_change < 0)).select(
        *_LISTING_KEY, origin_col, (-yoy_change).alias("direct_drop_usd")
    )
    inflow_df = yoy_changes_df.filter(yoy_change > 0).select(
        *_LISTING_KEY, origin_col, "hub_iso3", yoy_change.alias("hub_inflow_rise_usd")
    )
    outflow_df = yoy_changes_df.filter(is_to_members & (yoy_change > 0)).select(
        *_LISTING_KEY, hub_col, yoy_change.alias("hub_outflow_rise_usd")
    )
    change_cols = ["direct_drop_usd", "hub_inflow_rise_usd", "hub_outflow_rise_usd"]
    return (
        direct_df.join(first_listed_df, [*_LISTING_KEY, "origin_iso3"], "left_semi")
        .join(inflow_df, [*_LISTING_KEY, "origin_iso3"])
        .join(outflow_df, [*_LISTING_KEY, "hub_iso3"])
        .join(
            rules_df.withColumnRenamed("origin_iso3", "hub_iso3"),
            [*_LISTING_KEY, "hub_iso3"],
            "left_anti",
        )
        .select("origin_iso3", "good_norm", "hub_iso3", "listed_year", *change_cols)
        .withColumn("suspect_value_usd", least(*change_cols))
    )


def _compute_listing_year_increases(
    screening: Screening, first_listed_df: DataFrame
) -> DataFrame:
    """Compute the year-over-year change (``rise``) per exporter, good and ``hub_iso3`` (null for all members combined)."""
    hs_codes_df = filter_outermost_rules(
        first_listed_df.withColumn("origin_iso3", lit("")), *_LISTING_KEY
    ).select(*_LISTING_KEY, "hs_code")
    flows_df = screening.flows().filter(
        (col(VALUE_COLUMN) > 0) & (col("exporter_iso3") != col("importer_iso3"))
    )
    sign = when(col("t") == col("listed_year"), 1).when(
        col("t") == col("listed_year") - 1, -1
    )
    matched_df = match_products(flows_df, hs_codes_df).filter(sign.isNotNull())
    hub_col = when(~col("to_member"), col("importer_iso3")).alias("hub_iso3")
    flagged_df = add_country_flag(
        matched_df, "importer_iso3", screening.members, "to_member"
    )
    return flagged_df.groupBy(*_LISTING_KEY, "exporter_iso3", hub_col).agg(
        F.sum(sign * col(VALUE_COLUMN)).alias("rise")
    )


@job
def rerouting_after_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find third countries through which a good may have been rerouted to members after its origin was listed."""
    screening = Screening.of(spark, data_dir)
    return find_rerouting_hubs(screening, screening.lookup("risk_editions"))
