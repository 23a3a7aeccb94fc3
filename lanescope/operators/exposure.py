"""Aggregate matches into exposure, and exposure into one summary row per importer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lanescope.functions.measures import (
    SUMMED_AMOUNT_TYPE,
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    total,
    total_weight,
    totals,
)
from lanescope.operators.countries import add_country_flag

EXPOSURE_KEY = ("importer_iso3", "exporter_iso3", "good", "hs_code")


def aggregate_exposure(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Sum value and weight by importer, exporter, good and rule code. A flow is counted once per matching rule."""
    return matches.groupBy(*group_cols, *EXPOSURE_KEY).agg(*totals())


def flag_exporter_group(
    exposure: DataFrame, bloc_members: DataFrame, group: str = "EFTA"
) -> DataFrame:
    """Add ``exporter_is_<group>``, indicating whether the exporter belongs to that group."""
    members = bloc_members.filter(col("bloc") == group)
    return add_country_flag(
        exposure, "exporter_iso3", members, f"exporter_is_{group.lower()}"
    )


def aggregate_by_good(exposure: DataFrame, *group_cols: str) -> DataFrame:
    """Sum value and weight by importer and good. Accepts either exposure rows or unaggregated matches."""
    return exposure.groupBy(*group_cols, "importer_iso3", "good").agg(*totals())


def summarize_importers(good_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Return each importer's totals and its top good, with that good's value and weight.

    Expects the output of :func:`aggregate_by_good`. Goods are ranked by value descending, then weight descending, then
    name ascending. A single aggregation computes both the totals and the top good, avoiding a join to a ranked table.
    """
    top_good = F.min(
        struct(
            (-col(VALUE_COLUMN)).alias("value"),
            (-col(WEIGHT_COLUMN)).alias("weight"),
            "good",
        )
    )
    return good_totals.groupBy(*group_cols, "importer_iso3").agg(
        total().alias("total_value_usd"),
        total_weight().alias("total_weight_metric_tons"),
        top_good["good"].alias("top_good"),
        (-top_good["value"]).alias("top_value_usd"),
        (-top_good["weight"]).cast(SUMMED_AMOUNT_TYPE).alias("top_weight_metric_tons"),
    )
