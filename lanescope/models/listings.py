"""Predict the probability that an (origin, good) pair is flagged in the next edition of the risk list.

Each edition yields one example per exported pair that it does not flag. Features are point-in-time: the pair's recent
trade and its listing status in that and earlier editions. The following edition supplies the label.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import covering_codes
from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    has_weight,
    safe_divide,
    total,
)
from lanescope.models.logistic import (
    LABEL_COLUMN,
    fit_logistic_regression,
    evaluate_holdout,
)
from lanescope.operators.cleaning import get_distinct_years
from lanescope.operators.materialize import broadcast_if_small, materialize
from lanescope.operators.ordering import add_row_numbers
from lanescope.operators.rules import is_flagged, get_outermost_codes
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

PAIR_KEY = ["origin_iso3", "good_norm"]
FEATURE_COLUMNS = (
    "log_exports",
    "growth",
    "world_share",
    "price_gap",
    "mentioned",
    "flagged_earlier",
    "origin_listings",
    "good_listings",
)
REG_PARAM = 0.001


def aggregate_exports_by_good(flows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Aggregate exports by origin and mapped good into a ``trade`` map column of totals keyed by year."""
    hs_codes = broadcast_if_small(get_outermost_codes(mapping, "good_norm"))
    yearly_totals = struct(
        total().alias("exports"),
        total(where=has_weight()).alias("weighed_exports"),
        total(col(WEIGHT_COLUMN).cast("double"), where=has_weight()).alias("tons"),
    )
    return (
        flows.filter(col(VALUE_COLUMN) > 0)
        .withColumn("hs_code", explode(covering_codes("k")))
        .join(hs_codes, "hs_code")
        .groupBy(col("exporter_iso3").alias("origin_iso3"), "good_norm", "t")
        .agg(yearly_totals.alias("sums"))
        .groupBy(*PAIR_KEY)
        .agg(map_from_entries(collect_list(struct("t", "sums"))).alias("trade"))
    )


def build_listing_examples(
    screening: Screening, last_trade_year: int
) -> tuple[DataFrame, list[int]]:
    """Return the examples for all editions, and the edition years. The latest edition's examples are unlabeled."""
    editions = screening.lookup("risk_editions")
    edition_years = get_distinct_years(editions, "edition_year")
    if len(edition_years) < 2:
        raise ValueError("Learning what gets listed needs at least two editions.")
    flagged_year = when(
        is_flagged(screening.flags, screening.marker), col("edition_year")
    )
    listing_history = (
        screening.rules_of(editions)
        .groupBy(*PAIR_KEY)
        .agg(
            collect_set("edition_year").alias("mentioned_in"),
            collect_set(flagged_year).alias("flagged_in"),
        )
    )
    pairs = listing_history.join(
        aggregate_exports_by_good(screening.flows(), screening.mapping),
        PAIR_KEY,
        "full",
    )
    features_df = _add_peer_features(
        _build_edition_features(pairs, edition_years, last_trade_year)
    )
    examples = features_df.filter(~col("flagged") & (col("exports") > 0))
    return (
        materialize(
            examples.select(
                *PAIR_KEY, "edition_year", "exports", *FEATURE_COLUMNS, LABEL_COLUMN
            )
        ),
        edition_years,
    )


def _build_edition_features(
    pairs: DataFrame, edition_years: list[int], last_trade_year: int
) -> DataFrame:
    """Build each pair's features and label as of each edition. A mention on the list may be for child labor alone.

    Trade features cover the edition year and the year before, or the last two trade years if the edition is later.
    """
    edition_year = col("edition_year")

    def contains_year(array_column: str, year: Column) -> Column:
        return array_contains(coalesce(array_column, array()), year)

    def lagged_amount(field: str, lag_years: int) -> Column:
        year = least(edition_year, lit(last_trade_year)) - lag_years
        return coalesce(try_element_at("trade", year)[field], lit(0))

    return pairs.select(
        "*", posexplode(lit(edition_years)).alias("edition_no", "edition_year")
    ).select(
        *PAIR_KEY,
        edition_year,
        *[
            (lagged_amount(field, 0) + lagged_amount(field, 1)).alias(field)
            for field in ("exports", "weighed_exports", "tons")
        ],
        (lagged_amount("exports", 0) - lagged_amount("exports", 1)).alias("rise"),
        contains_year("flagged_in", edition_year).alias("flagged"),
        contains_year("mentioned_in", edition_year).alias("mentioned"),
        coalesce(array_min("flagged_in") < edition_year, lit(False)).alias(
            "flagged_earlier"
        ),
        contains_year(
            "flagged_in", get(lit(edition_years), col("edition_no") + 1)
        ).alias(LABEL_COLUMN),
    )


def _add_peer_features(features_df: DataFrame) -> DataFrame:
    """Add features that compare a pair with other origins of the same good and other goods from the same origin."""
    good_window, origin_window = (
        Window.partitionBy("edition_year", name)
        for name in ("good_norm", "origin_iso3")
    )
    world_price = safe_divide(
        F.sum("weighed_exports").over(good_window), F.sum("tons").over(good_window)
    )
    return features_df.withColumns(
        {
            "log_exports": log1p("exports"),
            "growth": safe_divide("rise", "exports"),
            "world_share": safe_divide("exports", F.sum("exports").over(good_window)),
            "price_gap": coalesce(
                log(safe_divide("weighed_exports", "tons") / world_price), lit(0.0)
            ),
            "good_listings": log1p(count_if("flagged").over(good_window)),
            "origin_listings": log1p(count_if("flagged").over(origin_window)),
        }
    )


@job
def listing_likelihood(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank exported, currently unflagged (origin, good) pairs by their probability of being flagged next."""
    examples, edition_years = build_listing_examples(
        Screening.of(spark, data_dir), year
    )
    is_latest_edition = col("edition_year") == edition_years[-1]
    likelihood = fit_logistic_regression(
        examples.filter(~is_latest_edition), FEATURE_COLUMNS, REG_PARAM
    ).alias("likelihood")
    recent_exports = col("exports").alias("recent_exports_usd")
    predictions = examples.filter(is_latest_edition).select(
        *PAIR_KEY, "edition_year", recent_exports, "mentioned", likelihood
    )
    return add_row_numbers(predictions, [desc("likelihood"), *PAIR_KEY])


@job
def listing_model_backtest(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Backtest the listing model on the latest edition, against a baseline that ranks by exports alone."""
    examples, edition_years = build_listing_examples(
        Screening.of(spark, data_dir), year
    )
    likelihood = fit_logistic_regression(
        examples.filter(col("edition_year") < edition_years[-2]),
        FEATURE_COLUMNS,
        REG_PARAM,
    )
    return evaluate_holdout(
        examples.filter(col("edition_year") == edition_years[-2]),
        likelihood,
        "log_exports",
    )
