"""Market analysis: supplier concentration, export market dependence, alternative suppliers and importer similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from lanescope.catalog import job
from lanescope.functions.keys import LANE_KEY
from lanescope.functions.measures import VALUE_COLUMN, safe_divide, total
from lanescope.operators.blocs import filter_importers
from lanescope.operators.countries import add_country_flag
from lanescope.operators.gram import compute_column_dot_products
from lanescope.operators.matching import RuleIndex, aggregate_lanes
from lanescope.operators.materialize import materialize
from lanescope.operators.rules import filter_outermost_rules
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

MAX_ALTERNATIVES = 3


def measure_concentration(flagged_lanes_df: DataFrame) -> DataFrame:
    """Compute the supplier Herfindahl index and top supplier for each importer and product with an ``at_risk`` lane."""
    value = col(VALUE_COLUMN).cast("double")
    top_supplier = F.min(struct((-col(VALUE_COLUMN)).alias("value"), "exporter_iso3"))[
        "exporter_iso3"
    ]
    markets_df = flagged_lanes_df.groupBy("importer_iso3", "k").agg(
        F.sum(VALUE_COLUMN).alias("import_value_usd"),
        count("*").alias("supplier_count"),
        (F.sum(value * value) / F.pow(F.sum(VALUE_COLUMN), 2)).alias("concentration"),
        safe_divide(total(where=col("at_risk")), F.sum(VALUE_COLUMN)).alias(
            "at_risk_share"
        ),
        top_supplier.alias("top_supplier_iso3"),
    )
    return markets_df.filter(col("at_risk_share") > 0)


def measure_market_dependence(screening: Screening, year: int) -> DataFrame:
    """Sum each listed origin's exports of each good, worldwide and per bloc, counting each flow once per good."""
    matches_df = RuleIndex(filter_outermost_rules(screening.rules, "good")).match(
        screening.flows(year)
    )
    markets_df = matches_df.groupBy("exporter_iso3", "good", "importer_iso3").agg(
        total().alias(VALUE_COLUMN)
    )
    for bloc in screening.blocs:
        members_df = screening.membership.filter(col("bloc") == bloc)
        markets_df = add_country_flag(
            markets_df, "importer_iso3", members_df, f"in_{bloc}"
        )
    return markets_df.groupBy("exporter_iso3", "good").agg(
        total().alias("world_value_usd"),
        *[
            total(where=col(f"in_{bloc}")).alias(f"{bloc.lower()}_value_usd")
            for bloc in screening.blocs
        ],
        count("*").alias("market_count"),
    )


def find_alternative_suppliers(
    flagged_lanes_df: DataFrame, members_df: DataFrame, top_n: int = MAX_ALTERNATIVES
) -> DataFrame:
    """Return the ``top_n`` unlisted exporters, other than the importer, per member and product with an ``at_risk`` lane."""
    lanes_df = materialize(flagged_lanes_df)
    unlisted_df = lanes_df.filter(~col("at_risk"))
    at_risk_df = filter_importers(lanes_df.filter("at_risk"), members_df)
    exposure_df = at_risk_df.groupBy("importer_iso3", "k").agg(
        F.sum(VALUE_COLUMN).alias("at_risk_value_usd")
    )
    rank_order = [desc("world_value_usd"), "exporter_iso3"]
    # Keep one extra candidate per product, since the importer itself may be among the top exporters.
    top_exporters_df = (
        unlisted_df.groupBy("k", "exporter_iso3")
        .agg(F.sum(VALUE_COLUMN).alias("world_value_usd"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("k").orderBy(*rank_order))
        )
        .filter(col("place") <= top_n + 1)
    )
    alternatives_df = (
        exposure_df.join(top_exporters_df, "k")
        .filter(col("exporter_iso3") != col("importer_iso3"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("k", "importer_iso3").orderBy(*rank_order)
            ),
        )
        .filter(col("place") <= top_n)
    )
    return alternatives_df.join(
        filter_importers(unlisted_df, members_df), list(LANE_KEY), "left"
    ).select(
        "importer_iso3",
        "k",
        col("exporter_iso3").alias("supplier_iso3"),
        "place",
        "at_risk_value_usd",
        "world_value_usd",
        coalesce(VALUE_COLUMN, lit(0)).alias("current_value_usd"),
    )


def compute_importer_similarity(lanes_df: DataFrame) -> DataFrame:
    """Compute the cosine similarity of importers' value vectors by exporter and product, for pairs that overlap."""
    dot_products_df = compute_column_dot_products(
        lanes_df, ["exporter_iso3", "k"], "importer_iso3", VALUE_COLUMN
    )
    squared_norm = F.max(when(col("column_a") == col("column_b"), col("product")))
    norm_a, norm_b = (
        sqrt(squared_norm.over(Window.partitionBy(col_name)))
        for col_name in ("column_a", "column_b")
    )
    pairs_df = dot_products_df.select(
        col("column_a").alias("importer_a"),
        col("column_b").alias("importer_b"),
        col("shared_rows").alias("shared_sources"),
        (col("product") / (norm_a * norm_b)).alias("similarity"),
    )
    return pairs_df.filter(col("importer_a") < col("importer_b"))


@job
def supplier_concentration(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Measure supplier concentration for each product that a member imports from listed origins."""
    screening = Screening.of(spark, data_dir)
    return measure_concentration(
        screening.index.flag(aggregate_lanes(screening.imports(year)))
    )


@job
def origin_market_dependence(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Measure each listed origin's dependence on the EU and EEA markets per good, to gauge the blocs' leverage."""
    dependence_df = measure_market_dependence(Screening.of(spark, data_dir), year)
    return dependence_df.withColumn(
        "eea_share", safe_divide("eea_value_usd", "world_value_usd")
    )


@job
def alternative_suppliers(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List the three largest unlisted exporters of each product that a member imports from listed origins."""
    screening = Screening.of(spark, data_dir)
    return find_alternative_suppliers(
        screening.index.flag(aggregate_lanes(screening.flows(year))), screening.members
    )


@job
def importer_similarity(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find members with similar at-risk imports, so that their authorities can share investigations."""
    return compute_importer_similarity(
        aggregate_lanes(Screening.of(spark, data_dir).imports_at_risk(year))
    )
