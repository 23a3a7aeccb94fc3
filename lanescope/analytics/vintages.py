"""Point-in-time exposure, based only on the revisions received as of each date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    make_ym_interval,
    sequence,
    struct,
)

from lanescope.catalog import job
from lanescope.functions.keys import FLOW_KEY
from lanescope.functions.measures import (
    SUMMED_AMOUNT_TYPE,
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    subtotal_aggregates,
)
from lanescope.functions.times import utc_month
from lanescope.operators.cleaning import filter_year, normalize_flow_keys
from lanescope.operators.materialize import materialize
from lanescope.operators.revisions import (
    VERSION_COLUMNS,
    build_initial_versions,
    build_revised_versions,
    filter_valid_revisions,
    version_deltas,
)
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

_COUNTRY_COLUMNS = ("exporter_iso3", "importer_iso3")


def compute_monthly_changes(screening: Screening, year: int) -> DataFrame:
    """Compute match count, value and weight deltas per importer and ``month`` received; a null month is the baseline.

    Revisions are merged once for all months, not once per month: a key's effective version is the running maximum of
    its latest version in each month, and only the deltas between effective versions are summed.
    """
    flows = normalize_flow_keys(screening.raw_flows(year))
    revisions = filter_valid_revisions(
        filter_year(screening.tables["flow_revisions"], year)
    )
    versions = build_initial_versions(
        screening.bearing_on_exposure(flows), *_COUNTRY_COLUMNS
    ).unionByName(
        build_revised_versions(
            screening.bearing_on_exposure(revisions),
            *_COUNTRY_COLUMNS,
            utc_month("received_at").alias("month")
        ),
        allowMissingColumns=True,
    )
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy("month")
    deltas = (
        versions.groupBy(*FLOW_KEY, *_COUNTRY_COLUMNS, "month")
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("winner"))
        .withColumn(
            "before",
            F.max("winner").over(
                flow_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            *_COUNTRY_COLUMNS,
            "k",
            "month",
            *version_deltas(col("before"), greatest("before", "winner"))
        )
    )
    return (
        screening.index.match(deltas)
        .groupBy("importer_iso3", "month")
        .agg(*subtotal_aggregates())
    )


def accumulate_vintages(changes: DataFrame, vintages: DataFrame) -> DataFrame:
    """Compute each importer's running totals per ``vintage_month`` with a match, forward-filling unchanged months."""
    first_month, last_month = (
        vintages.agg(agg_func("vintage_month")).scalar() for agg_func in (F.min, F.max)
    )
    running_window = Window.partitionBy("importer_iso3").orderBy("month")
    running_totals = changes.select(
        "importer_iso3",
        coalesce("month", first_month).alias("since"),
        coalesce(add_months(lead("month").over(running_window), -1), last_month).alias(
            "until"
        ),
        F.sum("flow_count").over(running_window).alias("matches"),
        F.sum(VALUE_COLUMN).over(running_window).alias("total_value_usd"),
        F.sum(WEIGHT_COLUMN)
        .over(running_window)
        .cast(SUMMED_AMOUNT_TYPE)
        .alias("total_weight_metric_tons"),
    )
    months = explode(sequence("since", "until", make_ym_interval(months=lit(1))))
    return (
        running_totals.filter((col("matches") > 0) & (col("since") <= col("until")))
        .select(
            months.alias("vintage_month"),
            "importer_iso3",
            "total_value_usd",
            "total_weight_metric_tons",
        )
        .join(vintages, "vintage_month", "left_semi")
    )


@job
def exposure_by_vintage(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconstruct each member's exposure as of the end of every month in which revisions were received."""
    screening = Screening.of(spark, data_dir)
    revision_months = screening.tables["flow_revisions"].select(
        utc_month("received_at").alias("vintage_month")
    )
    return accumulate_vintages(
        compute_monthly_changes(screening, year),
        materialize(revision_months.distinct()),
    )
