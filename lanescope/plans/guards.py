"""Checks that four required pipeline stages are non-empty. An empty stage indicates bad input, not zero risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lanescope.catalog import job
from lanescope.functions.measures import total
from lanescope.operators.countries import add_country_flag, get_listed_origins
from lanescope.operators.rules import expand_risk_rules, get_good_code_pairs
from lanescope.plans.screening import Screening
from lanescope.presets import REPORT_YEAR

_EMPTY_STAGE_MESSAGES = {
    "origins": "No country on the risk list resolves to an ISO3 code.",
    "mapped_goods": "No flagged good maps to a product code.",
    "subset": "No trade flow matches a listed origin and good.",
    "scoped_matches": "No trade flow into a member matches a listed origin and good.",
}


class EmptyStageError(ValueError):
    """Raised when a required stage has no rows. ``stage`` holds the stage name."""

    def __init__(self, stage: str):
        super().__init__(_EMPTY_STAGE_MESSAGES[stage])
        self.stage = stage


def require_non_empty_stages(**stages: DataFrame) -> None:
    """Raise :class:`EmptyStageError` for the first empty stage, in argument order."""
    for stage, df in stages.items():
        if df.isEmpty():
            raise EmptyStageError(stage)


def mapped_goods(screening: Screening) -> DataFrame:
    """Expand flagged risk list rows to one row per product code, whether or not their country resolves."""
    return expand_risk_rules(
        screening.flagged(screening.lookup("risk_list")),
        get_good_code_pairs(screening.mapping),
    )


def count_stage_rows(screening: Screening, year: int) -> DataFrame:
    """Return the ``row_count`` and ``ok`` status of each ``stage``, scanning the flows only once."""
    matches_df = screening.matches(year)
    count_dfs = [
        get_listed_origins(screening.listed).agg(count("*").alias("origins")),
        mapped_goods(screening).agg(count("*").alias("mapped_goods")),
        add_country_flag(
            matches_df, "importer_iso3", screening.members, "in_scope"
        ).agg(
            total("listings").alias("subset"),
            count_if("in_scope").alias("scoped_matches"),
        ),
    ]
    origin_counts_df, good_counts_df, flow_counts_df = (
        df.unpivot([], df.columns, "stage", "row_count") for df in count_dfs
    )
    return (
        origin_counts_df.unionByName(good_counts_df)
        .unionByName(flow_counts_df)
        .withColumn("ok", col("row_count") > 0)
    )


@job
def check_stages(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count the rows in each required stage to validate a run before publishing."""
    return count_stage_rows(Screening.of(spark, data_dir), year)
