"""Jobs that expose the derived lookup tables to maintainers of the risk lists and mappings."""

from pyspark.sql import DataFrame, SparkSession

from lanescope.catalog import job
from lanescope.operators import countries, rules
from lanescope.plans.screening import Screening


@job
def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every known country name and ISO code to one ISO3 code, showing overrides and ambiguous names."""
    return Screening.of(spark, data_dir).aliases


@job
def resolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flagged risk list rows with the ISO3 code resolved from their free-text country name."""
    return Screening.of(spark, data_dir).listed.select(
        "country", "good", "country_norm", "country_iso3"
    )


@job
def unresolved_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flagged country names that need a manual alias override before their trade can be screened."""
    return countries.unresolved_countries(Screening.of(spark, data_dir).listed)


@job
def good_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each good's sorted set of product code prefixes from the raw tariff mapping."""
    return rules.good_code_crosswalk(Screening.of(spark, data_dir).mapping)


@job
def risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile the risk list into the (origin, good, code prefix) rules used to screen flows."""
    return Screening.of(spark, data_dir).rules
