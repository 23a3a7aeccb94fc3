"""Trade bloc membership and bloc-level exposure, treating each bloc as a single importer."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, array_compact, col, explode, row_number, when

from lanescope.functions.measures import (
    VALUE_COLUMN,
    WEIGHT_COLUMN,
    ranking_order,
    totals,
)
from lanescope.operators.exposure import summarize_importers
from lanescope.presets import TOP_GOODS
from lanescope.sources.tables import create_literal_df

Blocs = Mapping[str, Sequence[str]]


def select_members_in_scope(bloc_members: DataFrame, blocs: Blocs) -> DataFrame:
    """Return the ``iso3`` of every member of a reported bloc. Not deduplicated: a country appears once per group."""
    groups = sorted({group for bloc_groups in blocs.values() for group in bloc_groups})
    return bloc_members.filter(col("bloc").isin(groups)).select("iso3")


def union_bloc_members(bloc_members: DataFrame, blocs: Blocs) -> DataFrame:
    """Return the distinct (``bloc``, ``iso3``) pairs for blocs defined as unions of the membership table's groups."""
    labels = [when(col("bloc").isin(*groups), label) for label, groups in blocs.items()]
    return bloc_members.select(
        explode(array_compact(array(*labels))).alias("bloc"), "iso3"
    ).distinct()


def filter_importers(flows: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the flows whose importer matches an ``iso3`` in ``members``."""
    return flows.join(
        members.select("iso3"), col("importer_iso3") == col("iso3"), "left_semi"
    )


def roll_up_blocs(exposure: DataFrame, membership: DataFrame) -> DataFrame:
    """Roll up exposure of any grain from importers to blocs. In the result, ``importer_iso3`` holds the bloc label."""
    group_columns = [
        name
        for name in exposure.columns
        if name not in ("importer_iso3", VALUE_COLUMN, WEIGHT_COLUMN)
    ]
    exposure_with_bloc = exposure.join(membership, col("importer_iso3") == col("iso3"))
    return exposure_with_bloc.groupBy(
        col("bloc").alias("importer_iso3"), *group_columns
    ).agg(*totals())


def rank_within_bloc(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add ``row_no`` within each bloc, largest first. A bloc has at most one row per rule regardless of flow count."""
    rank_window = Window.partitionBy("importer_iso3").orderBy(
        *ranking_order(*tiebreakers)
    )
    return df.withColumn("row_no", row_number().over(rank_window).cast("long"))


def select_top_goods(bloc_goods: DataFrame, top_n: int = TOP_GOODS) -> DataFrame:
    """Return each bloc's ``top_n`` goods from totals per bloc and good, with their rank in ``row_no``."""
    return rank_within_bloc(bloc_goods, "good").filter(col("row_no") <= top_n)


def summarize_blocs(bloc_goods: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Summarize totals per bloc and good to one row per label. Blocs with no exposure get 0 and an empty top good."""
    all_blocs = create_literal_df(
        bloc_goods.sparkSession, ["importer_iso3"], [(label,) for label in labels]
    )
    summaries = summarize_importers(bloc_goods)
    return all_blocs.join(summaries, "importer_iso3", "left").fillna(0).fillna("")
