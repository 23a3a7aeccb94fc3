"""Tables maintained from the revision feed: the current flows and their version history (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit

from lanescope.catalog import job
from lanescope.functions.keys import FLOW_KEY
from lanescope.functions.measures import AMOUNT_TYPE
from lanescope.operators.cleaning import normalize_flow_keys
from lanescope.operators.materialize import KeySet, broadcast_if_small
from lanescope.operators.ordering import (
    BLOCK_COL,
    POSITION_COL,
    dispatch_by_group_size,
    sort_into_blocks,
)
from lanescope.operators.revisions import (
    PUBLICATION_ORDER,
    merge_versions,
    build_initial_versions,
    build_revised_versions,
    filter_valid_revisions,
)
from lanescope.sources.flow_store import DEFAULT_EXPORTER_BUCKETS, FlowStore
from lanescope.sources.tables import read_table
from lanescope.sources.workspace import resolve_output_dir


def merge_revisions(
    store: FlowStore, revisions: DataFrame, raw_flows: DataFrame
) -> None:
    """Merge a batch of revisions into a store of flow versions, rewriting only the affected partitions.

    ``raw_flows`` is read only to initialize the store.
    """
    new_versions = build_revised_versions(filter_valid_revisions(revisions))
    if store.exists():
        store.update(
            new_versions,
            lambda stored_versions: merge_versions(stored_versions, new_versions),
        )
    else:
        store.create(
            merge_versions(
                build_initial_versions(
                    normalize_flow_keys(raw_flows), shuffle_first=True
                ),
                new_versions,
            )
        )


def compute_validity_periods(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and add ``valid_to`` and ``version_no``.

    ``valid_to`` is the publication time of the key's next version. ``version_no`` is the key's running count of upserts.
    """
    return dispatch_by_group_size(
        versions,
        FLOW_KEY,
        in_one_task=_compute_periods_by_window,
        in_blocks=_compute_periods_across_blocks,
    )


def _compute_periods_by_window(versions: DataFrame) -> DataFrame:
    history_window = Window.partitionBy(*FLOW_KEY).orderBy(*PUBLICATION_ORDER)
    # Repartition by key first so that the deduplication and the window share one shuffle.
    return (
        versions.repartition(*FLOW_KEY)
        .distinct()
        .withColumns(
            {
                "valid_to": lead("published_at").over(history_window),
                "version_no": count_if(~col("deleted")).over(history_window),
            }
        )
    )


def _compute_periods_across_blocks(versions: DataFrame) -> DataFrame:
    """Compute validity periods for skewed keys that span multiple blocks.

    Each block is joined to its key's upsert count in preceding blocks and the start time of the next block.
    """
    blocks = sort_into_blocks(versions.distinct(), [*FLOW_KEY, *PUBLICATION_ORDER])
    upsert_count = count_if(~col("deleted"))
    cross_block_window = Window.partitionBy(*FLOW_KEY).orderBy(BLOCK_COL)
    block_boundaries = (
        blocks.groupBy(*FLOW_KEY, BLOCK_COL)
        .agg(upsert_count.alias("upserts"), F.min("published_at").alias("start"))
        .select(
            *FLOW_KEY,
            BLOCK_COL,
            (F.sum("upserts").over(cross_block_window) - col("upserts")).alias(
                "upserts_before"
            ),
            lead("start").over(cross_block_window).alias("next_start"),
        )
        .filter((col("upserts_before") > 0) | col("next_start").isNotNull())
    )
    block_window = Window.partitionBy(*FLOW_KEY, BLOCK_COL).orderBy(POSITION_COL)
    return blocks.join(
        broadcast_if_small(block_boundaries), [*FLOW_KEY, BLOCK_COL], "left"
    ).select(
        *versions.columns,
        coalesce(lead("published_at").over(block_window), "next_start").alias(
            "valid_to"
        ),
        (coalesce("upserts_before", lit(0)) + upsert_count.over(block_window)).alias(
            "version_no"
        ),
    )


def extend_history(store: FlowStore, revisions: DataFrame) -> None:
    """Add a batch of revisions to the history, recomputing validity periods for the affected keys.

    Deletes are stored as tombstones because they may end the validity period of a late-arriving version.
    """
    new_versions = build_revised_versions(filter_valid_revisions(revisions))

    def merge_history(stored_versions: DataFrame) -> DataFrame:
        revised_keys = KeySet(new_versions, FLOW_KEY)
        recomputed = compute_validity_periods(
            revised_keys.keep(stored_versions)
            .select(*new_versions.columns)
            .unionByName(new_versions)
        )
        return revised_keys.exclude(stored_versions).unionByName(recomputed)

    if store.exists():
        store.update(new_versions, merge_history)
    else:
        store.create(compute_validity_periods(new_versions))


@job
def merge_flow_revisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_EXPORTER_BUCKETS,
) -> DataFrame:
    """Merge upserts and deletes into the stored flows. The result is independent of arrival order."""
    store = FlowStore(
        spark, f"{resolve_output_dir(spark, output)}/merged_flows", buckets
    )
    merge_revisions(
        store,
        read_table(spark, data_dir, "flow_revisions"),
        read_table(spark, data_dir, "trade_flows"),
    )
    return (
        store.read().filter(~col("deleted")).select(*FLOW_KEY, "v", "q", "revision_id")
    )


@job
def flow_version_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_EXPORTER_BUCKETS,
) -> DataFrame:
    """Maintain a history of every published version of each revised flow, with its validity period."""
    store = FlowStore(
        spark, f"{resolve_output_dir(spark, output)}/flow_history", buckets
    )
    extend_history(store, read_table(spark, data_dir, "flow_revisions"))
    upserts = (
        store.read()
        .filter(~col("deleted"))
        .withColumnRenamed("published_at", "valid_from")
    )
    amount_cols = [col(name).cast(AMOUNT_TYPE) for name in ("v", "q")]
    return upserts.select(
        "revision_id", *FLOW_KEY, *amount_cols, "valid_from", "valid_to", "version_no"
    )
