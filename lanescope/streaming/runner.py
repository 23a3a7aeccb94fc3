"""Shared streaming utilities: file sources, idempotent sinks and query startup."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanescope.operators.materialize import materialize
from lanescope.sources import files
from lanescope.sources.schemas import SCHEMAS
from lanescope.sources.stored_table import StoredTable
from lanescope.sources.tables import create_empty_df, table_path

Transform = Callable[[DataFrame], DataFrame]

# Split a large backlog into micro-batches of this size, so an interruption loses at most one batch of work.
MAX_BYTES_PER_BATCH = 256 * 1024**3
BATCHES_PER_COMPACTION = 100

# State grows with the input, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_CONF_LOCK = Lock()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table in ``data_dir`` as a streaming DataFrame with its declared schema."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**limit)
        .parquet(path)
        .select(*SCHEMAS[name].names)
    )


def checkpoint_path(output: str, name: str) -> str:
    """Return the checkpoint location for the stream that writes ``name`` under ``output``."""
    return f"{output}/_checkpoints/{name}"


@dataclass(frozen=True)
class Stream:
    """A configured streaming query. Restarting it with the same ``checkpoint`` resumes where it stopped."""

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``."""
        with _CONF_LOCK, _with_default_conf(self.spark, _STATE_STORE_CONF):
            return (
                self.writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the current result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to the table. Spark may replay the last batch on restart."""
    return table.note("batch_id", -1) >= batch_id


def append_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if it is already committed."""
    if not is_batch_committed(table, batch_id):
        table.append(batch_df, batch_id=batch_id)


def append_batch_with_compaction(
    table: StoredTable,
    batch_df: DataFrame,
    batch_id: int,
    compact: Transform = lambda df: df,
) -> None:
    """Like :func:`append_batch`, but periodically rewrite the table with ``compact``. For tables read every batch."""
    if (batch_id + 1) % BATCHES_PER_COMPACTION:
        append_batch(table, batch_df, batch_id)
    elif not is_batch_committed(table, batch_id):
        table.overwrite(compact(table.read().unionByName(batch_df)), batch_id=batch_id)


def write_aggregate_snapshot(
    agg_df: DataFrame, output: str, name: str, finalize: Transform
) -> Stream:
    """Overwrite the table with ``finalize`` of the complete aggregate on each batch. Requires low-cardinality keys."""
    spark = agg_df.sparkSession
    schema = finalize(create_empty_df(spark, agg_df.schema)).schema
    table = StoredTable(spark, f"{output}/{name}", schema=schema)
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: table.overwrite(finalize(df))
    )
    return Stream(spark, writer, checkpoint_path(output, name), table.read)


def upsert_aggregate_partitions(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    partition_expr: Column,
    output: str,
    name: str,
    finalize: Transform | None = None,
) -> Stream:
    """Upsert a growing streaming aggregate into a partitioned table, rewriting only the partitions a batch changes.

    ``partition_expr`` must be an integer determined by ``key_cols``. If ``finalize`` is given, the table holds its
    result for each partition, and the aggregate rows are stored in a separate table. Replaying a batch is idempotent.
    """
    spark = agg_df.sparkSession

    def assign_partitions(df: DataFrame) -> DataFrame:
        return df.withColumn("part", partition_expr).hint("rebalance", "part")

    def get_table(df: DataFrame, table_name: str) -> StoredTable:
        return StoredTable(
            spark, f"{output}/{table_name}", ["part"], assign_partitions(df).schema
        )

    empty_df = create_empty_df(spark, agg_df.schema)
    groups_table = get_table(empty_df, f"{name}_groups" if finalize else name)
    result_table = get_table(finalize(empty_df), name) if finalize else groups_table

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates = materialize(batch_df.withColumn("part", partition_expr))
        changed_partitions = groups_table.update(
            updates,
            lambda existing: assign_partitions(
                existing.join(updates, list(key_cols), "anti").unionByName(updates)
            ),
        )
        if finalize and changed_partitions:
            result_table.replace_partitions(
                assign_partitions(finalize(groups_table.read(changed_partitions))),
                changed_partitions,
            )

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return Stream(
        spark,
        writer,
        checkpoint_path(output, name),
        lambda: result_table.read().drop("part"),
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
