"""Materialize DataFrames and choose join strategies based on their measured size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    concat_ws,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StringType

from lanescope.sources.workspace import resolve_output_dir, ensure_checkpoint_dir

MAX_BROADCAST_BYTES_KEY = "spark.lanescope.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-field hash table overhead (excluding string data), and the assumed maximum ratio of in-memory to on-disk size.
_BYTES_PER_FIELD = 16
_MAX_COMPRESSION_RATIO = 64


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back so that Spark has accurate size statistics.

    Iterative jobs need this: a checkpoint retains its plan's size estimate, and estimates multiply with every join.
    """
    path = resolve_output_dir(df.sparkSession, None)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_sum(df: DataFrame, amount: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum ``amount`` over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.sum(amount).alias("sum")))
    return materialized_df, observation.get["sum"] or 0


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    return materialize_and_sum(df, lit(1))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of scalar columns and add a broadcast hint if its measured size is within the limit.

    Spark cannot reliably estimate the size of a join or aggregate, so it would start shuffling the flows before
    detecting that the other side is small. Above the limit, the join shuffles and adaptive execution handles skew.
    """
    materialized_df, size_bytes = materialize_and_sum(df, _estimate_row_bytes(df))
    return (
        broadcast(materialized_df)
        if size_bytes <= _get_broadcast_limit(df)
        else materialized_df
    )


def broadcast_by_file_size(df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but without running a job where the size of the table's files settles it."""
    return broadcast(df) if _has_tiny_files(df) else broadcast_if_small(df)


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the source files are tiny, so that grouping and sorting need no shuffle."""
    return df.coalesce(1) if _has_tiny_files(df) else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for file sources, but far too high for joins and non-file sources."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class KeySet:
    """Distinct keys for filtering larger DataFrames. Small key sets are broadcast to avoid a shuffle."""

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self._keys = broadcast_if_small(df.select(*key).distinct())

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return df.join(self._keys, self._key, "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, including rows with a null in any key column."""
        return df.join(self._keys, self._key, "left_anti")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every filter that references it, but never through a generator.
    """
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return octet_length(concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        df.columns
    )


def _has_tiny_files(df: DataFrame) -> bool:
    return estimate_size_bytes(df) * _MAX_COMPRESSION_RATIO <= _get_broadcast_limit(df)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
