"""Compute the Gram matrix (pairwise column dot products) of a tall-and-skinny sparse matrix."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct


def compute_column_dot_products(
    entries: DataFrame, row_keys: Sequence[str], column_key: str, value_col: str
) -> DataFrame:
    """Return ``shared_rows`` and the dot ``product`` for each pair ``column_a`` <= ``column_b`` that shares a row.

    ``entries`` must have at most one value per row and column, and ``column_key`` must be a low-cardinality string
    column, such as a country code. Each task multiplies its rows as a dense block and Spark sums the partial results.
    This avoids a self-join that would emit every pair of entries in every row.
    """
    entry = struct(
        col(column_key).alias("column"), col(value_col).cast("double").alias("value")
    )
    sparse_rows = (
        entries.groupBy(*row_keys)
        .agg(collect_list(entry).alias("entries"))
        .select("entries")
    )
    partial_products = sparse_rows.mapInArrow(
        _multiply_blocks,
        "column_a string, column_b string, shared_rows long, product double",
    )
    return partial_products.groupBy("column_a", "column_b").agg(
        F.sum("shared_rows").alias("shared_rows"), F.sum("product").alias("product")
    )


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sparse_rows = batch.column("entries")
        entries = sparse_rows.flatten()
        column_names = entries.field("column").unique().sort()
        indices = (
            sparse_rows.value_parent_indices().to_numpy(),
            pc.index_in(entries.field("column"), column_names).to_numpy(),
        )
        values = np.zeros((len(sparse_rows), len(column_names)))
        presence_mask = np.zeros_like(values)
        values[indices] = entries.field("value").to_numpy()
        presence_mask[indices] = 1
        shared_counts = presence_mask.T @ presence_mask
        a, b = np.nonzero(np.triu(shared_counts))
        yield pa.RecordBatch.from_pydict(
            {
                "column_a": column_names.take(a),
                "column_b": column_names.take(b),
                "shared_rows": shared_counts[a, b].astype(np.int64),
                "product": (values.T @ values)[a, b],
            }
        )
