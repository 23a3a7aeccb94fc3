"""Batched corpus-wide lookups for word windows.

Shuffling one row per window would take many times the size of the text, so documents are packed into blocks instead.
Each block sends one row containing all its queries to each shard of the hash space, and receives one row with a byte
per query. The shard count scales with the corpus, so nothing is broadcast and the load per task stays constant.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from lanescope.llm import ragged
from lanescope.llm.words import iter_chunks
from lanescope.operators.materialize import materialize_and_sum

# Shuffle rows stay densely packed when the block size is about 10 * sqrt(corpus bytes), e.g. 3 MiB for 100 GB.
BLOCK_BYTES_CONFIG_KEY = "spark.lanescope.textBytesPerBlock"
DEFAULT_BLOCK_BYTES = 3 << 20
BLOCKS_PER_SHARD = 4


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit hash. Sorted hashes produce sorted shard IDs."""
    return (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)


class TextBlocks:
    """Rows with a ``text`` column, packed in input order into size-bounded blocks so that key skew cannot overfill one.

    The blocks are materialized. Every pass sees the same blocks, even after executor loss, and can therefore match
    the responses from an earlier pass to their queries by position.
    """

    def __init__(self, texts_df: DataFrame):
        block_bytes = int(
            texts_df.sparkSession.conf.get(
                BLOCK_BYTES_CONFIG_KEY, str(DEFAULT_BLOCK_BYTES)
            )
        )
        blocks_df = texts_df.mapInArrow(
            lambda rows: map(_serialize_block, iter_chunks(rows, size=block_bytes)),
            "size long, rows binary",
        )
        self._table, total_bytes = materialize_and_sum(
            blocks_df.withColumn("block", monotonically_increasing_id()), col("size")
        )
        self.shards = total_bytes // (block_bytes * BLOCKS_PER_SHARD) + 1

    def map(
        self, func: Callable[..., Mapping], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block's rows and its responses from each of ``response_dfs``.

        ``func`` must return a mapping of column names to arrays.
        """
        return self._map(func, schema, response_dfs).drop("block")

    def ask(
        self,
        query_fn: Callable[..., Mapping],
        response_fn: Callable,
        fields: Mapping[str, type],
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Send each block's queries to their shards and return the responses for use in a later pass.

        ``query_fn`` takes the same arguments as ``func`` in :meth:`map`. It returns a sorted ``shard`` array and one
        array per entry in ``fields``, with the given NumPy dtype. ``response_fn`` receives the fields of all queries
        for one shard as keyword arguments and returns one byte per query.
        """
        item_sizes = {name: np.dtype(dtype).itemsize for name, dtype in fields.items()}

        def build_requests(*block_args) -> dict:
            queries = query_fn(*block_args)
            shard_ids, counts = np.unique(
                queries["shard"].astype(np.int64), return_counts=True
            )
            payloads = {
                name: _to_binary_array(queries[name], counts * item_size)
                for name, item_size in item_sizes.items()
            }
            return {"shard": shard_ids, "count": counts, **payloads}

        def handle_requests(requests: pa.Table) -> pa.Table:
            responses = response_fn(
                **{
                    name: ragged.flatten_bytes(requests[name]).view(dtype)
                    for name, dtype in fields.items()
                }
            )
            return requests.select(["block", "shard"]).append_column(
                "answers", _to_binary_array(responses, requests["count"].to_numpy())
            )

        requests_df = self._map(
            build_requests,
            "shard long, count long, " + ", ".join(f"{name} binary" for name in fields),
            response_dfs,
        )
        shard_responses_df = requests_df.groupBy("shard").applyInArrow(
            handle_requests, "block long, shard long, answers binary"
        )
        sorted_responses = sort_array(collect_list(struct("shard", "answers")))[
            "answers"
        ]
        return shard_responses_df.groupBy("block").agg(
            sorted_responses.alias("answers")
        )

    def _map(
        self,
        func: Callable[..., Mapping],
        schema: str,
        response_dfs: tuple[DataFrame, ...],
    ) -> DataFrame:
        response_cols = [f"reply_{index}" for index in range(len(response_dfs))]
        joined_df = self._table
        for name, response_df in zip(response_cols, response_dfs):
            joined_df = joined_df.join(response_df.toDF("block", name), "block", "left")

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    rows = pa.ipc.open_stream(
                        batch["rows"][i].as_py()
                    ).read_next_batch()
                    responses = [
                        ragged.flatten_bytes(batch[name][i : i + 1].flatten())
                        for name in response_cols
                    ]
                    result = pa.record_batch(dict(func(rows, *responses)))
                    yield result.add_column(
                        0, "block", pa.repeat(batch["block"][i], len(result))
                    )

        return joined_df.mapInArrow(process_blocks, f"block long, {schema}")


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    text_bytes = pc.sum(pc.binary_length(rows["text"])).as_py()
    return pa.record_batch(
        {"size": [text_bytes], "rows": [sink.getvalue().to_pybytes()]}
    )


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return ragged.to_binary_array(values.view(np.uint8), lengths).cast(pa.binary())
