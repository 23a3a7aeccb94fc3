"""A count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

The sketch is sharded by hash. Each block counts its own items and sends a sparse sketch of 32-bit cell keys and their
counts. Each shard sums the sketches from all blocks and returns to each block the estimates for its keys. Counts may be
overestimated, but an item that occurs twice is never reported as unique.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanescope.llm.blocks import TextBlocks, get_shard_ids
from lanescope.llm.words import splitmix64

# With these settings, about 1% of unique items are falsely reported as duplicates.
DEPTH = 3
COUNTERS_PER_KEY = 4

# Estimates are quantized to a one-byte log-scale level: 0 for a count of one, plus this many levels per doubling.
LEVELS_PER_DOUBLING = 4


def sketch(
    blocks: TextBlocks, hash_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Count 64-bit hashes across all blocks and return per-block responses to be read with :func:`levels`."""
    num_shards = blocks.shards

    def build_block_sketch(batch: pa.RecordBatch) -> dict:
        cell_keys, counts = np.unique(
            _compute_cell_keys(hash_fn(batch), num_shards), return_counts=True
        )
        return {
            "shard": cell_keys >> np.uint64(32),
            "keys": cell_keys.astype(np.uint32),
            "counts": counts.astype(np.float32),
        }

    return blocks.ask(
        build_block_sketch, merged_levels, {"keys": np.uint32, "counts": np.float32}
    )


def merged_levels(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the sparse sketches of one shard and return the level of each key's minimum counter.

    The counters are floats, so they saturate at very large counts where integers would overflow.
    """
    width = COUNTERS_PER_KEY * len(keys)
    estimates = np.full(len(keys), np.inf, dtype=np.float32)
    for row in range(DEPTH):
        columns = get_shard_ids(
            splitmix64(keys.astype(np.uint64), seed=row), width
        ).view(np.int64)
        counters = np.zeros(width, dtype=np.float32)
        np.add.at(counters, columns, counts)
        np.minimum(estimates, counters[columns], out=estimates)
    return np.rint(LEVELS_PER_DOUBLING * np.log2(estimates, dtype=np.float64)).astype(
        np.uint8
    )


def levels(hashes: np.ndarray, num_shards: int, responses: np.ndarray) -> np.ndarray:
    """Return the level of each hash that a block passed to :func:`sketch`. Levels are consistent across blocks."""
    return responses[
        np.unique(_compute_cell_keys(hashes, num_shards), return_inverse=True)[1]
    ]


def _compute_cell_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return get_shard_ids(hashes, num_shards) << np.uint64(32) | hashes & np.uint64(
        0xFFFFFFFF
    )
