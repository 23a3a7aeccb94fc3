"""Deterministic shuffling into shards with equal row counts, using only Spark built-in functions.

Rows get global row numbers, which a Feistel network permutes (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). Shard and slot are computed from the permuted number, so no shard has to be collected in one place.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lanescope.llm.expressions import bind_once
from lanescope.operators.materialize import with_columns_evaluated_once
from lanescope.operators.ordering import add_row_numbers

FEISTEL_ROUNDS = 6


def permute(index: Column, count: int, seed: int = 0) -> Column:
    """Map ``index`` through a pseudo-random permutation of the integers from 0 to ``count - 1``.

    The Feistel network permutes a slightly larger ``height * width`` domain. Out-of-range results are re-encrypted
    until they are in range (cycle walking). No out-of-range value is visited twice, which bounds the number of steps.
    """
    height = math.isqrt(count) + 1
    width = count // height + 1
    n_out_of_range = height * width - count

    def feistel_round(value: Column, round_index: Column) -> Column:
        left_modulus = when(round_index % 2 == 0, height).otherwise(width).cast("long")
        right_modulus = height + width - left_modulus
        left = call_function("div", value, right_modulus)
        right = value % right_modulus
        round_hash = pmod(
            xxhash64(lit(seed).cast("long"), round_index, right), left_modulus
        )
        return right * left_modulus + (left + round_hash) % left_modulus

    def encrypt(value: Column) -> Column:
        return aggregate(
            sequence(lit(0), lit(FEISTEL_ROUNDS - 1)), value, feistel_round
        )

    def cycle_walk(encrypted: Column) -> Column:
        steps = array_repeat(lit(True), n_out_of_range)
        reencrypted = aggregate(
            steps,
            encrypted,
            lambda value, _: when(value < count, value).otherwise(encrypt(value)),
        )
        return when(encrypted < count, encrypted).otherwise(reencrypted)

    return bind_once(encrypt(index.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    order: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based ``slot``, contiguous within its shard, to every row.

    Shard row counts differ by at most one. The result depends on the seed and the ``order`` columns, not on the
    input partitioning. Nulls sort first, and tied rows get distinct positions in arbitrary order. Existing ``shard``
    and ``slot`` columns are replaced, and empty input returns no rows. All columns go through a global sort, so drop
    unneeded ones first.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    struct_df = df.drop("shard", "slot").select(struct("*").alias("row"))
    numbered_df = add_row_numbers(struct_df, [col("row")[name] for name in order])
    permuted_df = with_columns_evaluated_once(
        numbered_df, place=permute(col("row_no") - 1, numbered_df.count(), seed)
    )
    shard = col("place") % n_shards
    slot = call_function("div", col("place"), lit(n_shards))
    return permuted_df.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files in filename order yields its rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
