"""Compute row numbers, running totals and medians over groups that are too large for one task.

A standard window function sends an entire group to a single task. Here, rows are range-partitioned into sorted blocks
of similar size. Each block is processed independently, and only a small summary per block is exchanged.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from lanescope.operators.materialize import (
    KeySet,
    broadcast_if_small,
    materialize,
    materialize_and_count,
    materialize_and_sum,
)

Transform = Callable[[DataFrame], DataFrame]

BLOCK_COL = "_block"
POSITION_COL = "_position"
MAX_ROWS_PER_GROUP_KEY = "spark.lanescope.maxRowsPerGroup"
DEFAULT_MAX_ROWS_PER_GROUP = 200_000
# Sorting this many flows takes about 50 MB.
ROWS_PER_TASK = 500_000

# Detect hot keys using a fixed number of hash buckets, since per-key counts would be as large as the table.
_KEY_BUCKETS = 4096

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000

# monotonically_increasing_id stores the partition ID in the upper bits and the row index in the lower 33 bits.
_POSITIONS_PER_BLOCK = 1 << 33


def sort_with_salt(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows, salting with the source partition ID so that heavily duplicated keys spread across partitions."""
    return (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
    )


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into numbered blocks, with consecutive positions within each block.

    The result is materialized because re-evaluating it could produce different partition boundaries.
    """
    position_cols = {
        BLOCK_COL: spark_partition_id(),
        POSITION_COL: monotonically_increasing_id(),
    }
    return materialize(sort_with_salt(df, order_by).withColumns(position_cols))


def add_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``row_no``, a global 1-based row number in the given order."""
    blocks = sort_into_blocks(df, order_by)
    # Collects only one count per partition, regardless of the number of rows.
    offset = _block_offset(dict(blocks.groupBy(BLOCK_COL).count().collect()))
    return blocks.select(
        *df.columns,
        (offset + 1 + col(POSITION_COL) % _POSITIONS_PER_BLOCK).alias("row_no"),
    )


def add_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum column for each named amount. Amounts must be non-null integers."""
    blocks = sort_into_blocks(df.withColumns(dict(amounts)), order_by)
    block_totals = (
        blocks.groupBy(BLOCK_COL)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .collect()
    )
    block_window = (
        Window.partitionBy(BLOCK_COL)
        .orderBy(POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        name: _block_offset({row[BLOCK_COL]: row[name] for row in block_totals})
        for name in amounts
    }
    return blocks.select(
        *df.columns,
        *[
            (offsets[name] + F.sum(name).over(block_window)).alias(name)
            for name in amounts
        ],
    )


def _block_offset(block_totals: Mapping[int, int]) -> Column:
    prefix_sums = accumulate(
        (block_totals.get(block, 0) for block in range(max(block_totals, default=0))),
        initial=0,
    )
    return from_json(lit(str(list(prefix_sums))), "array<bigint>")[col(BLOCK_COL)]


def add_group_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amount_col: str,
) -> DataFrame:
    """Add each row's ``row_no`` and ``running_total`` within its group, and the ``group_total``.

    The group columns and the amount must not be null.
    """
    blocks = sort_into_blocks(df, [*group_cols, *order_by])
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(BLOCK_COL)
    block_offsets = (
        blocks.groupBy(*group_cols, BLOCK_COL)
        .agg(count("*").alias("rows"), F.sum(amount_col).alias("sum"))
        .select(
            *group_cols,
            BLOCK_COL,
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("rows_before"),
            (F.sum("sum").over(cumulative_window) - col("sum")).alias("sum_before"),
            F.sum("sum").over(group_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy(*group_cols, BLOCK_COL)
        .orderBy(POSITION_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.join(block_offsets, [*group_cols, BLOCK_COL]).select(
        *df.columns,
        (col("rows_before") + row_number().over(block_window)).alias("row_no"),
        (col("sum_before") + F.sum(amount_col).over(block_window)).alias(
            "running_total"
        ),
        "group_total",
    )


def dispatch_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    in_one_task: Transform,
    in_blocks: Transform,
) -> DataFrame:
    """Route groups larger than ``spark.lanescope.maxRowsPerGroup`` to ``in_blocks``, which can split them across tasks.

    Other groups use the cheaper ``in_one_task``, which may hold a group in one task. Group columns must not be null.
    """
    large_groups, large_count = materialize_and_count(
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > _get_max_rows_per_group(df))
    )
    if not large_count:
        return in_one_task(df)
    large_keys = KeySet(large_groups, group_cols)
    return in_one_task(large_keys.exclude(df)).unionByName(
        in_blocks(materialize(large_keys.keep(df)))
    )


def reduce_by_high_cardinality_key(
    df: DataFrame, key_cols: Sequence[str], in_one_task: Transform, in_parts: Transform
) -> DataFrame:
    """Reduce rows by a high-cardinality key while bounding the number of rows per task.

    Map-side aggregation on such a key loads a task's entire input into a hash table without reducing the shuffle.
    Instead, rows are counted, repartitioned by key into as many partitions as needed, and passed to ``in_one_task``.
    A hash bucket that exceeds the smallest by more than ``spark.lanescope.maxRowsPerGroup`` rows is treated as skewed.
    Its rows go to ``in_parts``, which must produce the same result using aggregates that support partial aggregation.
    """
    bucket = pmod(xxhash64(*key_cols), lit(_KEY_BUCKETS))
    bucket_sizes = dict.fromkeys(range(_KEY_BUCKETS), 0) | dict(
        df.groupBy(bucket).count().collect()
    )
    skew_threshold = min(bucket_sizes.values()) + _get_max_rows_per_group(df)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    unskewed_count = sum(
        size for size in bucket_sizes.values() if size <= skew_threshold
    )
    num_partitions = max(
        math.ceil(unskewed_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    reduced = in_one_task(
        df.filter(~bucket.isin(skewed_buckets)).repartition(num_partitions, *key_cols)
    )
    return (
        reduced.unionByName(in_parts(df.filter(bucket.isin(skewed_buckets))))
        if skewed_buckets
        else reduced
    )


def _get_max_rows_per_group(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_ROWS_PER_GROUP_KEY, str(DEFAULT_MAX_ROWS_PER_GROUP)
        )
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact ``median``: the middle value, or the mean of the middle two. Inputs must not be null.

    The first pass computes each group's size and quantile sketch. For a small group, the sketch retains every value
    and is exact. For a large group, it gives narrow bounds within which a second pass finds the median.
    """
    df = df.select(*group_cols, col(value_col).cast("double").alias("value"))
    margin = 3 / _SKETCH_ACCURACY
    sketch = percentile_approx(
        "value", [0.5 - margin, 0.5, 0.5 + 1e-9, 0.5 + margin], _SKETCH_ACCURACY
    )
    sketches = df.groupBy(*group_cols).agg(
        count("*").alias("size"), sketch.alias("quantiles")
    )
    is_large = col("size") > min(_get_max_rows_per_group(df), _SKETCH_ACCURACY // 4)
    sketches, large_count = materialize_and_sum(sketches, is_large.cast("int"))

    lower_bound, lower_median, upper_median, upper_bound = (
        col("quantiles")[index] for index in range(4)
    )
    medians = sketches.filter(~is_large).select(
        *group_cols, ((lower_median + upper_median) / 2).alias("median")
    )
    if not large_count:
        return medians
    bounds = sketches.filter(is_large).select(
        *group_cols, "size", lower_bound.alias("low"), upper_bound.alias("high")
    )
    return medians.unionByName(
        _compute_medians_within_bounds(
            df.join(broadcast_if_small(bounds), list(group_cols)), group_cols
        )
    )


def _compute_medians_within_bounds(
    df_with_bounds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute medians by sorting only the value counts within each group's bounds. Lower values are grouped as null."""
    value_in_bounds = when(col("value") >= col("low"), col("value")).alias("value")
    value_counts = (
        df_with_bounds.filter(col("value") <= col("high"))
        .groupBy(*group_cols, "size", value_in_bounds)
        .count()
    )
    ranked = value_counts.withColumn(
        "rank", F.sum("count").over(Window.partitionBy(*group_cols).orderBy("value"))
    )
    lower_median = F.min(when(2 * col("rank") >= col("size"), col("value")))
    upper_median = F.min(when(2 * col("rank") > col("size"), col("value")))
    return ranked.groupBy(*group_cols).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
