"""Read text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, monotonically_increasing_id

from lanescope.operators.materialize import broadcast_if_small, materialize


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``file_name`` (full path), ``line_no`` (starting at 1) and ``line_text``.

    Large files are read in splits, and only the per-split line counts are shuffled. The lines are materialized because
    a second read could produce different split boundaries.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("lines")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.min("position").alias("start"))
        .select("file_name", "split", (lines_before + 1 - col("start")).alias("shift"))
    )
    return lines.join(broadcast_if_small(split_offsets), ["file_name", "split"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but without materializing, for callers that only need to identify each file's header.

    Every line, including the header, is returned with ``line_no`` 2. Each header is also returned with ``line_no`` 1.
    """
    text_df = spark.read.text(path, lineSep="\n")
    file_name = col("_metadata.file_path").alias("file_name")
    first_splits = text_df.filter(col("_metadata.file_block_start") == 0)
    indexed_df = first_splits.select(
        file_name, "value", monotonically_increasing_id().alias("position")
    )
    headers = indexed_df.groupBy("file_name").agg(lit(1), min_by("value", "position"))
    return headers.union(text_df.select(file_name, lit(2), "value")).toDF(
        "file_name", "line_no", "line_text"
    )
