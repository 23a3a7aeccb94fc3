"""Fuzzy string matching by edit distance, using an equi-join to avoid an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
)


def find_nearest_texts(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``nearest`` reference string within ``max_edits`` of each query ``text``, with its ``distance``.

    Both inputs must have a single column. Ties are broken by code point order, and queries with no match are dropped.
    Each reference string is split into ``max_edits + 1`` segments, so at least one segment is unchanged in any match
    and only strings that share a segment need to be compared.
    """
    num_segments = max_edits + 1
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))
    segments_df = (
        reference_df.toDF("nearest")
        .withColumn("length", length("nearest"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", _extract_segment(col("nearest"), num_segments, lit(0)))
    )
    probes_df = (
        query_df.toDF("text")
        .withColumn("growth", offsets)
        .withColumn("shift", offsets)
        .withColumn("piece_no", segment_indices)
        .withColumn("length", length("text") + col("growth"))
        .withColumn("piece", _extract_segment(col("text"), num_segments, col("shift")))
    )
    candidates_df = probes_df.join(segments_df, ["length", "piece_no", "piece"]).select(
        "text", "nearest", levenshtein("text", "nearest", max_edits).alias("distance")
    )
    best_match = F.min(struct("distance", "nearest")).alias("best")
    matches_df = candidates_df.filter(col("distance") >= 0)
    return (
        matches_df.groupBy("text")
        .agg(best_match)
        .select("text", "best.nearest", "best.distance")
    )


def _extract_segment(text: Column, num_segments: int, shift: Column) -> Column:
    """Extract segment ``piece_no`` of ``text``, using the bounds for a string of ``length`` offset by ``shift``."""
    start, end = (
        floor(col("length") * (col("piece_no") + step) / num_segments).cast("int")
        for step in (0, 1)
    )
    return text.substr(greatest(start + shift, lit(0)) + 1, end - start)
