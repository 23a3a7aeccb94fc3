"""Helpers for selecting an operator's input columns and filtering the source rows by its results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from lanescope.operators.materialize import broadcast_if_small, estimate_size_bytes

# Results identify documents by a composite key, since an ID may be null or shared by different texts.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_MIN_BYTES_PER_TASK = 512 << 10
_SPLITTABLE_BYTES_PER_CORE = 4 << 20


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_hash(column: str = "text") -> Column:
    """Hash the sanitized text to distinguish documents that share an ID."""
    return xxhash64(sanitize_text(column)).alias("text_hash")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input whose files are too small for Spark to split across cores. Return others unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _SPLITTABLE_BYTES_PER_CORE
        else df
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return repartition_small_input(docs_df).select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )


def keep_documents(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose document key is in ``selected_df``, preserving all columns."""
    return _filter_by_key(docs_df, selected_df, "left_semi")


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose document key is not in ``rejected_df``, preserving all columns."""
    return _filter_by_key(docs_df, rejected_df, "left_anti")


def _filter_by_key(
    docs_df: DataFrame, filter_df: DataFrame, join_type: str
) -> DataFrame:
    keys_df = broadcast_if_small(filter_df.select(*DOCUMENT_KEY).distinct()).alias(
        "keys"
    )
    same_id = col("docs.doc_id").eqNullSafe(col("keys.doc_id"))
    return docs_df.alias("docs").join(
        keys_df, same_id & (text_hash("docs.text") == col("keys.text_hash")), join_type
    )
