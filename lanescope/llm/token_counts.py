"""Token budget statistics from an exact histogram of encoded document lengths.

The corpus is encoded once. Totals, quantiles and token counts after truncation to any context limit are then derived
from the histogram's suffix sums. A corpus of T tokens has fewer than sqrt(2T) + 1 distinct lengths.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, when

from lanescope.llm.bpe import BytePairCodec
from lanescope.llm.corpus import select_texts
from lanescope.llm.words import iter_chunks
from lanescope.operators.materialize import materialize_as_parquet
from lanescope.operators.ordering import add_running_sums


def count_tokens(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including duplicates. Null or empty text has 0 tokens."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lengths = pc.list_value_length(codec.encode(chunk["text"])).cast(pa.int64())
            yield pa.record_batch({"doc_id": chunk["doc_id"], "n_tokens": lengths})

    return select_texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_tokens long"
    )


def build_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, treating null as 0. Other columns are ignored.

    ``n_docs`` counts the documents of exactly this length. ``docs_at_least`` and ``tokens_at_least`` count the
    documents of at least this length and their tokens. ``quantile`` is the fraction of documents of at most this
    length, and ``truncated_tokens`` is the corpus size after truncating every document to it. ``total_docs`` and
    ``total_tokens`` are repeated on every row. Empty input returns no rows.
    """
    length = col("n_tokens")
    by_length = lengths.groupBy(coalesce(length, lit(0)).cast("long").alias("n_tokens"))
    histogram = materialize_as_parquet(by_length.agg(count("*").alias("n_docs")))
    measures = {
        "docs_at_least": col("n_docs"),
        "tokens_at_least": col("n_docs") * length,
    }
    totals = histogram.agg(*[F.sum(measure) for measure in measures.values()]).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    return add_running_sums(histogram, [length.desc()], measures).withColumns(
        {
            "quantile": (total_docs - col("docs_at_least") + col("n_docs"))
            / total_docs,
            "truncated_tokens": total_tokens
            - col("tokens_at_least")
            + length * col("docs_at_least"),
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``docs_cut``) and remaining tokens (``truncated_tokens``) per distinct ``context_limit``.

    An empty histogram returns no rows.
    """
    limit = col("context_limit")
    exceeds_limit = col("n_tokens") > limit
    docs_over_limit = F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0))
    tokens_in_long_docs = F.max(
        when(exceeds_limit, col("tokens_at_least")).otherwise(0)
    )
    remaining_tokens = (
        F.max("total_tokens") - tokens_in_long_docs + limit * docs_over_limit
    )
    by_limit = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    return by_limit.groupBy(limit).agg(
        docs_over_limit.alias("docs_cut"), remaining_tokens.alias("truncated_tokens")
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each distinct ``share``, return the smallest ``n_tokens`` that covers at least that fraction of documents.

    An empty histogram returns no rows.
    """
    decimal_probabilities = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13,12)>"
    )
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    candidates = histogram.withColumn("share", explode(decimal_probabilities)).filter(
        cumulative_docs >= expr("share * total_docs")
    )
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
