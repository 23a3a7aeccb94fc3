"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor never recomputes an earlier stage.

The first stage drops null, empty and very short texts, and the second drops duplicate rows. Nulls in other columns, and
any extra columns, pass through until the last stage. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from lanescope import build_session
from lanescope.llm.bpe import BytePairCodec, encode_documents
from lanescope.llm.decontamination import drop_contaminated
from lanescope.llm.jaccard_join import drop_near_duplicates
from lanescope.llm.pii import redact_pii
from lanescope.llm.quality import drop_low_quality
from lanescope.llm.queries import read_corpus_table
from lanescope.operators.materialize import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty texts."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    A text with no words forms its own cluster. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` to the new length. Null texts are left unchanged."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the BPE token ``ids`` and the decoded ``text``. A null text has no tokens."""
    return encode_documents(docs, BytePairCodec(), round_trip=True).withColumnRenamed(
        "decoded", "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
