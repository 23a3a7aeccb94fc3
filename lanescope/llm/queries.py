"""Jobs that run each operator on the tables in a data directory. Long outputs are hashed for comparing runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from lanescope.llm.bpe import BytePairCodec, encode_documents
from lanescope.llm.corpus import sanitize_text
from lanescope.llm.decontamination import find_contamination
from lanescope.llm.jaccard_join import near_duplicate_groups
from lanescope.llm.lm_scoring import score_documents, train_language_model
from lanescope.llm.pii import CORE_DETECTORS, find_pii
from lanescope.llm.quality import score_quality
from lanescope.llm.sharding import assign_shards
from lanescope.llm.substring_dedup import remove_repeated_passages
from lanescope.llm.token_counts import count_tokens, build_length_histogram
from lanescope.operators.materialize import materialize_as_parquet
from lanescope.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, its probability of being good, and whether it is kept."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id", *signal_cols, "base_failed", "kept", "p_good"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens retained if it were the limit."""
    return build_length_histogram(
        count_tokens(read_corpus_table(spark, data_dir), BytePairCodec(tokenizer))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 85% Jaccard similarity on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, min_percent=85
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token IDs and decoded text."""
    encoded_df = encode_documents(
        read_corpus_table(spark, data_dir), BytePairCodec(tokenizer), round_trip=True
    )
    ids_hash = _sha256(array_join(col("ids").cast("array<string>"), ","))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        ids_hash.alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the core detectors' spans."""
    core_kinds = [detector.kind for detector in CORE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        _sha256(format_spans(filter_spans(*core_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matching items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh of the documents held out."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 40, record_overhead: int = 16
) -> DataFrame:
    """Return each document's shard, slot, record size and checksum. The text column is not shuffled."""
    text_bytes = sanitize_text("text").cast("binary")
    record_size = length(text_bytes).cast("long") + record_overhead
    records_df = read_corpus_table(spark, data_dir).select(
        "doc_id", record_size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )
    # Materialize first because a sort scans its input twice, the first time to sample range partition bounds.
    return assign_shards(
        materialize_as_parquet(records_df), shards, order=records_df.columns
    ).select(
        *records_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 13-gram duplicates of earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window=13
    )
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )
