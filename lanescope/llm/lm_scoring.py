"""Document scoring with a GRU language model trained on the corpus.

Text is split on ASCII whitespace, with A-Z lowercased and one end token per document. Spark computes exact counts of
all training words. The network predicts the most frequent words plus one rare-word class, whose probability is
distributed over the remaining words by count. The model therefore defines a normalized distribution over all words.

Training runs for one epoch. The corpus is hash-partitioned into parts that are processed sequentially. For each part,
replicas train in parallel from the same initial weights, and the results are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from lanescope.llm import ragged
from lanescope.llm.corpus import select_texts
from lanescope.llm.gru import END_TOKEN, GruNetwork, ModelConfig, initialize_weights
from lanescope.llm.words import TokenizedTexts, iter_chunks
from lanescope.operators.materialize import materialize_as_parquet

# Limits on the size and word length of the vocabulary broadcast to tasks. All other counts are looked up with a join.
BROADCAST_VOCABULARY_SIZE = 1 << 18
MAX_BROADCAST_WORD_BYTES = 64

# The replica count scales with the square root of a part's token count, until replicas reach the per-replica limit.
_SINGLE_REPLICA_TOKENS = 50_000
_MAX_TOKENS_PER_REPLICA = 20_000_000
# The longest document in a batch determines the number of scoring steps, so large batches amortize that cost.
_SCORING_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts in descending order, plus corpus totals that include the end token."""

    words: pa.Array
    counts: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    def smoothed_counts(self, config: ModelConfig) -> np.ndarray:
        """Return add-one smoothed counts per network token. The rare token sums all other words, plus one for unseen words."""
        counts = np.zeros(config.rare + 1, dtype=np.int64)
        frequent_counts = np.append(self.documents, self.counts)[: config.rare] + 1
        counts[: len(frequent_counts)] = frequent_counts
        counts[config.rare] = max(
            self.tokens + self.distinct_tokens + 1 - frequent_counts.sum(), 1
        )
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A table of every training ``word`` and its ``count``, the most frequent entries, and the trained network."""

    word_counts: DataFrame
    vocabulary: Vocabulary
    shape: ModelConfig
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    config: ModelConfig = ModelConfig(),
    *,
    parts: int = 4,
    learning_rate: float = 0.02,
    copied_words: int = BROADCAST_VOCABULARY_SIZE,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train the network on all rows. The result is independent of the input partitioning.

    Duplicate rows are all counted, and null text is treated as an empty document. Empty input gives an untrained model.
    """
    texts = select_texts(docs)
    counts_df = (
        texts.mapInArrow(_count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count"))
    )
    word_counts = materialize_as_parquet(counts_df.toDF("word", "count"))
    vocabulary = _build_vocabulary(word_counts, copied_words)

    weights = initialize_weights(config, vocabulary.smoothed_counts(config), seed)
    part_tokens = vocabulary.tokens / parts
    n_replicas = math.ceil(
        max(
            1,
            math.sqrt(part_tokens / _SINGLE_REPLICA_TOKENS),
            part_tokens / _MAX_TOKENS_PER_REPLICA,
        )
    )
    hashed_df = texts.select("text", xxhash64(lit(seed), "doc_id", "text").alias("lot"))
    network_vocab = pa.array(
        vocabulary.words[: config.rare - 1].to_pylist(), pa.string()
    )
    for part in range(parts):
        part_df = hashed_df.filter(pmod("lot", lit(parts)) == part)
        weights = _train_replicas(
            part_df,
            n_replicas,
            network_vocab,
            config,
            weights,
            learning_rate * (1 - part / parts),
        )
    return LanguageModel(word_counts, vocabulary, config, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 likelihoods.

    ``score`` is the full text's likelihood under the model, and ``base_score`` under an add-one smoothed unigram model
    with the same counts. Null or empty text consists of just the end token. Rows are scored independently, regardless
    of their ids. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    config = model.shape
    weights = model.weights

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GruNetwork(config, weights)
        for batch in iter_chunks(batches, size=_SCORING_CHUNK_BYTES):
            streams, partial_scores = zip(
                *(
                    _prepare_scoring_inputs(chunk, vocabulary, config)
                    for chunk in iter_chunks([batch])
                )
            )
            scores = network.log_likelihoods(np.concatenate(streams)) / math.log(10)
            yield pa.concat_batches(partial_scores).append_column(
                "network_score", pa.array(scores)
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, rare_score double, "
    scored = select_texts(docs).mapInArrow(
        score_partition, schema + "other_words array<string>, network_score double"
    )
    scored = materialize_as_parquet(
        scored.withColumn("row", monotonically_increasing_id())
    )

    # Words outside the broadcast vocabulary were scored as unseen. Join the full counts to correct their scores.
    matched = scored.select("row", explode("other_words").alias("word")).join(
        model.word_counts, "word"
    )
    corrections = matched.groupBy("row").agg(
        count("*").alias("seen"), F.sum(log10(col("count") + 1)).alias("gain")
    )
    corrected = scored.join(corrections, "row", "left").fillna(0, ["seen", "gain"])
    return corrected.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("seen")).alias("n_known"),
        (col("base_score") + col("gain")).alias("base_score"),
        (col("network_score") + col("rare_score") + col("gain")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per chunk. The end token is counted as the empty string, which is never a real word."""
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            TokenizedTexts(chunk["text"], lower=True)
            .strings()
            .value_counts()
            .flatten(),
            ["word", "count"],
        )
        yield pa.record_batch({"word": [""], "count": [len(chunk)]})


def _build_vocabulary(word_counts: DataFrame, limit: int) -> Vocabulary:
    """Select the top words using a count histogram (a few hundred bins at most) for the cutoff, avoiding a global sort."""
    count_bin = floor(8 * log2("count"))
    end_token_count = when(col("word") == "", col("count")).otherwise(0)
    histogram = (
        word_counts.groupBy(count_bin)
        .agg(count("*"), F.sum("count"), F.sum(end_token_count))
        .collect()
    )
    bins, n_words, n_tokens, n_docs = (
        np.array(sorted(histogram, reverse=True), dtype=np.int64).reshape(-1, 4).T
    )
    cutoff_bin = int(bins[np.cumsum(n_words) > limit].max(initial=-1))
    top_words = word_counts.filter(
        (count_bin > cutoff_bin)
        & octet_length("word").between(1, MAX_BROADCAST_WORD_BYTES)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    totals = (int(counts.sum()) for counts in (n_docs, n_tokens, n_words))
    return Vocabulary(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy(), *totals
    )


def _ranks(strings: pa.Array, known_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``known_words``, or -1 if it is missing."""
    return pc.index_in(strings, value_set=known_words).fill_null(-1).to_numpy()


def _build_token_stream(
    words: TokenizedTexts, ranks: np.ndarray, config: ModelConfig
) -> np.ndarray:
    tokens = np.where(ranks < 0, config.rare, np.minimum(ranks + 1, config.rare))
    return np.insert(tokens, words.offsets[1:], END_TOKEN)


def _train_replicas(
    part_df: DataFrame,
    n_replicas: int,
    network_vocab: pa.Array,
    config: ModelConfig,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Stream the texts to the replicas in hash order, then average the trained weights shard by shard."""
    n_shards = math.isqrt(n_replicas)

    def iter_token_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], lower=True)
            yield _build_token_stream(
                words, _ranks(words.strings(), network_vocab), config
            )

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GruNetwork(config, weights)
        n_tokens = network.train(iter_token_streams(batches), learning_rate)
        weight_shards = [
            shard.tobytes() for shard in np.array_split(network.weights.flat, n_shards)
        ]
        yield pa.record_batch(
            {
                "piece": np.arange(n_shards),
                "tokens": [n_tokens] * n_shards,
                "weights": weight_shards,
            }
        )

    partitioned = part_df.withColumn(
        "replica", pmod(F.hash("lot"), lit(n_replicas))
    ).repartition(4 * n_replicas, "replica")
    by_replica = partitioned.sortWithinPartitions("replica", "lot").groupBy("replica")
    trained = by_replica.applyInArrow(
        train_replica, "piece long, tokens long, weights binary"
    )
    averaged = sorted(
        trained.groupBy("piece")
        .applyInArrow(_average_weights, "piece long, weights binary")
        .collect()
    )
    return (
        np.frombuffer(b"".join(row.weights for row in averaged), dtype=np.float32)
        if averaged
        else weights
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one weight shard across all replicas, weighted by the number of tokens each trained on."""
    weighted_sum = total_tokens = 0
    for batch in batches:
        token_counts = batch["tokens"].to_numpy().astype(float)
        weighted_sum += token_counts @ ragged.flatten_bytes(batch["weights"]).view(
            np.float32
        ).reshape(len(batch), -1)
        total_tokens += token_counts.sum()
    yield pa.record_batch(
        {
            "piece": batch["piece"][:1],
            "weights": [(weighted_sum / total_tokens).astype(np.float32).tobytes()],
        }
    )


def _prepare_scoring_inputs(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, config: ModelConfig
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return a chunk's token stream and the partial scores that can be computed from the broadcast vocabulary."""
    words = TokenizedTexts(chunk["text"], lower=True)
    strings = words.strings()
    doc_indices = ragged.lengths_to_parent_indices(words.counts)
    ranks = _ranks(strings, vocabulary.words)
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)[ranks]
    is_oov = ranks < 0
    is_rare = (ranks < 0) | (ranks + 1 >= config.rare)
    n_oov = np.bincount(doc_indices[is_oov], minlength=len(chunk))

    log_total = math.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1)
    log_numerators = np.bincount(doc_indices, log_counts, len(chunk)) + math.log10(
        vocabulary.documents + 1
    )
    log_rare_probs = log_counts[is_rare] - math.log10(
        vocabulary.smoothed_counts(config)[config.rare]
    )
    partial_scores = {
        "doc_id": chunk["doc_id"],
        "n_tokens": words.counts + 1,
        "n_known": words.counts - n_oov + (vocabulary.documents > 0),
        "base_score": log_numerators - (words.counts + 1) * log_total,
        "rare_score": np.bincount(
            doc_indices[is_rare], log_rare_probs, len(chunk)
        ).astype(float),
        "other_words": ragged.to_list_array(strings.filter(is_oov), n_oov),
    }
    return _build_token_stream(words, ranks, config), pa.record_batch(partial_scores)
