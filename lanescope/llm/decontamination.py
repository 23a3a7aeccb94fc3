"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a word window is the minimum hash of its k-grams. Adjacent windows usually share a fingerprint, so a
text has far fewer fingerprints than windows, yet identical windows always have identical fingerprints. Documents are
joined to the benchmark on fingerprint. Each candidate match is then expanded to the windows that selected it, and
these are compared word by word, so hash collisions never cause false positives.

A window can occur in thousands of items, as benchmark instructions do. To avoid join fan-out, each match joins to one
row that identifies the set of items containing the window. Only then are a document's distinct sets resolved to items.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lanescope.llm import ragged
from lanescope.llm.corpus import (
    sanitize_text,
    text_hash,
    select_texts,
    exclude_documents,
)
from lanescope.llm.expressions import merge_overlapping_spans
from lanescope.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    iter_chunks,
    hash_ngrams,
)
from lanescope.operators.materialize import (
    broadcast_if_small,
    materialize_as_parquet,
    with_columns_evaluated_once,
)

# Number of k-grams per window, of which the minimum hash is kept. A 10-word window therefore has k = 7.
GRAMS_PER_WINDOW = 4

# Fixed size (8 MiB) of the bitset that lets the scan drop fingerprints that cannot be in the benchmark. If a benchmark
# saturates it, the only effect is that more fingerprints reach the join.
FILTER_BITS = 1 << 26

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FINGERPRINTS_SCHEMA = "fingerprints array<struct<fingerprint: long, length: int, first: long, passage: string>>"
_WINDOW_KEY = ["fingerprint", "words"]


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Find benchmark passages in each document. ``benchmark_df`` must have ``item_id`` and ``text`` columns.

    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased. A document word is a hit if it is part
    of a sequence matching ``window`` consecutive words of an item, or all words of a shorter item. The result has
    ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the matched ``spans`` as word index ranges (zero-based, end
    exclusive), and the distinct ``item_ids`` as sorted strings.

    Null text in either input has no words. An item with a null ID produces hits but is omitted from ``item_ids``. Rows
    are evaluated independently, regardless of ID. Other columns are ignored, and an empty benchmark produces no hits.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    item_fingerprints_df = materialize_as_parquet(
        _compute_item_fingerprints(benchmark_df, window).select(
            "item_id", inline("fingerprints")
        )
    )
    doc_fingerprints_df = materialize_as_parquet(
        _compute_document_fingerprints(docs_df, item_fingerprints_df).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    distinct_fingerprints_df = broadcast_if_small(
        item_fingerprints_df.select("fingerprint").distinct()
    )
    candidates_df = doc_fingerprints_df.select("row", inline("fingerprints")).join(
        distinct_fingerprints_df, "fingerprint", "left_semi"
    )
    windows_df, item_sets_df = _build_item_windows(item_fingerprints_df)
    matches_df = materialize_as_parquet(
        _expand_to_windows(candidates_df, "row")
        .join(windows_df, _WINDOW_KEY)
        .groupBy("row")
        .agg(
            merge_overlapping_spans(
                sort_array(collect_set(struct("start", "end")))
            ).alias("spans"),
            collect_set("item_set").alias("item_sets"),
        )
    )
    matched_items_df = matches_df.select(
        "row", explode("item_sets").alias("item_set")
    ).join(item_sets_df, "item_set")
    item_ids_df = matched_items_df.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    n_hit = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    joined_df = doc_fingerprints_df.join(matches_df, "row", "left").join(
        item_ids_df, "row", "left"
    )
    return joined_df.select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), spans, item_ids
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no hits, preserving all columns."""
    return exclude_documents(
        docs_df,
        find_contamination(docs_df, benchmark_df, window).filter(col("n_hit") > 0),
    )


def winnow(
    words: TokenizedTexts, word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return text index, hash, and first and last word index for each run of windows sharing a minimum k-gram hash."""
    grams_per_window = min(GRAMS_PER_WINDOW, (window + 1) // 2)
    gram_hashes = hash_ngrams(word_hashes, window - grams_per_window + 1)
    num_positions = max(len(gram_hashes) - grams_per_window + 1, 0)
    min_hashes = gram_hashes[:num_positions].copy()
    for offset in range(1, grams_per_window):
        np.minimum(
            min_hashes, gram_hashes[offset : offset + num_positions], out=min_hashes
        )
    text_indices, starts = words.windows(window)
    min_hashes = min_hashes[starts]
    is_run_start = ragged.mark_run_starts(text_indices, min_hashes)
    return (
        text_indices[is_run_start],
        min_hashes[is_run_start].view(np.int64),
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + window - 1,
    )


def _compute_item_fingerprints(benchmark_df: DataFrame, window: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            window_lengths = np.minimum(
                TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC).counts, window
            )
            for length in np.unique(window_lengths[window_lengths > 0]).tolist():
                items = chunk.filter(window_lengths == length)
                words = TokenizedTexts(items["text"], NOT_ALPHANUMERIC, lower=True)
                yield pa.record_batch(
                    {
                        "item_id": items["item_id"],
                        "fingerprints": _compute_fingerprints(words, [length]),
                    }
                )

    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text("text")
    ).toDF("item_id", "text")
    return items_df.mapInArrow(
        fingerprint_batches, f"item_id string, {_FINGERPRINTS_SCHEMA}"
    )


def _build_item_windows(item_fingerprints_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with their ``item_set``, and the mapping from each ``item_set`` to its items.

    ``item_set`` is a 128-bit digest of the IDs of the items that contain the window.
    """
    window_items_df = materialize_as_parquet(
        _expand_to_windows(item_fingerprints_df, "item_id")
        .select(*_WINDOW_KEY, "item_id")
        .distinct()
    )
    digest_parts = [
        bit_xor(xxhash64(lit(salt), isnull("item_id"), "item_id")) for salt in (0, 1)
    ]
    digest = concat_ws(":", *map(F.hex, digest_parts))
    windows_df = broadcast_if_small(
        window_items_df.groupBy(*_WINDOW_KEY).agg(digest.alias("item_set"))
    )
    return windows_df, broadcast_if_small(
        window_items_df.join(windows_df, _WINDOW_KEY)
        .select("item_set", "item_id")
        .distinct()
    )


def _compute_document_fingerprints(
    docs_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Fingerprint every document at each benchmark window length, keeping fingerprints that pass the bitset filter."""
    window_lengths = [
        length
        for (length,) in item_fingerprints_df.select("length").distinct().collect()
    ] or [1]
    bit_index = col("fingerprint").bitwiseAND(FILTER_BITS - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    cells = (
        item_fingerprints_df.groupBy(shiftright(bit_index, 6))
        .agg(bit_or(bit_mask))
        .toDF("cell", "bits")
        .toArrow()
    )
    cell_indices = cells["cell"].to_numpy()
    cell_bits = cells["bits"].to_numpy()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitset = np.zeros(FILTER_BITS // 64, dtype=np.int64)
        bitset[cell_indices] = cell_bits
        for chunk in iter_chunks(batches):
            words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC, lower=True)
            columns = {
                "n_words": words.counts,
                "fingerprints": _compute_fingerprints(words, window_lengths, bitset),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text_hash": chunk["text_hash"], **columns}
            )

    texts_df = select_texts(docs_df).select("*", text_hash())
    return texts_df.mapInArrow(
        fingerprint_batches,
        f"doc_id long, text_hash long, n_words long, {_FINGERPRINTS_SCHEMA}",
    )


def _compute_fingerprints(
    words: TokenizedTexts,
    window_lengths: Sequence[int],
    bitset: np.ndarray | None = None,
) -> pa.Array:
    """Return the fingerprints of each text, each with the passage spanned by the windows that selected it."""
    word_hashes = words.hashes()
    text_index_arrays = []
    struct_arrays = []
    for length in window_lengths:
        text_indices, hashes, first_word, last_word = winnow(words, word_hashes, length)
        if bitset is not None:
            candidates = np.flatnonzero(
                bitset[(hashes & (FILTER_BITS - 1)) >> 6] >> (hashes & 63) & 1
            )
            text_indices = text_indices[candidates]
            hashes = hashes[candidates]
            first_word = first_word[candidates]
            last_word = last_word[candidates]
        fields = {
            "fingerprint": hashes,
            "length": np.full(len(hashes), length, dtype=np.int32),
            "first": first_word - words.offsets[text_indices],
            "passage": words.passages(first_word, last_word),
        }
        text_index_arrays.append(text_indices)
        struct_arrays.append(pa.record_batch(fields).to_struct_array())
    text_indices = np.concatenate(text_index_arrays)
    sorted_fingerprints = pa.concat_arrays(struct_arrays).take(
        np.argsort(text_indices, kind="stable")
    )
    return ragged.to_list_array(
        sorted_fingerprints, np.bincount(text_indices, minlength=len(words.counts))
    )


def _expand_to_windows(fingerprints_df: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint into the windows that selected it, with their ``words``, ``start`` and ``end``."""
    tokenized_df = with_columns_evaluated_once(
        fingerprints_df, around=regexp_extract_all("passage", lit(_WORD_PATTERN), 0)
    )
    positions = sequence(lit(1), size("around") - col("length") + 1)
    windows = transform(
        positions, lambda pos: array_join(F.slice("around", pos, col("length")), " ")
    )
    start = col("first") + col("shift")
    return tokenized_df.select(
        id_col,
        "fingerprint",
        "first",
        "length",
        posexplode(windows).alias("shift", "words"),
    ).select(
        id_col,
        "fingerprint",
        "words",
        start.alias("start"),
        (start + col("length")).alias("end"),
    )
