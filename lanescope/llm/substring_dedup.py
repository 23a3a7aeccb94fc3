"""Substring deduplication: remove passages that already occur in an earlier document.

The first pass counts all word windows in a count-min sketch. The second pass groups only the windows that the sketch
flags as repeated (it has no false negatives) and finds the minimum document id of each. Windows are identified by
96-bit fingerprints. Both passes deduplicate windows within each block before the shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanescope.llm import count_min, ragged
from lanescope.llm.blocks import TextBlocks, get_shard_ids
from lanescope.llm.corpus import select_texts
from lanescope.llm.words import TokenizedTexts, hash_ngrams

_LOOKUP_DTYPES = {"high": np.uint64, "low": np.uint32, "doc_ids": np.int64}
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and the first document containing a passage keeps all of its occurrences. The result has ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` word index ranges (zero-based, end-exclusive), and the ``text`` without
    the removed words and their trailing whitespace.

    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Null text is treated as empty, text shorter than the window is unchanged, and other columns are ignored. Empty
    input returns no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = TextBlocks(select_texts(docs))
    estimates = count_min.sketch(blocks, lambda rows: _Windows(rows, window).hashes)
    duplicate_flags = blocks.ask(
        partial(_find_candidate_duplicates, window, blocks.shards),
        _occurs_in_earlier_document,
        _LOOKUP_DTYPES,
        estimates,
    )
    return blocks.map(
        partial(_remove_duplicate_spans, window, blocks.shards),
        _RESULT_SCHEMA,
        estimates,
        duplicate_flags,
    )


class _Windows:
    """Sliding word windows over the documents in a block that have a non-null id."""

    def __init__(self, rows: pa.RecordBatch, size: int):
        self.words = TokenizedTexts(rows["text"])
        self._size, self._word_hashes = size, self.words.hashes()
        self._doc_ids = rows["doc_id"].fill_null(0).to_numpy()
        row_indices, starts = self.words.windows(size)
        has_doc_id = (
            rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)[row_indices]
        )
        self._owners = row_indices[has_doc_id]
        self._starts = starts[has_doc_id]
        self.hashes = hash_ngrams(self._word_hashes, size)[self._starts]

    def suspects(
        self, shards: int, estimates: np.ndarray
    ) -> tuple[np.ndarray, "_Groups"]:
        """Return the start word indices and fingerprint groups of the windows that the sketch flags as repeated."""
        candidates = np.flatnonzero(count_min.levels(self.hashes, shards, estimates))
        starts = self._starts[candidates]
        low = hash_ngrams(self._word_hashes, self._size, seed=1)[starts].astype(
            np.uint32
        )
        return starts, _Groups(
            self.hashes[candidates], low, self._doc_ids[self._owners[candidates]]
        )


class _Groups:
    """Windows grouped by their ``(high, low)`` fingerprint, with the groups sorted by fingerprint."""

    def __init__(self, high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray):
        order = np.lexsort((low, high))
        is_group_start = ragged.mark_run_starts(high[order], low[order])
        self.high = high[order[is_group_start]]
        self.low = low[order[is_group_start]]
        self.least_id = np.minimum.reduceat(
            doc_ids[order], np.flatnonzero(is_group_start)
        )
        self.group_of = np.empty(len(order), dtype=np.int64)
        self.group_of[order] = np.cumsum(is_group_start) - 1
        self.held_earlier = self.least_id[self.group_of] < doc_ids


def _find_candidate_duplicates(
    window: int, shards: int, rows: pa.RecordBatch, estimates: np.ndarray
) -> dict:
    _, groups = _Windows(rows, window).suspects(shards, estimates)
    return {
        "shard": get_shard_ids(groups.high, shards),
        "high": groups.high,
        "low": groups.low,
        "doc_ids": groups.least_id,
    }


def _occurs_in_earlier_document(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    return _Groups(high, low, doc_ids).held_earlier


def _remove_duplicate_spans(
    window: int,
    shards: int,
    rows: pa.RecordBatch,
    estimates: np.ndarray,
    held_elsewhere: np.ndarray,
) -> dict:
    windows = _Windows(rows, window)
    words = windows.words
    starts, groups = windows.suspects(shards, estimates)
    starts = starts[groups.held_earlier | held_elsewhere.view(bool)[groups.group_of]]

    # Merge overlapping and adjacent windows within a document into a single span.
    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    is_span_start = ragged.mark_run_starts(row_indices)
    is_span_start[1:] |= np.diff(starts) > window
    row_indices, span_starts, span_ends = (
        row_indices[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    )

    # Extend each span to the start of the next word, or to the end of its text.
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.text_starts[row_indices + 1] - 1,
    )
    keep_mask = np.ones(words.text_starts[-1], dtype=bool)
    keep_mask[words.text_starts[1:] - 1] = False
    keep_mask[ragged.concat_ranges(byte_starts, byte_ends - byte_starts)] = False

    def sum_by_row(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(row_indices, values, minlength=len(rows)).astype(np.int64)

    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.offsets[row_indices],
            span_ends - words.offsets[row_indices],
        ],
        ["start", "end"],
    )
    remaining_bytes = (
        np.diff(words.text_starts) - 1 - sum_by_row(byte_ends - byte_starts)
    )
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_removed": sum_by_row(span_ends - span_starts),
        "removed": ragged.to_list_array(spans, sum_by_row(None)),
        "text": ragged.to_binary_array(
            words.data[: len(keep_mask)][keep_mask], remaining_bytes
        ).cast(pa.string()),
    }
