"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Each word is stored as a contiguous array of token boundaries, along with the merge ranks of adjacent token pairs. A
merge step scans for the lowest rank, removes that boundary, and recomputes the two neighbouring ranks. These steps are
vectorized over all distinct short words in a batch, with one matrix row per word.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanescope.llm import ragged
from lanescope.llm.corpus import select_texts
from lanescope.llm.pretokenizer import build_character_classes, mark_word_starts
from lanescope.llm.words import iter_chunks

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Scanning takes quadratic time, so longer words use a heap of ranks instead. Both produce the same merges.
MAX_SCANNED_BYTES = 64

_NO_TOKEN = -1
_NO_RANK = np.iinfo(np.uint32).max
_IDS_PER_CHUNK = 1 << 19


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest are encoded from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token.get(flag)
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class BytePairCodec:
    """The vocabulary and merges of a ``tokenizer.json`` file. It is read once, and travels to the tasks by value.

    Without a path, the file is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """

    def __init__(self, path: str | None = None):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]

        self._classes = build_character_classes()
        self._special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._byte_ids = np.array(
            [
                vocab[character]
                for character in sorted(byte_decoder, key=byte_decoder.get)
            ]
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], dtype=np.int64
        )

        bytes_by_id = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: content for content, token_id in self._special.items()
        }
        # Append one empty entry, which all unknown IDs decode to.
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs. Special tokens in the text are mapped to their own IDs."""
        data = ragged.flatten_bytes(texts).tobytes()
        text_starts = ragged.lengths_to_offsets(pc.binary_length(texts).to_numpy())
        word_starts, special_indices, special_ids = self._split(data, text_starts)

        words = ragged.to_binary_array(
            np.frombuffer(data, dtype=np.uint8), np.diff(word_starts, append=len(data))
        )
        dict_encoded = words.dictionary_encode()
        dict_indices = dict_encoded.indices.to_numpy().copy()
        dict_indices[special_indices] = len(dict_encoded.dictionary) + np.arange(
            len(special_ids)
        )
        special_id_lists = ragged.to_list_array(
            special_ids, np.ones(len(special_ids), dtype=np.int64)
        )
        ids_by_word = pa.concat_arrays(
            [self._encode_words(dict_encoded.dictionary), special_id_lists]
        ).take(dict_indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(word_starts, text_starts)),
            ids_by_word.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to text. Unknown and null IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        tokens_by_text = ragged.to_list_array(
            token_bytes, pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        text_bytes = pc.binary_join(tokens_by_text, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _split(
        self, data: bytes, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start offset, the indices of words that are special tokens, and those tokens' IDs."""
        matches = np.array(
            list(self._special_tokens(data, text_starts.tolist())), dtype=np.int64
        ).reshape(-1, 3)
        is_word_start = mark_word_starts(
            data, np.append(text_starts, matches[:, :2]), self._classes
        )
        is_word_start[
            ragged.concat_ranges(matches[:, 0] + 1, matches[:, 1] - matches[:, 0] - 1)
        ] = False
        word_starts = np.flatnonzero(is_word_start)
        return (
            word_starts,
            np.searchsorted(word_starts, matches[:, 0]),
            matches[:, 2].astype(np.int32),
        )

    def _special_tokens(
        self, data: bytes, text_starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        present_tokens = sorted(
            (content for content in self._special if content in data),
            key=len,
            reverse=True,
        )
        if present_tokens:
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            for start, end in zip(text_starts, text_starts[1:]):
                yield from (
                    (*match.span(), self._special[match[0]])
                    for match in pattern.finditer(data, start, end)
                )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        offsets = ragged.lengths_to_offsets(lengths)
        # ID of the token starting at each byte. The last entry is a sentinel for positions outside a word.
        tokens = np.append(self._byte_ids[ragged.flatten_bytes(words)], _NO_TOKEN)
        is_short = lengths <= MAX_SCANNED_BYTES
        self._merge_by_scanning(tokens, offsets[:-1][is_short], lengths[is_short])
        rank_by_pair = (
            {}
            if is_short.all()
            else {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        )
        for word_idx in np.flatnonzero(~is_short):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            tokens[word_slice] = self._merge_with_heap(
                tokens[word_slice].tolist(), rank_by_pair
            )
        token_starts = np.flatnonzero(tokens != _NO_TOKEN)
        return ragged.to_list_array(
            tokens[token_starts].astype(np.int32),
            np.diff(np.searchsorted(token_starts, offsets)),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self._pairs.get_indexer((left << 32 | right).ravel())
            .astype(np.uint32)
            .reshape(left.shape)
        )

    def _merge_by_scanning(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges to ``tokens`` in place, vectorized across words.

        Each step removes one token per word, so shorter words are added once the matrix narrows to their length. The
        last column points to the sentinel, which is the right neighbour of the last token and the left of the first.
        """
        max_length = int(lengths.max(initial=0))
        bounds = np.empty((0, max_length + 1), dtype=np.int64)
        ranks = np.empty((0, max_length + 1), dtype=np.uint32)
        for num_tokens in range(max_length, 1, -1):
            new_bounds = starts[lengths == num_tokens, None] + np.arange(num_tokens + 1)
            new_bounds[:, -1] = -1
            new_ranks = np.full(new_bounds.shape, _NO_RANK, dtype=np.uint32)
            new_ranks[:, :-2] = self._ranks(
                tokens[new_bounds[:, :-2]], tokens[new_bounds[:, 1:-1]]
            )
            bounds = np.concatenate((bounds, new_bounds))
            ranks = np.concatenate((ranks, new_ranks))

            min_rank_cols = ranks.argmin(axis=1)
            merge_rows = np.flatnonzero(
                ranks[np.arange(len(ranks)), min_rank_cols] != _NO_RANK
            )
            merge_cols = min_rank_cols[merge_rows]
            tokens[bounds[merge_rows, merge_cols]] = self._merged[
                ranks[merge_rows, merge_cols]
            ]
            tokens[bounds[merge_rows, merge_cols + 1]] = _NO_TOKEN

            keep_mask = np.zeros(bounds.shape, dtype=bool)
            keep_mask[merge_rows] = True
            keep_mask[merge_rows, merge_cols + 1] = False
            bounds = bounds[keep_mask].reshape(-1, num_tokens)
            ranks = ranks[keep_mask].reshape(-1, num_tokens)
            rows = np.arange(len(bounds))
            for cols in (merge_cols - 1, merge_cols):
                ranks[rows, cols] = self._ranks(
                    tokens[bounds[rows, cols]], tokens[bounds[rows, cols + 1]]
                )

    def _merge_with_heap(
        self, word: list[int], rank_by_pair: dict[int, int]
    ) -> list[int]:
        tokens = [_NO_TOKEN, *word, _NO_TOKEN]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[int] = []

        def get_rank(pos: int) -> int | None:
            return rank_by_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), _NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[1:-1]


def encode_documents(
    docs_df: DataFrame, codec: BytePairCodec, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens`` and ``ids``, plus ``decoded`` if ``round_trip`` is set.

    No tokens are added, and there is no truncation or padding. Null or empty text produces no tokens. Rows are
    processed independently, so null and duplicate document IDs pass through. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids = codec.encode(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "ids": ids,
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if round_trip else {})
            )

    schema = "doc_id long, n_tokens long, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return select_texts(docs_df).mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the decoded ``text`` of each row, including special tokens. Null ``ids`` decode to ""."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in ragged.iter_weighted_slices(token_counts, _IDS_PER_CHUNK):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "text": codec.decode(batch["ids"][row_slice]),
                    }
                )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    ).toDF("doc_id", "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
