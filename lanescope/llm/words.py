"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanescope.llm import ragged

# Word separator bytes. Both sets are ASCII, so multi-byte UTF-8 sequences are never split.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

CHUNK_BYTES = 2 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``column``, which must have no nulls."""
    for batch in batches:
        for row_slice in ragged.iter_weighted_slices(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch[row_slice]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finalizer. Each seed gives a different permutation of the 64-bit integers."""
    values = values + np.uint64((seed + 1) * int(_GOLDEN_RATIO) % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across all texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]`` words starting at word index ``offsets[t]``.
    Its bytes start at ``text_starts[t]`` in ``data`` and are followed by one space. ``lower`` lowercases ASCII only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        joined = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        joined = joined.lower() if lower else joined
        self._in_word = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.data = np.frombuffer(joined, dtype=np.uint8)
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = ragged.lengths_to_offsets(
            pc.binary_length(texts).to_numpy() + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return all words as a string array."""
        return ragged.to_binary_array(
            self.data[self._in_word], self.ends - self.starts
        ).cast(pa.string())

    def passages(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """Return the text spanned by each pair of first and last word indices, inclusive."""
        lengths = self.ends[last_words] - self.starts[first_words]
        return ragged.to_binary_array(
            self.data[ragged.concat_ranges(self.starts[first_words], lengths)], lengths
        ).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, computed by summing position-dependent hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._piece_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_chunks)
            byte_offsets = 8 * ragged.concat_ranges(1, extra_chunks)
            chunk_hashes = self._piece_hashes(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, ragged.lengths_to_offsets(extra_chunks)[:-1]
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every ``size``-word window contained in a single text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return ragged.lengths_to_parent_indices(window_counts), ragged.concat_ranges(
            self.offsets[:-1], window_counts
        )

    def _piece_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_uint64_view = np.ndarray(
            len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,)
        )
        chunks = (
            sliding_uint64_view[starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64(splitmix64(chunks) + remaining_bytes.astype(np.uint64))


def hash_ngrams(word_hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of the ``size``-word n-gram at each position. Different seeds give independent hashes."""
    seeded_hashes = splitmix64(word_hashes, seed) if seed else word_hashes
    num_ngrams = max(len(seeded_hashes) - size + 1, 0)
    ngram_hashes = np.full(num_ngrams, size, dtype=np.uint64)
    for offset in range(size):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += seeded_hashes[offset : offset + num_ngrams]
    return splitmix64(ngram_hashes)
