"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    bounds = [*np.flatnonzero(mark_run_starts(*columns)).tolist(), len(columns[0])]
    return (slice(start, end) for start, end in pairwise(bounds))


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the slice's last row, is below ``limit``."""
    return iter_runs(lengths_to_offsets(weights)[:-1] // limit)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and value lengths."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the concatenated bytes of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    strings = (
        strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    )
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[1]]
