"""NumPy helpers for vectorised operations on Arrow batches."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at `index`."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array without copying the values."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def bytes_of(strings: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary column, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning zero for empty rows."""
    non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def find_sorted_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.searchsorted(sorted_keys, lookup_keys)
    return np.where(sorted_keys.take(indices, mode="clip") == lookup_keys, indices, -1)


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total weight of at most `max_weight`.

    A row that exceeds the limit gets its own slice.
    """
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Windows(NamedTuple):
    """Spans of consecutive values. `owners` holds the row index of each span."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def sliding_windows(offsets: np.ndarray, size: int, stride: int = 1) -> Windows:
    """Return sliding windows over each row, with the last window aligned to the end of the row.

    A non-empty row shorter than `size` produces a single window.
    """
    lengths = np.diff(offsets)
    max_starts = np.maximum(lengths - size, 0)
    counts = np.where(lengths > 0, -(-max_starts // stride) + 1, 0)
    row_ids = np.repeat(np.arange(len(lengths)), counts)
    starts = offsets[row_ids] + np.minimum(
        concat_ranges(0, counts) * stride, max_starts[row_ids]
    )
    return Windows(row_ids, starts, np.minimum(lengths, size)[row_ids])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    mixed = hashes ^ (hashes >> np.uint64(32))
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


class SpanHasher:
    """Computes a 64-bit polynomial rolling hash of any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols) + 1
        terms = _powers(_HASH_BASE, count)
        terms[0] = 0
        terms[1:] *= symbols + np.uint64(1)
        self._prefixes = np.cumsum(terms, out=terms)
        self._shifts = _powers(_INVERSE_HASH_BASE, count)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_hashes(
            (self._prefixes[ends] - self._prefixes[starts]) * self._shifts[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
