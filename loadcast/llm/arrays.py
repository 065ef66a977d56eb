"""Utilities for ragged arrays stored as flat NumPy values and offsets, with Arrow conversions.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and position within it."""
    sequence_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        sequence_idx,
        np.arange(len(sequence_idx)) - counts_to_offsets(counts)[sequence_idx],
    )


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each sequence, returning 0 for empty sequences."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return totals


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from their predecessor. The first is always True."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get one each."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with its next element."""
    return mix64(hashes * GOLDEN_GAMMA + next_values)


def sequence_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each sequence of uint64 values."""
    _, positions = expand_indices(np.diff(offsets))
    return segment_sums(
        mix64(values + (positions + 1).view(np.uint64) * GOLDEN_GAMMA),
        offsets,
        np.uint64,
    )


class RollingHash:
    """Polynomial rolling hash that hashes any subarray in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
        self._unshift = np.cumprod(np.full(size + 1, inverse))
        self._prefix = np.zeros(size + 1, np.uint64)
        np.cumsum(
            values * GOLDEN_GAMMA * np.cumprod(np.full(size, GOLDEN_GAMMA)),
            out=self._prefix[1:],
        )

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each ``(start, end)`` pair."""
        return (self._prefix[ends] - self._prefix[starts]) * self._unshift[starts]

    def of_windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` values, indexed by start position."""
        return self.of(slice(None, -width), slice(width, None))


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each sequence."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct column from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
