"""Suffix arrays and longest previous factors (LPF) for a batch of short byte strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

COMPARISON_BATCH_SIZE = 4096


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, string_idx: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that begin at byte ``start[i]`` of string ``string_idx[i]``.

    Returns the suffix indices in sorted order and the longest common prefix (LCP) array: the number
    of leading bytes each suffix shares with its predecessor.
    """
    lengths = np.diff(offsets)
    width = int(lengths.max())
    padded = np.zeros((len(lengths), width + int(start.max())), np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    suffixes = sliding_window_view(padded, width, axis=1)[string_idx, start]
    column = pa.Array.from_buffers(
        pa.binary(width), len(string_idx), [None, pa.py_buffer(suffixes)]
    )
    order = pc.sort_indices(column).to_numpy().astype(np.int64)

    lcp = np.zeros(len(order), np.int64)
    for batch_start in range(1, len(order), COMPARISON_BATCH_SIZE):
        batch = suffixes[order[batch_start - 1 : batch_start + COMPARISON_BATCH_SIZE]]
        mismatches = np.ones((len(batch) - 1, width + 1), bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :width])
        lcp[batch_start : batch_start + COMPARISON_BATCH_SIZE] = mismatches.argmax(
            axis=1
        )
    suffix_lengths = (lengths[string_idx] - start)[order]
    return order, np.minimum(
        lcp, np.minimum(suffix_lengths, np.roll(suffix_lengths, 1))
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix that also starts earlier.

    The best match is the nearest suffix with a smaller position on either side in sort order.
    ``lcp`` comes from :func:`sort_suffixes`. Lengths below ``min_length`` are returned as 0.
    """
    left_matches = _match_with_previous_smaller(positions, lcp, min_length)
    right_matches = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(left_matches, right_matches[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each previous smaller value by pointer jumping; return the minimum LCP on the path."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active):
        active = active[positions[pointers[active]] > positions[active]]
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
