"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at once.

A *block* holds 64 fingerprints, one per *lane*. It is stored transposed as 64 *bit planes*: bit
``j`` of plane ``i`` is bit ``i`` of the fingerprint in lane ``j``. Distances are accumulated in
vertical (bit-sliced) counters, so one bitwise operation updates all 64 lanes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loadcast.llm.arrays import bounded_slices, expand_indices

LANES = 64
ALL_LANES = np.uint64((1 << LANES) - 1)
LOW_LANES = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)

PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 1 << 14


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into uint64 values. Inverse of :func:`to_bits`."""
    packed = np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little"))
    return packed.view(np.uint64)[..., 0]


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``(i, j)`` within Hamming distance ``radius``.

    Only pairs with ``starts[i] <= j < stops[i]`` are considered.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = from_bits(to_bits(padded).reshape(-1, LANES, 64).transpose(2, 0, 1))
    first_block = starts // LANES
    block_counts = np.where(starts < stops, (stops - 1) // LANES - first_block + 1, 0)
    for batch in bounded_slices(block_counts, BLOCKS_PER_BATCH):
        probe_idx, block_offset = expand_indices(block_counts[batch])
        probe_idx += batch.start
        block_idx = first_block[probe_idx] + block_offset
        below_start, below_stop = (
            LOW_LANES[np.clip(bound[probe_idx] - LANES * block_idx, 0, LANES)]
            for bound in (starts, stops)
        )
        range_mask = below_stop & ~below_start
        matches, match_masks = _find_matching_lanes(
            planes, block_idx, fingerprints[probe_idx], range_mask, radius
        )
        match_idx, lane_idx = np.nonzero(to_bits(match_masks))
        yield probe_idx[matches[match_idx]], LANES * block_idx[
            matches[match_idx]
        ] + lane_idx


def _find_matching_lanes(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    active_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return matching indices and lane masks."""
    # Bias the counters so they overflow exactly when the distance exceeds the radius.
    num_bits = max(radius.bit_length(), 1)
    bias = (1 << num_bits) - 1 - radius
    counter = [
        np.full(len(probes), ALL_LANES * (bias >> i & 1)) for i in range(num_bits)
    ]
    pair_idx = np.arange(len(probes))
    for plane in range(0, 64, 2):
        a, b = (
            planes[p][blocks] ^ (probes >> p & 1) * ALL_LANES
            for p in (plane, plane + 1)
        )
        # Use a carry-save adder to add two difference planes to the lowest counter bit at once.
        carry = a & b | counter[0] & (a ^ b)
        counter[0] ^= a ^ b
        for bit in range(1, num_bits):
            counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
        active_mask = active_mask & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            candidates = np.flatnonzero(active_mask)
            pair_idx, blocks, probes, active_mask = (
                x[candidates] for x in (pair_idx, blocks, probes, active_mask)
            )
            counter = [bit[candidates] for bit in counter]
            if not len(pair_idx):
                break
    return pair_idx, active_mask
