"""Vectorised word and line splitting for a batch of texts, without per-item Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcast.llm.arrays import (
    combine_hashes,
    expand_indices,
    flatten_binary_column,
    counts_to_offsets,
    sequence_hashes,
    segment_sums,
)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


class Words:
    """Word boundaries for UTF-8 texts concatenated in ``data``, each terminated by a newline.

    Word ``i`` is ``data[starts[i]:ends[i]]``. ``offsets`` holds the text boundaries in words, and
    ``byte_offsets`` holds them in bytes. ``lower`` lowercases A-Z only.
    """

    def __init__(self, texts: pa.Array, *, lower: bool = False):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self.byte_offsets = flatten_binary_column(terminated)
        self.data = np.frombuffer(data.tobytes().lower(), np.uint8) if lower else data
        self.in_word = ~is_space(self.data)
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_indices(chunk_counts)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        chunks = (
            uint64_view[chunk_starts]
            & LOW_BYTE_MASKS[np.minimum(self.ends[word_idx] - chunk_starts, 8)]
        )
        return combine_hashes(
            sequence_hashes(chunks, counts_to_offsets(chunk_counts)),
            lengths.view(np.uint64),
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets of each line and the line offsets of each text."""
        line_starts = np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])
        word_offsets = np.searchsorted(self.starts, line_starts)
        return word_offsets, np.searchsorted(line_starts, self.byte_offsets)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return segment_sums(mask.view(np.uint8), self.byte_offsets, np.int32).astype(
            np.int64
        )

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return segment_sums(mask, self.offsets)
