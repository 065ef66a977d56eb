"""A byte-level BPE vocabulary that encodes pre-tokens to ids and decodes ids back to bytes."""

from __future__ import annotations

import base64
import functools
import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.api.extensions import take

from loadcast.llm import arrays

NO_MERGE = np.iinfo(np.int32).max

# Pre-tokens up to this many bytes use the vectorised matrix merge; longer ones each use a heap.
MATRIX_BYTES = 48


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id. The id is also the rank, and the lowest-ranked merge applies first.

    ``merges`` maps adjacent ids, keyed as ``left * len(tokens) + right``, to their merged id.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: pd.Series

    @classmethod
    def parse(cls, rank_file: bytes) -> Vocabulary:
        """Parse the ``.tiktoken`` format: one base64-encoded token and its rank per line."""
        fields = rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2])))
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        vocab_size = max(ranks.values()) + 1
        by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] * vocab_size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pa.array(map(by_rank.get, range(vocab_size)), pa.large_binary()),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Series(merges, dtype=np.int32),
        )

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Encode each non-empty pre-token as a list of ids. Duplicates are encoded only once."""
        dict_array = pretokens.cast(pa.large_binary()).dictionary_encode()
        data, offsets = arrays.flatten_binary_column(dict_array.dictionary)
        starts, lengths = offsets[:-1], np.diff(offsets)

        # Each pre-token's ids are written starting at its byte offset; unused slots stay -1.
        ids = np.full(len(data), -1, np.int32)
        ids[starts] = (
            pc.index_in(dict_array.dictionary, self.tokens).fill_null(-1).to_numpy()
        )
        needs_merge = ids[starts] < 0
        is_short = needs_merge & (lengths <= MATRIX_BYTES)
        self._merge_side_by_side(data, starts[is_short], lengths[is_short], ids)
        for start, length in zip(
            starts[needs_merge & ~is_short], lengths[needs_merge & ~is_short]
        ):
            merged = self._merge_by_heap(
                self.byte_ids[data[start : start + length]].tolist()
            )
            ids[start : start + len(merged)] = merged
        used = ids >= 0
        return arrays.list_column(
            ids[used], arrays.counts_to_offsets(used)[offsets]
        ).take(dict_array.indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes; a null list or any null or unknown id yields null."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        offsets = arrays.counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        tokens = arrays.list_column(
            self.tokens.take(pc.if_else(in_range, ids, None)), offsets
        )
        decoded = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * len(self.tokens) + right
        indices = self.merges.index.get_indexer(pair_keys.ravel())
        merged = take(
            self.merges.to_numpy(), indices, allow_fill=True, fill_value=NO_MERGE
        )
        return merged.reshape(pair_keys.shape)

    def _merge_side_by_side(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Apply vectorised BPE merges and write the resulting ids to ``out``.

        Each step merges one pair in all of the longest pre-tokens, which then join the batch for
        the next shorter length.
        """
        max_width = int(lengths.max(initial=1))
        out_starts, parts = starts[:0], np.zeros((0, max_width), np.int32)
        merges = parts.copy()
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_parts = self.byte_ids[data[new_starts[:, None] + np.arange(width)]]
            # merges[i] is the id produced by merging parts i and i + 1.
            new_merges = np.full_like(new_parts, NO_MERGE)
            new_merges[:, :-1] = self._merge_of(new_parts[:, :-1], new_parts[:, 1:])
            out_starts, parts = np.concatenate(
                [out_starts, new_starts]
            ), np.concatenate([parts, new_parts])
            merges = np.concatenate([merges, new_merges])

            row = np.arange(len(out_starts))
            best_pos = merges.argmin(axis=1)
            merged_ids = merges[row, best_pos]
            active = merged_ids != NO_MERGE
            out[out_starts[~active, None] + np.arange(width)] = parts[~active]

            parts[row, best_pos], merges[row, best_pos] = merged_ids, NO_MERGE
            keep_mask = active[:, None] & (np.arange(width) != best_pos[:, None] + 1)
            out_starts, best_pos = out_starts[active], best_pos[active]
            parts, merges = (
                m[keep_mask].reshape(len(out_starts), width - 1)
                for m in (parts, merges)
            )
            for left in (best_pos - 1, best_pos):
                row = np.flatnonzero((left >= 0) & (left < width - 2))
                left = left[row]
                merges[row, left] = self._merge_of(
                    parts[row, left], parts[row, left + 1]
                )

    def _merge_by_heap(self, parts: list[int]) -> list[int]:
        size = len(parts)
        vocab_size = len(self.tokens)
        lookup_merge = functools.cache(self.merges.get)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        heap = []

        def get_merged_id(left: int) -> int | None:
            if left < 0 or parts[left] < 0 or next_idx[left] == size:
                return None
            return lookup_merge(parts[left] * vocab_size + parts[next_idx[left]])

        def push_merges(*positions: int) -> None:
            for left in positions:
                if (merged_id := get_merged_id(left)) is not None:
                    heapq.heappush(heap, (merged_id, left))

        push_merges(*range(size))
        while heap:
            merged_id, left = heapq.heappop(heap)
            if get_merged_id(left) == merged_id:
                right = next_idx[left]
                parts[left], parts[right] = int(merged_id), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_merges(prev_idx[left], left)
        return [part for part in parts if part >= 0]
