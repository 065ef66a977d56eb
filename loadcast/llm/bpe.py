"""Byte-level BPE encoding and decoding, with overlapping chunks for long texts.

Long texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk may start
in the middle of a pre-token (piece), but its boundaries quickly realign with those of the full
text. Chunks are merged at a shared boundary, and the resulting pieces are then encoded.
"""

from __future__ import annotations

import bisect
import itertools
from functools import partial

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
)

from loadcast.llm import arrays
from loadcast.llm.frames import (
    DOCUMENT_KEY,
    batch_udf,
    pack_documents,
    unpack_documents,
)
from loadcast.llm.split_pattern import SplitPattern, unknown_to_tiktoken
from loadcast.llm.vocabulary import Vocabulary
from loadcast.sources import files

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 256

# Number of trailing pieces a chunk boundary can affect, e.g. by truncating 're to ' and r.
UNSTABLE_TAIL_PIECES = 2


class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary and no special tokens.

    Matches of ``pattern`` must cover any input completely and must not depend on preceding text.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = GPT2_PATTERN
    ):
        self._vocabulary = spark.sparkContext.broadcast(vars(vocabulary))
        self._pattern = SplitPattern(pattern, unknown_to_tiktoken())

    @classmethod
    def load(
        cls, spark: SparkSession, rank_file: str, pattern: str = GPT2_PATTERN
    ) -> Tokenizer:
        """Load a tokenizer from a ``.tiktoken`` file on any file system accessible to Spark."""
        return cls(spark, Vocabulary.parse(files.read_bytes(spark, rank_file)), pattern)

    def encode(
        self,
        docs: DataFrame,
        *,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> DataFrame:
        """Add a ``token_ids`` column. The result is independent of chunk size and overlap.

        Texts that fit in one chunk are not shuffled. Null or empty text produces no tokens, and
        invalid UTF-8 bytes are treated as U+FFFD. See :mod:`loadcast.llm` for the handling of
        duplicate rows, null ids, empty input and other columns.
        """
        if chunk_chars < 1 or overlap_chars < 0:
            raise ValueError(
                "chunk_chars must be positive, and overlap_chars not negative"
            )
        packed_df = pack_documents(docs)
        text = make_valid_utf8(coalesce("text", lit("")))
        is_long = length(text) > chunk_chars
        encode_udf = batch_udf(
            partial(_encode, vocabulary=self._vocabulary, pattern=self._pattern),
            "array<int>",
        )
        chunks = self._split_chunks(
            packed_df.filter(is_long), text, chunk_chars, overlap_chars
        )
        chunked_df = packed_df.filter(is_long).join(chunks, DOCUMENT_KEY)
        combined_df = packed_df.filter(~is_long).unionByName(
            chunked_df, allowMissingColumns=True
        )
        return unpack_documents(
            combined_df, docs, {"token_ids": encode_udf(text, "chunks")}
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to raw bytes; null if the list is null or any id is null or unknown."""
        return batch_udf(partial(_decode, vocabulary=self._vocabulary), "binary")(
            token_ids
        )

    def _split_chunks(
        self, df: DataFrame, text: Column, size: int, overlap: int
    ) -> DataFrame:
        """Return ``chunks`` per document: each chunk's start and piece boundaries, in order."""
        chunk_udf = batch_udf(
            partial(_split_into_chunks, size=size, overlap=overlap), "array<string>"
        )
        boundaries_udf = batch_udf(
            partial(_find_piece_boundaries, pattern=self._pattern), "array<int>"
        )
        chunks = df.select(
            *DOCUMENT_KEY, posexplode(chunk_udf(text)).alias("number", "chunk")
        )
        # Deduplicate chunks from duplicate rows. The shuffle also distributes chunks across tasks.
        deduped_df = chunks.distinct()
        boundaries_df = deduped_df.select(
            *DOCUMENT_KEY, boundaries_udf("chunk", col("number") * size).alias("cuts")
        )
        return boundaries_df.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_list("cuts")).alias("chunks")
        )


def _split_into_chunks(texts: pa.Array, size: int, overlap: int) -> list[list[str]]:
    return [
        [text[start : start + size + overlap] for start in range(0, len(text), size)]
        for text in texts.to_pylist()
    ]


def _pretokenize(pattern: regex.Pattern, text: str, start: int = 0) -> list[str]:
    # Tasks are single-threaded, so releasing the GIL on every match would only add overhead.
    return pattern.findall(text, start, concurrent=False)


def _find_piece_boundaries(
    chunks: pa.Array, starts: pa.Array, pattern: SplitPattern
) -> list[list[int]]:
    pieces_by_chunk = map(
        partial(_pretokenize, pattern.compiled_for(chunks)), chunks.to_pylist()
    )
    return [
        list(
            itertools.accumulate(
                map(len, pieces[:-UNSTABLE_TAIL_PIECES]), initial=start
            )
        )
        for pieces, start in zip(pieces_by_chunk, starts.to_pylist())
    ]


def _merge_chunks(
    text: str, chunks: list[list[int]], pattern: regex.Pattern
) -> list[str]:
    """Split ``text`` into pieces using each chunk's boundaries, rescanning until they align."""
    boundaries = [0]
    for chunk_boundaries in chunks:
        while boundaries[-1] < chunk_boundaries[-1]:
            idx = bisect.bisect_left(chunk_boundaries, boundaries[-1])
            is_aligned = chunk_boundaries[idx] == boundaries[-1]
            boundaries += (
                chunk_boundaries[idx + 1 :]
                if is_aligned
                else [pattern.match(text, boundaries[-1]).end()]
            )
    pieces = [text[start:end] for start, end in itertools.pairwise(boundaries)]
    return pieces + _pretokenize(pattern, text, boundaries[-1])


def _encode(
    texts: pa.Array, chunks: pa.Array, vocabulary: Broadcast, pattern: SplitPattern
) -> pa.Array:
    compiled_pattern = pattern.compiled_for(texts)
    pieces = []
    piece_counts = []
    for text, doc_chunks in zip(texts.to_pylist(), chunks.to_pylist()):
        doc_pieces = _merge_chunks(text, doc_chunks or [], compiled_pattern)
        pieces += doc_pieces
        piece_counts.append(len(doc_pieces))
    ids_by_piece = Vocabulary(**vocabulary.value).encode(
        pa.array(pieces, pa.large_string())
    )
    doc_offsets = ids_by_piece.offsets.to_numpy()[
        arrays.counts_to_offsets(piece_counts)
    ]
    return arrays.list_column(ids_by_piece.values, doc_offsets)


def _decode(id_lists: pa.Array, vocabulary: Broadcast) -> pa.Array:
    return Vocabulary(**vocabulary.value).decode(id_lists)
