"""Exact corpus-wide n-gram counts at each token position, without one Spark row per token.

Documents are tokenised once into *chunks*. For each order, a chunk pre-aggregates its n-gram counts
and sends them to *shards*, range-partitioned by 64-bit hash. Each shard sums the counts and returns
the totals to each chunk in request order. An n-gram is shuffled once per chunk regardless of its
frequency, and each task holds only its own portion of the model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from loadcast.llm import arrays
from loadcast.llm.frames import (
    ROW_ID_BITS,
    Columns,
    flat_map,
    map_groups,
    slice_by_size,
    table_builder,
)
from loadcast.llm.words import Words
from loadcast.session import Stage
from loadcast.settings import get_shuffle_partitions

CHUNK_BYTES = 5 << 20
NGRAMS_PER_SHARD = 1 << 20

START, END = np.uint64(1), np.uint64(2)

CHUNK_SCHEMA = """tuning boolean, doc_ids array<long>, training array<boolean>, lengths array<int>,
    vocabulary binary, tokens binary"""
REQUEST_SCHEMA = "shard int, chunk long, tuning boolean, ngrams binary, counts binary"
RESPONSE_SCHEMA = "shard int, chunk long, tuning boolean, totals binary, tuning_totals binary, types long"


@dataclass(frozen=True)
class Chunk:
    """Concatenated tokenised documents, each stored as its word hashes followed by ``END``."""

    doc_ids: list[int | None]
    training: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Chunk:
        """Deserialise a chunk from a stored row."""
        tokens = np.frombuffer(row["vocabulary"], np.uint64)[
            _decode_varints(row["tokens"])
        ]
        offsets = arrays.counts_to_offsets(row["lengths"])
        return cls(row["doc_ids"], np.array(row["training"]), offsets, tokens)

    def preceding(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = fill_value
        return lagged

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the one ending at each token."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = arrays.combine_hashes(self.preceding(hashes, START), self.tokens)
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class CorpusTotals:
    """Document and token totals for the counted corpus."""

    documents: int
    tokens: int


@dataclass(frozen=True)
class NgramCounts:
    """Corpus chunks and their shard responses. ``types`` is the number of distinct unigrams."""

    chunks: DataFrame
    answers: DataFrame
    training: CorpusTotals
    without_tuning: CorpusTotals
    types: int

    def map_chunks(
        self,
        func: Callable[[Chunk, np.ndarray], Columns],
        schema: str,
        *,
        tuning: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each chunk and its n-gram training counts, by order and ending token.

        If ``tuning`` is set, process only the tuning documents and exclude them from the counts.
        """
        build_table = table_builder(schema)

        def process_chunk(chunk_table, responses):
            chunk = Chunk.of(chunk_table.to_pylist()[0])
            return build_table(func(chunk, _counts_at_tokens(chunk, responses, tuning)))

        def group_by_chunk(df: DataFrame) -> GroupedData:
            # Chunks are few and large, so assign them round-robin; hashing would cause skew.
            num_partitions = get_shuffle_partitions(df.sparkSession)
            partition_id = (col("chunk") % num_partitions).cast("int")
            with_partition = (df.where("tuning") if tuning else df).withColumn(
                "task", partition_id
            )
            return with_partition.repartitionById(num_partitions, "task").groupBy(
                "task", "chunk"
            )

        cogrouped = group_by_chunk(self.chunks).cogroup(group_by_chunk(self.answers))
        return cogrouped.applyInArrow(process_chunk, schema)


def count_ngrams(texts: DataFrame, order: int, stage: Stage) -> NgramCounts:
    """Count n-grams in the ``training`` rows and look up those counts for all rows.

    ``texts`` requires ``doc_id``, ``text`` as bytes, and the flags ``training`` and ``tuning``.
    Tuning rows are the subset of training rows that can later be held out from the counts.
    """
    tokenised = flat_map(texts, _tokenise, CHUNK_SCHEMA)
    chunks = _assign_chunk_ids(
        stage(tokenised.withColumn("chunk", monotonically_increasing_id()))
    )
    documents = chunks.select("tuning", inline(arrays_zip("training", "lengths")))
    split_sizes = (
        documents.groupBy("training", "tuning")
        .agg(count("*"), F.sum("lengths"))
        .collect()
    )

    def sum_totals(rows: list) -> CorpusTotals:
        return CorpusTotals(sum(row[2] for row in rows), sum(row[3] for row in rows))

    num_partitions = get_shuffle_partitions(texts.sparkSession)
    shards = num_partitions * max(
        math.ceil(sum_totals(split_sizes).tokens / NGRAMS_PER_SHARD / num_partitions), 1
    )
    responses_by_order = []
    for n in range(1, order + 1):
        requests = flat_map(
            chunks,
            partial(_build_shard_requests, order=n, shards=shards),
            REQUEST_SCHEMA,
        )
        responses = map_groups(
            requests, col("shard"), shards, _build_shard_responses, RESPONSE_SCHEMA
        )
        responses_by_order.append(stage(responses.withColumn("order", lit(n))))
    return NgramCounts(
        chunks,
        reduce(DataFrame.union, responses_by_order),
        training=sum_totals([row for row in split_sizes if row.training]),
        without_tuning=sum_totals(
            [row for row in split_sizes if row.training and not row.tuning]
        ),
        types=responses_by_order[0].agg(F.sum("types")).first()[0] or 0,
    )


def _assign_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Compact Spark's sparse row ids into chunk ids interleaved across partitions."""
    partition_id = shiftright("chunk", ROW_ID_BITS)
    row_idx = col("chunk") % (1 << ROW_ID_BITS)
    num_partitions = (chunks.agg(F.max(partition_id)).first()[0] or 0) + 1
    return chunks.withColumn("chunk", row_idx * num_partitions + partition_id)


def _tokenise(batch: pa.RecordBatch) -> Iterator[Columns]:
    for tuning in (False, True):
        subset = batch.filter(batch["tuning"].to_numpy(zero_copy_only=False) == tuning)
        for docs in (
            subset[rows] for rows in slice_by_size(subset["text"], CHUNK_BYTES)
        ):
            words = Words(docs["text"], lower=True)
            # Frequent words tend to appear early, so they get small ids and short varints.
            token_ids, vocabulary = pd.factorize(
                np.insert(words.hashes(), words.offsets[1:], END)
            )
            yield {
                "tuning": [tuning],
                "doc_ids": [docs["doc_id"].to_pylist()],
                "training": [docs["training"].to_pylist()],
                "lengths": [words.counts + 1],
                "vocabulary": [vocabulary.tobytes()],
                "tokens": _encode_varints(token_ids, np.array([0, len(token_ids)])),
            }


def _build_shard_requests(
    batch: pa.RecordBatch, order: int, shards: int
) -> Iterator[Columns]:
    for row in batch.to_pylist():
        chunk = Chunk.of(row)
        ngrams, ngram_idx = chunk.ngrams(order)
        training_ngram_idx = ngram_idx[
            np.repeat(chunk.training, np.diff(chunk.offsets))
        ]
        shard_ids = (ngrams >> 32) * np.uint64(shards) >> 32
        offsets = np.append(np.flatnonzero(arrays.changes(shard_ids)), len(ngrams))
        yield {
            "shard": shard_ids[offsets[:-1]],
            "chunk": np.full(len(offsets) - 1, row["chunk"]),
            "tuning": np.full(len(offsets) - 1, row["tuning"]),
            "ngrams": arrays.binary_column(ngrams, offsets),
            "counts": _encode_varints(
                np.bincount(training_ngram_idx, minlength=len(ngrams)), offsets
            ),
        }


def _build_shard_responses(requests: pa.Table) -> Columns:
    data, byte_offsets = arrays.flatten_binary_column(requests["ngrams"])
    offsets = byte_offsets // 8
    _, ngram_idx = np.unique(data.view(np.uint64), return_inverse=True)
    counts = _decode_varints(arrays.flatten_binary_column(requests["counts"])[0])
    is_tuning = np.repeat(requests["tuning"].to_numpy(), np.diff(offsets))
    totals, tuning_totals = (
        np.bincount(ngram_idx, weights).astype(np.int64)
        for weights in (counts, counts * is_tuning)
    )
    return {
        **{name: requests[name] for name in ("shard", "chunk", "tuning")},
        "totals": _encode_varints(totals[ngram_idx], offsets),
        "tuning_totals": _encode_varints(tuning_totals[ngram_idx] * is_tuning, offsets),
        "types": np.count_nonzero(totals) * (np.arange(len(requests)) == 0),
    }


def _counts_at_tokens(
    chunk: Chunk, responses: pa.Table, exclude_tuning: bool
) -> np.ndarray:
    responses = responses.sort_by([("order", "ascending"), ("shard", "ascending")])
    totals = _decode_varints(arrays.flatten_binary_column(responses["totals"])[0])
    if exclude_tuning:
        totals -= _decode_varints(
            arrays.flatten_binary_column(responses["tuning_totals"])[0]
        )
    counts = np.empty((responses["order"][-1].as_py(), len(chunk.tokens)), np.int64)
    for order, row in enumerate(counts, 1):
        ngrams, ngram_idx = chunk.ngrams(order)
        row[:], totals = totals[ngram_idx], totals[len(ngrams) :]
    return counts


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integer sequences as varints: seven data bits and a continuation bit per byte."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = arrays.counts_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return arrays.binary_column(data, byte_offsets[offsets])


def _decode_varints(encoded: bytes | np.ndarray) -> np.ndarray:
    data = np.frombuffer(encoded, np.uint8)
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    while len(pending):
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[positions[pending]] & 0x7F
        pending = pending[data[positions[pending] - 1] > 0x7F]
    return values
