"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is processed in one
task. Tiled products of int8-quantised vectors give lower and upper bounds on each similarity. Only
pairs that could still reach a query's top k are rescored in double precision and merged into its
heap. The bounds always hold, so the result matches a brute-force search.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from loadcast.llm import arrays
from loadcast.llm.frames import Columns, table_builder
from loadcast.session import staged, staging
from loadcast.settings import get_shuffle_partitions

BLOCK_COMPONENTS = 1 << 21
TILE_QUERIES, TILE_CANDIDATES = 256, 2048
RESCORE_BATCH_COMPONENTS = 1 << 20

# Dot products of int8 codes are exact in float32 up to this many dimensions.
MAX_EXACT_FLOAT32_DIMS = (1 << 24) // 127**2
# Allows for rounding error in subsequent float32 arithmetic on those dot products.
ROUNDING_TOLERANCE = 1e-5


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 5,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine similarity, excluding its own id.

    Both tables require ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Duplicate ids keep the vector that sorts first. Vectors of different
    dimensions are never matched. A query with fewer than ``k`` candidates returns all of them, so
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    schema = "query_id long, vec_id long, score double"
    build_table = table_builder(schema)
    with staging(queries.sparkSession) as stage:
        queries, candidates = stage(_get_valid_vectors(queries)), stage(
            _get_valid_vectors(candidates)
        )
        grid_rows, grid_columns = _grid(queries, candidates, block_components)
        query_groups = _replicate_to_cells(
            queries, "row", grid_rows, "column", grid_columns
        ).groupBy("row", "column")
        candidate_groups = _replicate_to_cells(
            candidates, "column", grid_columns, "row", grid_rows
        ).groupBy("row", "column")
        matches = query_groups.cogroup(candidate_groups).applyInArrow(
            lambda query_block, candidate_block: build_table(
                _search_cell(query_block, candidate_block, k)
            ),
            schema,
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = matches.withColumn("rank", row_number().over(rank_window))
        top_k = ranked.filter(col("rank") <= k)
        return staged(top_k.select("query_id", "rank", "vec_id", "score"))


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))

    rows = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_rows = rows.filter(col("vec_id").isNotNull() & is_valid)
    return valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _grid(
    queries: DataFrame, candidates: DataFrame, block_components: int
) -> tuple[int, int]:
    """Choose block counts per side so that blocks fit in memory and every task gets a grid cell."""
    sizes = [
        df.agg(F.sum(F.size("embedding"))).first()[0] or 1
        for df in (queries, candidates)
    ]
    target_block_size = math.sqrt(
        sizes[0] * sizes[1] / get_shuffle_partitions(queries.sparkSession)
    )
    grid_rows, grid_columns = (
        math.ceil(size / min(target_block_size, block_components)) for size in sizes
    )
    return grid_rows, grid_columns


def _replicate_to_cells(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each vector to a block and replicate it for every block on the other side of the join."""
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
    return vectors.withColumn(block_col, block_id).withColumn(replica_col, replica_id)


@dataclass(frozen=True)
class QuantizedBlock:
    """Vectors of equal dimension. ``codes * scales`` is within ``errors`` of each unit vector."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantizedBlock:
        """Quantise ``vectors`` to int8 with a per-row scale."""
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        vectors = vectors.astype(np.float64)
        values = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(_rowwise_dot(values, values))
        unit_vectors = values / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(
            ids,
            values,
            norms,
            codes,
            scales.astype(np.float32),
            errors.astype(np.float32),
        )

    def cosine_bounds(self, other: QuantizedBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise cosine similarities with ``other``."""
        exact_dtype = (
            np.float32 if self.codes.shape[1] <= MAX_EXACT_FLOAT32_DIMS else np.float64
        )
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        estimate = products * self.scales[:, None] * other.scales
        margin = np.outer(1 + self.errors, 1 + other.errors) - (1 - ROUNDING_TOLERANCE)
        return estimate - margin, estimate + margin

    def cosines(
        self, indices: np.ndarray, other: QuantizedBlock, other_indices: np.ndarray
    ) -> np.ndarray:
        """Compute double-precision cosine similarities for the given index pairs."""
        dots = np.empty(len(indices))
        batch_size = max(RESCORE_BATCH_COMPONENTS // self.values.shape[1], 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(indices), batch_size)
        ):
            dots[batch] = _rowwise_dot(
                self.values[indices[batch]], other.values[other_indices[batch]]
            )
        return dots / (self.norms[indices] * other.norms[other_indices])


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products in a fixed summation order, so equal vectors tie exactly."""
    return (left * right).sum(axis=1)


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> Columns:
    matches, candidate_tiles = [], _split_into_tiles(candidates, TILE_CANDIDATES)
    for query_tile in _split_into_tiles(queries, TILE_QUERIES):
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            if candidate_tile.codes.shape[1] == query_tile.codes.shape[1]:
                _update_top_k(heaps, query_tile, candidate_tile, k)
        for query_id, heap in zip(query_tile.ids.tolist(), heaps):
            matches += [(query_id, -negated_id, score) for score, negated_id in heap]
    column_names = ("query_id", "vec_id", "score")
    return {name: [row[i] for row in matches] for i, name in enumerate(column_names)}


def _split_into_tiles(vectors: pa.Table, size: int) -> list[QuantizedBlock]:
    embeddings = vectors["embedding"].combine_chunks()
    ids = vectors["vec_id"].to_numpy()
    dims = embeddings.value_lengths().to_numpy()
    tiles = []
    for dim in np.unique(dims):
        same_dim_rows = np.flatnonzero(dims == dim)
        for rows in np.split(same_dim_rows, range(size, len(same_dim_rows), size)):
            matrix = embeddings.take(rows).flatten().to_numpy().reshape(-1, dim)
            tiles.append(QuantizedBlock.quantise(ids[rows], matrix))
    return tiles


def _update_top_k(
    heaps: list[list], queries: QuantizedBlock, candidates: QuantizedBlock, k: int
) -> None:
    """Update each query's min-heap of ``(score, -id)``, whose root is its worst current match."""
    lower, upper = queries.cosine_bounds(candidates)
    ids_differ = queries.ids[:, None] != candidates.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) > k and np.isinf(thresholds).any():
        kth_lower_bound = np.partition(
            np.where(ids_differ, lower, -np.inf), -k, axis=1
        )[:, -k]
        thresholds = np.maximum(thresholds, kth_lower_bound)

    query_idx, candidate_idx = np.nonzero(ids_differ & (upper >= thresholds[:, None]))
    scores = queries.cosines(query_idx, candidates, candidate_idx)
    ids = candidates.ids[candidate_idx]
    rank = arrays.expand_indices(np.bincount(query_idx))[1]
    top_k = np.lexsort((ids, -scores, query_idx))[rank < k]
    for row, score, vec_id in zip(
        *(column[top_k].tolist() for column in (query_idx, scores, ids))
    ):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (score, -vec_id))
