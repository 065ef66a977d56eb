"""Test the block matrix nearest-neighbour search against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm import neighbours
from loadcast.session import small_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

INVALID_VECTORS = (
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
)


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[dict]:
    unit_vectors = {n: np.array(v) / np.abs(v).max() for n, v in vectors.items()}
    unit_vectors = {n: v / np.linalg.norm(v) for n, v in unit_vectors.items()}
    rows = []
    for query_id in query_ids:
        query = unit_vectors[query_id]
        candidates = (
            (n, v)
            for n, v in unit_vectors.items()
            if n != query_id and len(v) == len(query)
        )
        top_k = sorted((-round(math.fsum(query * v), 13), n) for n, v in candidates)[:k]
        rows += [
            {"query_id": query_id, "rank": rank, "vec_id": n, "score": -neg_score}
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    return rows


def test_full_recall_with_ties_near_ties_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    vectors = dict(
        enumerate(
            [
                *rng.normal(size=(150, 16)).tolist(),
                *(centre + 1e-3 * rng.normal(size=(40, 16))).tolist(),
                *[centre.tolist()] * 30,
                (centre * 2.0**600).tolist(),
                (centre * 2.0**-600).tolist(),
                [1.0, 2.0],
                [-1.0, -2.0],
                [7.0],
            ]
        )
    )
    rows = [
        *vectors.items(),
        *enumerate(INVALID_VECTORS, 1000),
        (None, vectors[0]),
        (1, vectors[1]),
    ]
    vectors_df = with_conflicting_columns(
        small_table(spark, rows, "vec_id long, embedding array<double>")
    )
    result = neighbours.nearest_neighbours(vectors_df, vectors_df, block_components=900)
    assert_same_rows(result, brute_force_neighbours(vectors, vectors, 5))


def test_search_keeps_top_k_across_tiles_and_prunes_most_pairs(monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(5000, 24))
    rescored = []
    table = pa.table({"vec_id": range(len(matrix)), "embedding": matrix.tolist()})
    original_cosines = neighbours.QuantizedBlock.cosines

    def cosines_spy(block, indices, other_block, other_indices):
        rescored.extend(indices)
        return original_cosines(block, indices, other_block, other_indices)

    monkeypatch.setattr(neighbours.QuantizedBlock, "cosines", cosines_spy)
    actual = neighbours._search_cell(table[:10], table, 5)
    expected = brute_force_neighbours(dict(enumerate(matrix)), range(10), 5)
    expected_pairs = {(row["query_id"], row["vec_id"]) for row in expected}
    assert set(zip(actual["query_id"], actual["vec_id"])) == expected_pairs
    assert len(rescored) < 0.01 * 10 * len(matrix)


@pytest.mark.parametrize("length", [1, 2, 64, 2000])
def test_quantised_bounds_contain_exact_cosine_similarities(length):
    matrix = np.random.default_rng(length).standard_cauchy(size=(60, length))
    block = neighbours.QuantizedBlock.quantise(np.arange(60), matrix)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    lower, upper = block.cosine_bounds(block)
    assert block.codes.dtype == np.int8
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
