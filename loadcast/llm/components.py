"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from loadcast.llm.frames import table_builder
from loadcast.operators.lookup import salted_join
from loadcast.session import Stage

# Contract the graph until at most this many edges remain, then finish in a single task.
LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, stage: Stage, max_local_edges: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its component's representative as ``label``.

    Each iteration ranks the nodes in a new random order and merges every node into the lowest-ranked
    of itself and its neighbours. This shrinks even a path graph by a constant factor, so the number
    of iterations is logarithmic.
    """
    edges = stage(edges.filter("a != b").distinct())
    mappings = []
    while edges.count() > max_local_edges:
        mappings.append(stage(_choose_representatives(edges, seed=len(mappings))))
        for _ in range(2):
            relabelled = salted_join(
                edges.withColumnRenamed("a", "node"), mappings[-1], ["node"], "inner"
            )
            edges = stage(
                relabelled.select(col("b").alias("a"), col("label").alias("b"))
            )
        canonical_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = stage(canonical_edges.filter("a != b").distinct())

    schema = "node long, label long"
    to_table = table_builder(schema)
    labels = stage(
        edges.groupBy().applyInArrow(
            lambda table: to_table(_label_components_locally(table)), schema
        )
    )
    for mapping in reversed(mappings):
        members = mapping.select(
            col("node").alias("member"), col("label").alias("node")
        )
        labels = stage(
            salted_join(members, labels, ["node"]).select(
                col("member").alias("node"), coalesce("label", "node").alias("label")
            )
        )
    return labels


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging the given pairs. A root is its set's minimum."""
    roots = roots.copy()
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str):
        return struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("label")
        )

    lowest_ranked = least(rank_endpoint("a"), rank_endpoint("b")).alias("first")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), lowest_ranked)
    return endpoints.groupBy("node").agg(F.min("first")["label"].alias("label"))


def _label_components_locally(edges: pa.Table) -> dict[str, np.ndarray]:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return {
        "node": nodes,
        "label": nodes[union_pairs(np.arange(len(nodes)), *indices.reshape(2, -1))],
    }
