"""Test source mixing against hand-computed targets and sequential reference sampling."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter

import pytest
import xxhash

from loadcast.llm import mixing
from loadcast.session import session_settings, small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    in_document_order,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, size long, quality double"


def run_mix_sources(spark, rows, weights, **options):
    docs = with_conflicting_columns(small_table(spark, rows, SCHEMA))
    weights_df = small_table(spark, weights, "source string, weight double")
    return mixing.mix_sources(docs, weights_df, **options)


def exponential_key(row: dict) -> float:
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 42), 42)
    id_hash = xxhash.xxh64_intdigest(struct.pack("<q", row["doc_id"]), seed)
    return -math.log(((id_hash >> 12) + 0.5) / 2**52) / row["quality"]


def test_takes_full_epochs_then_samples_remainder_in_key_order(either):
    rng = random.Random(2)
    counts = {"big": 800, "mid": 120, "small": 70, None: 10}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, name, 5 + n % 2 * 10, rng.choice([1.0, 9.0]))
        for n, name in enumerate(sources)
    ]
    weights = [("big", 4.0), ("mid", 2.0), ("small", 0.7), ("small", 1.0), (None, 2.3)]
    actual = in_document_order(run_mix_sources(either, rows, weights))

    # The null source is capped at 300 of the 10,000 budget. Redistributing its excess pushes
    # "small" from 1,700 past its own cap.
    targets = {None: 300, "small": 2100, "mid": 7600 / 3, "big": 15200 / 3}
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in actual if row["source"] == source), key=exponential_key
        )
        epochs, remaining = divmod(target, 10 * counts[source])
        for row in source_rows:
            assert row["target"] == pytest.approx(target)
            assert row["source_size"] == 10 * counts[source]
            assert row["copies"] == epochs + (row["size"] / 2 < remaining)
            remaining -= row["size"]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 7.5

    sampled_by_quality = Counter(
        row["quality"] for row in actual if row["source"] == "big" and row["copies"]
    )
    assert sampled_by_quality[9.0] > 2.5 * sampled_by_quality[1.0]


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", 10, math.nan),
        (3, "a", 10, 1e-9),
        (3, "a", 10, 1e-9),
        (4, "a", 10, 0.0),
        (5, "no weight", 10, 1.0),
        (6, "no words", None, 1.0),
        (7, "no words", -5, 1.0),
        (8, "zero weight", 30, 1.0),
        (None, "a", 10, math.inf),
    ]
    weights = [
        ("a", 1.0),
        ("no words", 5.0),
        ("zero weight", 0.0),
        ("absent", 1.0),
        ("a", None),
    ]
    result = run_mix_sources(spark, rows, weights, total_share=0.3)
    assert set(CONFLICTING_COLUMNS) < set(result.columns)
    assert [row["taken"] for row in in_document_order(result)] == [
        0,
        0,
        10,
        10,
        0,
        0,
        0,
        0,
        0,
        10,
    ]


def test_weights_and_caps_thousands_of_sources_across_partitions(spark):
    rng = random.Random(3)
    sizes = {f"site{n}": int(rng.lognormvariate(3, 2)) for n in range(3000)}
    rows = [(n, source, size, 1.0) for n, (source, size) in enumerate(sizes.items())]
    docs = small_table(spark, rows, SCHEMA)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = in_document_order(
            mixing.mix_sources(docs, mixing.cyclic_weights(docs, (1, 2, 3)))
        )

    active_weights, targets = {
        source: 1 + n % 3 for n, source in enumerate(sorted(sizes))
    }, {}
    while active_weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            active_weights.values()
        )
        allocations = {
            source: budget_per_weight * weight
            for source, weight in active_weights.items()
        }
        capped = {
            name: 3 * sizes[name]
            for name in active_weights
            if allocations[name] > 3 * sizes[name]
        }
        targets |= capped or allocations
        active_weights = {
            source: weight
            for source, weight in active_weights.items()
            if source not in targets
        }
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)


def test_excess_budget_fills_every_weighted_source_to_its_cap(spark):
    rows = [(1, "a", 10, 1.0), (2, "b", 70, 1.0), (3, "no weight", 20, 1.0)]
    result = run_mix_sources(spark, rows, [("a", 1.0), ("b", 1.0)], total_share=9.0)
    assert [row["taken"] for row in in_document_order(result)] == [30, 210, 0]


def test_explode_copies_emits_one_row_per_copy(spark):
    copies_df = small_table(spark, [(1, 0), (2, 1), (3, 3)], "doc_id long, copies int")
    rows = mixing.explode_copies(copies_df).select("doc_id", "epoch").collect()
    assert sorted(rows) == [(2, 0), (3, 0), (3, 1), (3, 2)]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["B", "a", "src10", "src2", "～", "🙂", None]
    docs = small_table(
        spark, [(source,) for source in sources[::-1] * 2], "source string"
    )
    weights = dict(mixing.cyclic_weights(docs, (1, 2, 3)).collect())
    assert [weights[source] for source in sources] == [1, 2, 3, 1, 2, 3, 1]
