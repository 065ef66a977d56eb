"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm import line_dedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    in_document_order,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], [f"new{rng.randint(0, 2)}"]]
        )
    return words


def brute_force(rows, max_edits: int, min_words: int) -> list[tuple]:
    def is_near_duplicate(a, b) -> bool:
        is_candidate = (
            min(len(a), len(b)) >= min_words
            and len(set(a[:20]) - set(b[:30])) <= max_edits
        )
        return is_candidate and edit_distance(a, b) <= max_edits

    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        retained_lines, counts = [], [0, 0, 0]
        for line in (text or "").split("\n"):
            words = tuple(split_words(line))
            is_exact_dup = bool(words) and words in seen
            is_near_dup = not is_exact_dup and any(
                is_near_duplicate(words, previous) for previous in seen
            )
            counts = [
                n + flag
                for n, flag in zip(counts, (bool(words), is_exact_dup, is_near_dup))
            ]
            retained_lines += [] if is_exact_dup or is_near_dup else [line]
            seen.add(words)
        results[doc_id] = (doc_id, text and "\n".join(retained_lines), *counts)
    return [results[doc_id] for doc_id, _ in rows]


def make_near_duplicate_corpus() -> list[str]:
    rng = random.Random(1)
    base_lines = [
        split_words(generate_text(seed, length))
        for seed, length in enumerate((3, 7, 8, 9, 16, 17, 33))
    ]
    lines = [
        " ".join(apply_random_edits(rng.choice(base_lines), rng.randint(0, 3), rng))
        for _ in range(240)
    ]
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


def collect_results(result) -> list[tuple]:
    columns = ("doc_id", "text", "n_lines", "n_exact_copies", "n_near_copies")
    return [tuple(row[name] for name in columns) for row in in_document_order(result)]


def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = with_edge_case_rows(make_near_duplicate_corpus())
    result = line_dedup.dedupe_lines(documents(spark, rows))
    expected = brute_force(rows, 1, 8)
    assert set(CONFLICTING_COLUMNS) < set(result.columns)
    assert sum(row[4] for row in expected) > 30
    assert collect_results(result) == expected


def test_matches_brute_force_with_larger_max_edits(spark):
    rows = list(enumerate(make_near_duplicate_corpus()))
    result = line_dedup.dedupe_lines(documents(spark, rows), max_edits=2, min_words=5)
    assert collect_results(result) == brute_force(rows, 2, 5)


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2), st.integers(3, 40), st.randoms(use_true_random=False))
def test_lines_share_part_and_variant_keys_iff_within_edit_distance(
    max_edits, length, rng
):
    original = [rng.choice("abc") for _ in range(length + 3)]
    edited = apply_random_edits(original, rng.randint(0, 3), rng)
    lines = pa.array([" ".join(words).encode() for words in (original, edited)])
    variants = line_dedup._variant_keys(lines, max_edits).to_pylist()
    parts = [
        signatures[0]["parts"]
        for signatures in line_dedup._compute_line_signatures(
            lines, max_edits, 3
        ).to_pylist()
    ]
    within_distance = edit_distance(original, edited) <= max_edits
    assert (
        line_dedup.is_within_edit_distance(original, edited, max_edits)
        == within_distance
    )
    assert bool(set(variants[0]) & set(variants[1])) == within_distance
    assert set(parts[0]) & set(parts[1]) or not within_distance


def test_rejects_max_edits_that_would_match_any_short_line(spark):
    with pytest.raises(ValueError, match="max_edits"):
        line_dedup.dedupe_lines(documents(spark, []), max_edits=2, min_words=2)
