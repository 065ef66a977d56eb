"""Test substring deduplication against a brute-force count of all sliding byte windows."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm.substring_dedup import remove_duplicate_substrings
from loadcast.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    in_document_order,
    generate_text,
    with_edge_case_rows,
)


def brute_force(rows, width: int, keep_first: bool) -> list[tuple]:
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}

    def iter_windows(data: bytes):
        return (data[start : start + width] for start in range(len(data) - width + 1))

    counts = Counter(itertools.chain.from_iterable(map(iter_windows, texts.values())))
    seen, results = set(), {}
    for doc_id, data in texts.items():
        removal_mask = np.zeros(len(data), bool)
        for start, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                removal_mask[start : start + width] |= window in seen or not keep_first
                seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        results[doc_id] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
        )
    return [results[doc_id] for doc_id, _ in rows]


def to_result_tuples(rows, spans_col: str = "removed_spans") -> list[tuple]:
    return [
        (row["doc_id"], row["n_bytes"], row[spans_col], row["kept_bytes"])
        for row in rows
    ]


def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    passage = generate_text(1, 120)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    rows = with_edge_case_rows(
        [
            *(
                f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 30)}"
                for seed in range(10, 30)
            ),
            f"<{ascii_text[:199]}>",
            f"[{ascii_text[:199]}]",
            f"<{ascii_text[300:500]}>",
            ascii_text[300:500],
            ascii_text[600:750],
            ascii_text[750:900],
            ascii_text[600:900],
            "ab" * 101,
            "cd" * 100,
            f"{generate_text(3, 60)}|{generate_text(3, 60)}",
            f"é{generate_text(4, 60)}é",
            f"©{generate_text(4, 60)}è",
        ]
    )
    result = remove_duplicate_substrings(documents(spark, rows), keep_first=False)
    actual = in_document_order(result)
    assert set(CONFLICTING_COLUMNS) < set(result.columns)
    assert to_result_tuples(actual) == brute_force(rows, 200, keep_first=False)
    assert [row["later_spans"] for row in actual] == [
        row[2] for row in brute_force(rows, 200, True)
    ]
    for row, (_, text) in zip(actual, rows):
        assert row["text"] == (
            None if text is None else row["kept_bytes"].decode(errors="replace")
        )


@pytest.mark.parametrize(("width", "suffixes_per_sort"), [(13, 10_000), (12, 25)])
def test_keeps_first_occurrence_in_repetitive_text_even_when_anchors_are_split(
    spark, width, suffixes_per_sort
):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randint(0, 70)))) for n in range(80)]
    result = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=width, suffixes_per_sort=suffixes_per_sort
    )
    assert to_result_tuples(in_document_order(result)) == brute_force(
        rows, width, keep_first=True
    )


def test_deduplicates_repeated_phrase_in_multi_megabyte_document(spark):
    result = remove_duplicate_substrings(
        documents(spark, [(1, "again and " * 600_000)])
    )
    assert result.select("text", "n_bytes").first() == ("again and ", 6_000_000)


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    starts = np.arange(len(text))
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array, lcp = sort_suffixes(
        data, np.array([0, len(text)]), starts * 0, starts
    )
    assert suffix_array.tolist() == sorted(starts, key=lambda start: text[start:])
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(
            (len(os.path.commonprefix([text[start:], text[s:]])) for s in range(start)),
            default=0,
        )
        for start in suffix_array
    ]
