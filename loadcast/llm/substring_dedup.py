"""Exact substring deduplication across a corpus, using longest previous factors (LPF).

A *window* is a byte string of the minimum duplicate length. Its *anchor* (minimizer) is the
half-length substring with the smallest hash, so equal windows have equal anchors. Consecutive
windows with the same anchor form a *segment*. The corpus suffix array can therefore be split by
anchor into independent partitions, and segments with a unique anchor need no sorting.

Within a partition, the LPF of a suffix indicates whether its window occurred earlier. Hashes are
used only for partitioning; matches are determined by comparing bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from loadcast.llm import arrays
from loadcast.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    batch_udf,
    pack_documents,
    map_groups,
    unpack_documents,
    to_utf8_bytes,
)
from loadcast.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from loadcast.operators.lookup import salted_join
from loadcast.session import Stage, staged, staging

POSITION_KEY = [*DOCUMENT_KEY, "start"]
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Suffixes per sort batch. An anchor that exceeds this is repartitioned by window hash.
SUFFIXES_PER_SORT = 1 << 16
WINDOWS_PER_HASH_BATCH = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    keep_first: bool = True,
    suffixes_per_sort: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    If ``keep_first`` is false, the first occurrence is removed too. Texts are compared as UTF-8
    bytes. Matches are found in the original input; they may be in the same document and overlap,
    but never cross document boundaries.

    Adds ``n_bytes``, ``removed_spans`` and ``later_spans`` (maximal byte ranges, the latter always
    covering occurrences after the first) and ``kept_bytes``. ``text`` is replaced with the kept
    bytes, using U+FFFD for partially removed characters; null text stays null. See
    :mod:`loadcast.llm` for how ties, duplicate rows, null ids, empty tables and extra columns are
    handled.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    packed_docs = pack_documents(docs)
    with staging(docs.sparkSession) as stage:
        candidates = stage(_find_candidate_segments(packed_docs, min_bytes, stage))
        distinct = _distinct_segments(
            packed_docs, candidates, min_bytes, suffixes_per_sort, stage
        )
        first_occurrences = _find_first_occurrence_windows(
            distinct, min_bytes, suffixes_per_sort
        )
        runs_by_doc = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct("start", "windows", "recurs")).alias("firsts")
        )
        spans_udf = batch_udf(partial(_covered_spans, min_bytes=min_bytes), SPANS_TYPE)
        unique_runs = F.filter("firsts", lambda run: ~run["recurs"])
        spans = staged(
            candidates.join(runs_by_doc, DOCUMENT_KEY, "left").select(
                *DOCUMENT_KEY,
                spans_udf("segments", "firsts").alias("later"),
                spans_udf("segments", unique_runs).alias("every"),
            )
        )

    later_spans, all_spans = (
        coalesce(name, array().cast(SPANS_TYPE)) for name in ("later", "every")
    )
    removed_spans = later_spans if keep_first else all_spans
    remove_udf = batch_udf(_remove_spans, "binary")
    result = packed_docs.join(spans, DOCUMENT_KEY, "left").withColumn(
        "kept", remove_udf(to_utf8_bytes(), removed_spans)
    )
    return unpack_documents(
        result,
        docs,
        {
            "text": when(
                col("text").isNotNull(), make_valid_utf8(col("kept").cast("string"))
            ),
            "n_bytes": octet_length(to_utf8_bytes()).cast("long"),
            "removed_spans": removed_spans,
            "later_spans": later_spans,
            "kept_bytes": col("kept"),
        },
    )


def span_bytes(spans: str) -> Column:
    """Return the total byte length of an array of spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def _find_candidate_segments(
    packed_docs: DataFrame, min_bytes: int, stage: Stage
) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once in the corpus."""
    segment_udf = batch_udf(
        partial(_split_into_segments, min_bytes=min_bytes),
        "array<struct<anchor: long, start: int, windows: int, occurrences: int>>",
    )
    segmented = stage(
        packed_docs.select(
            *DOCUMENT_KEY, segment_udf(to_utf8_bytes()).alias("segments")
        )
    )
    segments = segmented.select(*DOCUMENT_KEY, inline("segments"))
    anchor_counts = segments.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
    repeated_anchors = anchor_counts.filter("total > 1").select("anchor")
    candidates = salted_join(
        segments.drop("occurrences"), repeated_anchors, ["anchor"], "left_semi"
    )
    return candidates.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("anchor", "start", "windows")).alias("segments")
    )


def _distinct_segments(
    packed_docs: DataFrame,
    candidates: DataFrame,
    min_bytes: int,
    max_windows: int,
    stage: Stage,
) -> DataFrame:
    """Return the deduplicated candidate segments with their bytes.

    Anchors with more than ``max_windows`` windows are split into single windows, rekeyed by hash.
    """

    def extract_segments(data: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            length = segment["windows"] + min_bytes - 1
            return segment.withField(
                "bytes", substring(data, segment["start"] + 1, length)
            )

        return transform("segments", with_bytes)

    texts = packed_docs.select(*DOCUMENT_KEY, to_utf8_bytes().alias("data")).join(
        candidates, DOCUMENT_KEY
    )
    # Pass the text as a lambda argument to read it once; a column reference copies it per segment.
    extracted = transform(array("data"), extract_segments)[0]
    segments = texts.dropDuplicates(DOCUMENT_KEY).select(
        *DOCUMENT_KEY, inline(extracted)
    )
    distinct = stage(_deduplicate_segments(segments.withColumn("recurs", lit(False))))

    skew_flags = distinct.groupBy("anchor").agg(
        (F.sum("windows") > max_windows).alias("crowded")
    )
    positions = distinct.select("anchor", *POSITION_KEY)
    flagged = stage(
        salted_join(
            distinct, skew_flags.filter("crowded"), ["anchor"], skewed_like=positions
        )
    )
    window_offsets = explode(sequence(lit(0), col("windows") - 1))
    window = substring("bytes", col("shift") + 1, min_bytes)
    single_windows = (
        flagged.filter("crowded")
        .withColumn("shift", window_offsets)
        .withColumns(
            {
                "anchor": xxhash64(window),
                "bytes": window,
                "start": col("start") + col("shift"),
                "windows": lit(1),
            }
        )
    )
    return (
        flagged.filter("crowded IS NULL")
        .drop("crowded")
        .unionByName(stage(_deduplicate_segments(single_windows)))
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment, using partial aggregation before the shuffle."""
    deduplicated = segments.groupBy("anchor", "windows", "bytes").agg(
        F.min(struct(*POSITION_KEY)).alias("place"),
        (bool_or("recurs") | (count("*") > 1)).alias("recurs"),
    )
    return deduplicated.select("anchor", "windows", "bytes", "recurs", "place.*")


def _find_first_occurrence_windows(
    segments: DataFrame, min_bytes: int, suffixes_per_sort: int
) -> DataFrame:
    """Return runs of windows with no earlier occurrence; ``recurs`` flags those repeated later."""
    num_suffixes = segments.agg(F.sum("windows")).first()[0] or 0
    return map_groups(
        segments,
        xxhash64("anchor"),
        num_suffixes / suffixes_per_sort,
        partial(_factorise, min_bytes=min_bytes),
        "ordinal long, digest long, start int, windows int, recurs boolean",
    )


def _factorise(segments: pa.Table, min_bytes: int) -> Columns:
    segments = segments.sort_by([(name, "ascending") for name in POSITION_KEY])
    segment_idx, window_offsets = arrays.expand_indices(segments["windows"].to_numpy())
    order, lcp = sort_suffixes(
        *arrays.flatten_binary_column(segments["bytes"]), segment_idx, window_offsets
    )

    # Suffixes are indexed in corpus order, so negating their positions finds later occurrences.
    seen, recurs = np.empty((2, len(order)), bool)
    seen[order] = longest_previous_factors(order, lcp, min_bytes) >= min_bytes
    recurs[order] = longest_previous_factors(-order, lcp, min_bytes) >= min_bytes
    recurs |= segments["recurs"].to_numpy()[segment_idx]

    runs = np.flatnonzero(
        (window_offsets == 0) | arrays.changes(seen) | arrays.changes(recurs)
    )
    lengths, runs = np.diff(runs, append=len(order))[~seen[runs]], runs[~seen[runs]]
    positions = {
        name: segments[name].to_numpy()[segment_idx[runs]] for name in POSITION_KEY
    }
    start = positions["start"] + window_offsets[runs]
    return {**positions, "start": start, "windows": lengths, "recurs": recurs[runs]}


def _split_into_segments(texts: pa.Array, min_bytes: int) -> pa.Array:
    """Group each text's windows into segments and count the anchor occurrences for each."""
    data, offsets = arrays.flatten_binary_column(texts)
    anchor_bytes = (min_bytes + 1) // 2
    max_windows = min_bytes - anchor_bytes + 1
    run_starts, run_anchors = _anchor_runs(data, min_bytes, anchor_bytes)

    # Trim runs to exclude windows that cross a text boundary.
    limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    splits = np.sort(np.concatenate([run_starts, offsets, limits]))
    splits = splits[arrays.changes(splits)]
    text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_text = splits[:-1] < limits[text_idx]
    text_idx = text_idx[in_text]
    starts = splits[:-1][in_text]
    window_counts = np.diff(splits)[in_text]
    anchors = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]

    # Periodic text yields consecutive runs with the same anchor. Merge them, then split the result
    # into chunks of at most max_windows.
    merged_idx = np.flatnonzero(arrays.changes(text_idx) | arrays.changes(anchors))
    bounds = np.append(merged_idx, len(starts))
    run_lengths = arrays.segment_sums(window_counts, bounds)
    run_idx, chunk_idx = arrays.expand_indices(-(-run_lengths // max_windows))
    segment_text_idx = text_idx[merged_idx][run_idx]
    segments = arrays.struct_column(
        anchor=anchors[merged_idx][run_idx].view(np.int64),
        start=starts[merged_idx][run_idx]
        - offsets[segment_text_idx]
        + chunk_idx * max_windows,
        windows=np.minimum(run_lengths[run_idx] - chunk_idx * max_windows, max_windows),
        occurrences=np.diff(bounds)[run_idx],
    )
    return arrays.list_column(
        segments, np.searchsorted(segment_text_idx, np.arange(len(texts) + 1))
    )


def _anchor_runs(
    data: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash."""
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_position = -1
    for batch_start in range(0, len(data) - width + 1, WINDOWS_PER_HASH_BATCH):
        batch = data[batch_start : batch_start + WINDOWS_PER_HASH_BATCH + width - 1]
        hashes = arrays.RollingHash(batch).of_windows(anchor_bytes)
        # Pack the position into the low 32 bits so the sliding minimum also gives the argmin.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        num_candidates = width - anchor_bytes + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        positions = minima.astype(np.uint32)
        changed = arrays.changes(positions)
        changed[0], prev_position = batch_start + int(
            positions[0]
        ) != prev_position, batch_start + int(positions[-1])
        change_idx = np.flatnonzero(changed)
        starts.append(batch_start + change_idx)
        anchors.append(hashes[positions[change_idx]])
    return np.concatenate(starts), np.concatenate(anchors)


def _covered_spans(runs: pa.Array, spared: pa.Array, min_bytes: int) -> pa.Array:
    """Return each document's merged byte ranges for windows in ``runs`` but not in ``spared``."""

    def get_endpoints(run_lists: pa.Array) -> list[np.ndarray]:
        flat = run_lists.flatten()
        counts = run_lists.value_lengths().fill_null(0).to_numpy()
        starts = (arrays.expand_indices(counts)[0] << 32) + flat.field(
            "start"
        ).to_numpy()
        return [starts, starts + flat.field("windows").to_numpy()]

    # Excluded runs are nested in the others, so each endpoint toggles between removing and keeping.
    starts, stops = (
        np.sort(np.concatenate([*get_endpoints(runs), *get_endpoints(spared)]))
        .reshape(-1, 2)
        .T
    )
    starts, ends = starts[starts < stops], stops[starts < stops] + min_bytes - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    spans = arrays.struct_column(
        start=starts.astype(np.int32), end=ends.astype(np.int32)
    )
    return arrays.list_column(
        spans, np.searchsorted(starts >> 32, np.arange(len(runs) + 1))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[bytes]:
    cleaned_texts = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            None,
        ]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(starts, ends))
        )
    return cleaned_texts
