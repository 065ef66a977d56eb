"""Exact and near-duplicate line removal across a corpus.

Near duplicates are found with a deletion-neighbourhood join. A line's variants are generated by
placing ``max_edits`` gaps in it, each deleting zero or one word. Two lines are within that edit
distance if and only if they share a variant with the same gap positions. Each line is therefore
compared only with the earliest line for each of its variants, avoiding all-pairs comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from loadcast.llm import arrays
from loadcast.llm.frames import (
    DOCUMENT_KEY,
    batch_udf,
    pack_documents,
    unpack_documents,
    to_utf8_bytes,
)
from loadcast.llm.words import Words
from loadcast.operators.lookup import salted_join
from loadcast.session import Stage, staged, staging

LINE_KEY = [*DOCUMENT_KEY, "line"]


def dedupe_lines(
    docs: DataFrame, *, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove duplicate lines from ``text``, both within and across documents.

    Lines are split on line feeds and compared as word sequences. A line is removed if any earlier
    line, retained or not, has the same words. It is also removed if both have at least
    ``min_words`` words and differ by at most ``max_edits`` word insertions, deletions or
    substitutions. A line of n words has about ``(2n) ** max_edits`` variants, so values above 1
    are only practical for short lines.

    Blank lines and null texts are preserved. See :mod:`loadcast.llm` for the handling of ties,
    duplicate rows, null ids, empty tables and other columns. Adds ``n_lines`` (non-blank lines
    before removal), ``n_exact_copies`` and ``n_near_copies``.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    packed_docs = pack_documents(docs)
    with staging(docs.sparkSession) as stage:
        first_occurrences = stage(
            _find_first_occurrences(packed_docs, max_edits, min_words)
        )
        near_duplicates = _find_near_duplicates(
            stage(_find_candidate_lines(packed_docs, first_occurrences)),
            max_edits,
            stage,
        )
        flagged_lines = first_occurrences.select(
            *LINE_KEY, lit(False).alias("is_near")
        ).unionByName(near_duplicates.select(*LINE_KEY, lit(True).alias("is_near")))
        lines_by_doc = staged(
            flagged_lines.groupBy(*DOCUMENT_KEY).agg(
                collect_list(when(~col("is_near"), col("line"))).alias("first_lines"),
                collect_list(when(col("is_near"), col("line"))).alias("near_lines"),
            )
        )

    count_columns = ("n_lines", "n_exact_copies", "n_near_copies")
    dedupe_udf = batch_udf(
        _remove_duplicate_lines,
        f"kept binary, {', '.join(f'{name} long' for name in count_columns)}",
    )
    result = packed_docs.join(lines_by_doc, DOCUMENT_KEY, "left").withColumn(
        "cut", dedupe_udf(to_utf8_bytes(), "first_lines", "near_lines")
    )
    text = when(col("text").isNotNull(), col("cut.kept").cast("string"))
    return unpack_documents(
        result,
        docs,
        {"text": text, **{name: col("cut")[name] for name in count_columns}},
    )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[mismatch + skip_left :], right[mismatch + skip_right :], max_edits - 1
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _find_first_occurrences(
    packed_docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the first position and blocking keys (``parts``) of each distinct line.

    Partial aggregation collapses duplicates before the shuffle.
    """
    signature_udf = batch_udf(
        partial(_compute_line_signatures, max_edits=max_edits, min_words=min_words),
        "array<struct<line: int, content: long, parts: array<long>>>",
    )
    lines = packed_docs.select(*DOCUMENT_KEY, inline(signature_udf(to_utf8_bytes())))
    first_occurrences = lines.groupBy("content", "parts").agg(
        F.min(struct(*LINE_KEY)).alias("place")
    )
    return first_occurrences.select("place.*", "parts")


def _find_candidate_lines(
    packed_docs: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the ``words`` of distinct lines that share a blocking key. No others can match."""
    blocking_keys = first_occurrences.select(
        *LINE_KEY, explode(array_distinct("parts")).alias("part")
    )
    shared_keys = (
        blocking_keys.groupBy("part").count().filter("count > 1").select("part")
    )
    positions = salted_join(blocking_keys, shared_keys, ["part"], "left_semi").select(
        *LINE_KEY
    )
    lines = packed_docs.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "words")
    )
    candidates = lines.join(positions, LINE_KEY, "left_semi").dropDuplicates(LINE_KEY)
    return candidates.select(*LINE_KEY, to_utf8_bytes("words").alias("words"))


def _find_near_duplicates(lines: DataFrame, max_edits: int, stage: Stage) -> DataFrame:
    """Return the positions of lines that are within ``max_edits`` of an earlier line."""
    variant_keys_udf = batch_udf(partial(_variant_keys, gaps=max_edits), "array<long>")
    with_variants = stage(
        lines.select(*LINE_KEY, variant_keys_udf("words").alias("variants"))
    )
    variants = with_variants.select(*LINE_KEY, explode("variants").alias("variant"))
    position = struct(*LINE_KEY)
    variant_stats = variants.groupBy("variant").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    matches = salted_join(
        variants, variant_stats.filter("n > 1").drop("n"), ["variant"], "inner"
    )
    later_matches = (
        matches.filter(col("first") < position).select(*LINE_KEY, "first").distinct()
    )

    # The join key can be skewed: one line may be the earliest match for many others.
    pairs = stage(
        later_matches.join(lines, LINE_KEY).select(
            "first.*", position.alias("copy"), col("words").alias("copy_words")
        )
    )
    verify_udf = batch_udf(
        partial(_verify_candidate_pairs, max_edits=max_edits), "boolean"
    )
    pairs_with_words = salted_join(pairs, lines, LINE_KEY, "inner")
    return pairs_with_words.filter(verify_udf("words", "copy_words")).select("copy.*")


def _compute_line_signatures(
    texts: pa.Array, max_edits: int, min_words: int
) -> pa.Array:
    """Return the index, content hash and distinct blocking keys of each text's non-blank lines."""
    words = Words(texts)
    hashes = words.hashes()
    word_offsets, line_offsets = words.lines()
    lengths = np.diff(word_offsets)
    non_blank = np.flatnonzero(lengths)
    has_min_words = lengths >= min_words
    parts = _part_keys(
        hashes, word_offsets[:-1][has_min_words], lengths[has_min_words], max_edits
    )
    is_distinct = arrays.changes(parts.ravel()).reshape(parts.shape)
    is_distinct[:, 0] = True
    part_counts = np.zeros(len(lengths), np.int64)
    part_counts[has_min_words] = is_distinct.sum(axis=1)
    lines = arrays.struct_column(
        line=arrays.expand_indices(np.diff(line_offsets))[1][non_blank],
        content=arrays.sequence_hashes(hashes, word_offsets)[non_blank].view(np.int64),
        parts=arrays.list_column(
            parts[is_distinct], arrays.counts_to_offsets(part_counts[non_blank])
        ),
    )
    return arrays.list_column(lines, np.searchsorted(non_blank, line_offsets))


def _part_keys(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return sorted blocking keys per line. Lines within ``max_edits`` share at least one key.

    Among ``max_edits + 1`` disjoint parts of the shorter line, some part i is unchanged and has
    exactly i edits before it. It therefore shifts by at most i words, and the last part, aligned
    to the end, does not shift. Widths are truncated to three significant bits so that lines of
    similar length usually get the same width.
    """
    rolling_hash = arrays.RollingHash(hashes)
    ends = starts + lengths
    keys = []
    for length_diff in range(max_edits + 1):
        width = np.maximum((lengths - length_diff) // (max_edits + 1), 1)
        dropped_bits = np.maximum(np.frexp(width)[1] - 3, 0)
        width = width >> dropped_bits << dropped_bits
        keys.append(
            arrays.combine_hashes(
                rolling_hash.of(ends - width, ends), np.uint64(max_edits)
            )
        )
        for part in range(max_edits):
            for shift in range(-part, part + 1):
                part_start = np.clip(
                    starts + part * width + shift, starts, ends - width
                )
                keys.append(
                    arrays.combine_hashes(
                        rolling_hash.of(part_start, part_start + width), np.uint64(part)
                    )
                )
    return np.sort(np.column_stack(keys).view(np.int64), axis=1)


def _variant_keys(lines: pa.Array, gaps: int) -> pa.Array:
    """Hash each line's deletion variants by combining the hashes of the segments between gaps."""
    words = Words(lines)
    rolling_hash = arrays.RollingHash(words.hashes())
    line_idx = np.arange(len(lines))
    start = words.offsets[:-1]
    end = words.offsets[1:]
    keys = np.ones(len(lines), np.uint64)
    for _ in range(gaps):
        parent, choice = arrays.expand_indices(2 * (end - start) + 1)
        gap = start[parent] + (choice >> 1)
        deleted = choice & 1
        keys = arrays.combine_hashes(keys[parent], rolling_hash.of(start[parent], gap))
        line_idx = line_idx[parent]
        start = gap + deleted
        end = end[parent]
    keys = arrays.combine_hashes(keys, rolling_hash.of(start, end))
    return arrays.list_column(
        keys.view(np.int64), np.searchsorted(line_idx, np.arange(len(lines) + 1))
    )


def _verify_candidate_pairs(
    lefts: pa.Array, rights: pa.Array, max_edits: int
) -> list[bool]:
    pairs = zip(lefts.to_pylist(), rights.to_pylist())
    return [
        is_within_edit_distance(left.split(), right.split(), max_edits)
        for left, right in pairs
    ]


def _remove_duplicate_lines(
    texts: pa.Array, first_lines: pa.Array, near_lines: pa.Array
) -> list[tuple]:
    results = []
    for text, first_seen, near_duplicates in zip(
        *(c.to_pylist() for c in (texts, first_lines, near_lines))
    ):
        first_seen, near_duplicates, lines = (
            set(first_seen or ()),
            set(near_duplicates or ()),
            text.split(b"\n"),
        )
        non_blank = {i for i, line in enumerate(lines) if line and not line.isspace()}
        duplicates = (non_blank - first_seen) | near_duplicates
        deduped_text = b"\n".join(
            line for i, line in enumerate(lines) if i not in duplicates
        )
        results.append(
            (
                deduped_text,
                len(non_blank),
                len(non_blank - first_seen),
                len(near_duplicates),
            )
        )
    return results
