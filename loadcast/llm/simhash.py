"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Fingerprints are split into blocks. Two within Hamming distance ``radius`` differ in at most that
many blocks, so they share a bucket keyed on some combination of the remaining blocks. All pairs in
a bucket are compared, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    xxhash64,
)

from loadcast.llm import arrays
from loadcast.llm.bit_planes import to_bits, find_pairs_within_radius, from_bits
from loadcast.llm.components import connected_components, union_pairs
from loadcast.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    batch_udf,
    pack_documents,
    map_groups,
    unpack_documents,
    to_utf8_bytes,
)
from loadcast.llm.words import Words
from loadcast.operators.lookup import salted_join
from loadcast.session import staged, staging

# The block count grows until the expected bucket size for random fingerprints is at most this.
MAX_EXPECTED_BUCKET_ROWS = 256
MAX_BUCKET_TABLES = 128

# Larger buckets are split into stripes of this size, which are compared pairwise.
STRIPE_ROWS = 8192
ROWS_PER_BATCH = 1 << 16
VOTES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Adds ``fingerprint`` (see :func:`fingerprint`), ``component_id`` (the minimum id in the group;
    null if all its ids are null), ``component_size`` and ``is_first``. Null texts and texts with no
    words get fingerprint 0 and are matched like any other. See :mod:`loadcast.llm` for how ties,
    duplicate rows, null ids, empty tables and extra columns are handled.
    """
    packed_docs = pack_documents(docs)
    groups = _assign_groups(packed_docs, shingle_words, radius, stripe_rows)
    output_cols = {name: col(name) for name in groups.drop(*DOCUMENT_KEY).columns}
    return unpack_documents(packed_docs.join(groups, DOCUMENT_KEY), docs, output_cols)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row, the first document, for each group from :func:`near_duplicate_groups`."""
    packed_docs = pack_documents(docs)
    first_docs = _assign_groups(packed_docs, shingle_words, radius, STRIPE_ROWS).filter(
        "is_first"
    )
    return unpack_documents(
        packed_docs.join(first_docs, DOCUMENT_KEY, "left_semi").dropDuplicates(
            DOCUMENT_KEY
        ),
        docs,
        {},
    )


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in more than half of the shingle hashes.

    A-Z are lowercased and words are joined with a single space. A text shorter than a shingle
    counts as one shingle. The hash is XXH64 with seed 42, matching Spark's ``xxhash64``.
    """
    return batch_udf(partial(_compute_fingerprints, width=shingle_words), "long")(
        to_utf8_bytes(text_col)
    )


def _assign_groups(
    packed_docs: DataFrame, shingle_words: int, radius: int, stripe_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingle_words must be positive, and radius from 0 to 63")
    with staging(packed_docs.sparkSession) as stage:
        doc_id = col("rest.doc_id").cast("long").alias("doc_id")
        node = fingerprint("text", shingle_words).alias("node")
        fingerprints = stage(packed_docs.select(*DOCUMENT_KEY, doc_id, node).distinct())
        document = struct(*DOCUMENT_KEY, "doc_id")
        nodes = stage(
            fingerprints.groupBy("node").agg(
                F.min(document).alias("first"), count("*").alias("size")
            )
        )

        labels = connected_components(_build_edges(nodes, radius, stripe_rows), stage)
        label = coalesce("label", "node")
        labelled = stage(nodes.join(labels, "node", "left").withColumn("label", label))
        group_stats = labelled.groupBy("label").agg(
            F.min("first").alias("first"), F.sum("size").alias("size")
        )
        components = salted_join(
            labelled.select("node", "label"), group_stats, ["label"], "inner"
        )
        return staged(
            salted_join(
                fingerprints, components.drop("label"), ["node"], "inner"
            ).select(
                *DOCUMENT_KEY,
                col("node").alias("fingerprint"),
                col("first.doc_id").alias("component_id"),
                col("size").alias("component_size"),
                (col("first") == document).alias("is_first"),
            )
        )


def _build_edges(nodes: DataFrame, radius: int, stripe_rows: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all fingerprint pairs in ``radius``."""
    num_nodes = nodes.count()
    masks = bucket_masks(num_nodes, radius)
    bucket_keys = [
        xxhash64(lit(mask), col("node").bitwiseAND(lit(mask))) for mask in masks
    ]
    bucketed = nodes.select("node", explode(array(*bucket_keys)).alias("bucket"))
    stripe_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / stripe_rows).alias("stripes")
    )
    with_stripes = salted_join(
        bucketed, stripe_counts.filter("stripes > 1"), ["bucket"]
    )

    num_stripes = coalesce("stripes", lit(1))
    stripe = pmod(xxhash64("node"), num_stripes)
    other_stripe = col("other")
    tiles = with_stripes.withColumn(
        "other", explode(sequence(lit(0), num_stripes - 1))
    ).select(
        xxhash64(
            "bucket", least(stripe, other_stripe), greatest(stripe, other_stripe)
        ).alias("tile"),
        signum(stripe - other_stripe).cast("int").alias("side"),
        "node",
    )
    num_batches = num_nodes * len(masks) / ROWS_PER_BATCH
    build_forest = partial(_spanning_forest, radius=radius)
    return map_groups(tiles, col("tile"), num_batches, build_forest, "a long, b long")


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within ``radius`` match under at least one."""
    num_blocks = radius + 1
    while (
        num_fingerprints
        > MAX_EXPECTED_BUCKET_ROWS << 64 * (num_blocks - radius) // num_blocks
        and math.comb(num_blocks + 1, radius) <= MAX_BUCKET_TABLES
    ):
        num_blocks += 1
    bit_to_block = np.arange(64) % num_blocks
    block_combinations = itertools.combinations(range(num_blocks), num_blocks - radius)
    bits = np.array([np.isin(bit_to_block, blocks) for blocks in block_combinations])
    return from_bits(bits).view(np.int64).tolist()


def _spanning_forest(tiles: pa.Table, radius: int) -> Columns:
    """Return a spanning forest of the matching fingerprint pairs.

    Each tile compares either one stripe (side 0) with itself, or side -1 with side 1.
    """
    tiles = tiles.sort_by([("tile", "ascending"), ("side", "ascending")])
    tile_ids, side, fingerprints = (
        tiles[name].to_numpy() for name in ("tile", "side", "node")
    )
    tile_offsets = np.append(np.flatnonzero(arrays.changes(tile_ids)), len(tile_ids))
    tile_sizes = np.diff(tile_offsets)
    stops = np.repeat(tile_offsets[1:], tile_sizes)
    right_starts = stops - np.repeat(
        arrays.segment_sums(side == 1, tile_offsets), tile_sizes
    )
    starts = np.choose(side + 1, [right_starts, np.arange(len(tile_ids)) + 1, stops])

    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), starts, stops, radius
    ):
        roots = union_pairs(roots, node_idx[left], node_idx[right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"a": nodes[roots[non_roots]], "b": nodes[non_roots]}


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    words = Words(texts, lower=True)
    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    normalised = np.where(words.in_word, words.data, ord(" "))[keep_mask].tobytes()
    word_starts = arrays.counts_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, shingle_idx = arrays.expand_indices(shingle_counts)
    first_word = words.offsets[text_idx] + shingle_idx
    starts = word_starts[first_word]
    ends = word_starts[np.minimum(first_word + width, words.offsets[text_idx + 1])] - 1

    votes = np.zeros((len(texts), 64), np.int64)
    hash_fn = xxhash.xxh64_intdigest
    for batch_start in range(0, len(text_idx), VOTES_PER_BATCH):
        batch = slice(batch_start, batch_start + VOTES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [hash_fn(normalised[start:end], 42) for start, end in spans], np.uint64
        )
        text_starts = np.flatnonzero(arrays.changes(text_idx[batch]))
        # Pack four 16-bit counters into each 64-bit word so one addition updates all four.
        bit_counts = np.add.reduceat(
            to_bits(hashes).astype(np.uint16).view(np.uint64), text_starts
        )
        votes[text_idx[batch][text_starts]] += bit_counts.view(np.uint16)
    return from_bits(2 * votes > shingle_counts[:, None]).view(np.int64)
