"""Source mixing by target weight, with Efraimidis-Spirakis sampling within each source.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each
document gets an exponential sampling key divided by its quality weight. Selecting documents in key
order gives weighted sampling without replacement, and a prefix sum enforces the budget.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loadcast.llm.frames import ROW_ID_BITS, ordinal, unpack_documents
from loadcast.operators.lookup import join_lookup
from loadcast.session import Stage, staged, staging
from loadcast.settings import get_shuffle_partitions

# Rows that match on these columns are sampled as a single unit.
SAMPLING_COLUMNS = ["source_key", "key", "ordinal", "size"]

# Exceeds the log sampling key of any positive weight, so unweighted documents sort last.
UNWEIGHTED_OFFSET = 1000.0


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: str = "size",
    quality: str = "quality",
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``docs`` requires ``doc_id``, ``source`` and the columns named by ``size`` and ``quality``.
    ``weights`` has a ``weight`` per ``source``; null is a valid source. The budget, ``total_share``
    times the total size, is allocated to sources by weight. Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed to the other sources. Each source ends up
    within half a document of its target. The result is deterministic for given rows and ``seed``.

    Sources without a positive weight get no budget, and multiple weights for a source are summed.
    A null or negative ``size`` is treated as 0. Documents with null, NaN or non-positive
    ``quality`` are sampled last. Duplicate rows each count towards the sizes and are sampled
    together. See :mod:`loadcast.llm` for the handling of null ids, empty tables and other columns.
    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies).
    """
    if total_share < 0 or max_epochs < 1:
        raise ValueError(
            "total_share must not be negative, and max_epochs must be positive"
        )
    packed_docs = docs.select(
        ordinal(),
        _source_key(),
        greatest(col(size).cast("long"), lit(0)).alias("size"),
        _log_sampling_key(col(quality).cast("double"), seed).alias("key"),
        struct("*").alias("rest"),
    )

    with staging(docs.sparkSession) as stage:
        sampling_units = stage(
            packed_docs.groupBy(*SAMPLING_COLUMNS).agg(F.sum("size").alias("amount"))
        )
        targets = _compute_source_targets(
            sampling_units, weights, total_share, max_epochs, stage
        )
        with_totals = _with_preceding_total(sampling_units, targets)
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = col("target") - full_epochs * col("source_size")
        is_sampled = col("before") + col("amount") / 2 < remainder
        copies = (full_epochs + is_sampled.cast("int")).cast("int").alias("copies")
        copy_counts = staged(
            with_totals.select(*SAMPLING_COLUMNS, "source_size", "target", copies)
        )

    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    sampled_size = col("size") * col("copies")
    return unpack_documents(
        packed_docs.join(copy_counts, SAMPLING_COLUMNS),
        docs,
        {**output_columns, "taken": sampled_size},
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    sampled_docs = mixed_docs.filter("copies > 0")
    return sampled_docs.withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last.

    Sources are numbered within range partitions, so only partition counts need a global window.
    """
    sources = docs.select(col("source").cast("string")).distinct()
    sorted_sources = sources.sort(asc_nulls_last("source"))
    with_ids = staged(sorted_sources.withColumn("id", monotonically_increasing_id()))
    with_partition = with_ids.withColumn("task", shiftright("id", ROW_ID_BITS))

    offset = (F.sum("count").over(Window.orderBy("task")) - col("count")).alias(
        "before"
    )
    partition_offsets = broadcast(
        with_partition.groupBy("task").count().select("task", offset)
    )
    source_idx = col("before") + col("id") % (1 << ROW_ID_BITS)
    weight = array(*(lit(float(value)) for value in cycle))[
        (source_idx % len(cycle)).cast("int")
    ]
    return with_partition.join(partition_offsets, "task").select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    prefixed_source = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed_source, lit("")).alias("source_key")


def _compute_source_targets(
    sampling_units: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    stage: Stage,
) -> DataFrame:
    """Return one row per source with its ``source_size`` and ``target``."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = sampling_units.groupBy("source_key").agg(
        F.sum("amount").alias("source_size")
    )
    sources = stage(
        sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    cap = max_epochs * col("source_size")
    target = least(
        cap.cast("double"),
        col("weight") * _solve_budget_per_weight(sources, cap, total_share),
    )
    return sources.select("source_key", "source_size", target.alias("target"))


def _solve_budget_per_weight(
    sources: DataFrame, cap: Column, total_share: float
) -> float:
    """Compute the budget per unit of weight by water-filling.

    The remaining budget is redistributed among uncapped sources until no more reach their cap.
    Each iteration runs one aggregation and caps all sources that exceed their limit at once.
    """
    budget_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * budget_per_weight
        total_size, num_capped, capped_budget, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return budget_per_weight
        budget_per_weight = max(
            budget_per_weight,
            (total_share * total_size - capped_budget) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return log(exponential variate / quality), using a hash to stay stable across retries."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), ordinal()), 12) + 0.5) / (1 << 52)
    quality = least(nanvl(coalesce(quality, lit(0.0)), lit(0.0)), lit(1e300))
    return log(-log(uniform)) - coalesce(log(quality), lit(-UNWEIGHTED_OFFSET))


def _with_preceding_total(sampling_units: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the source's target and ``before``, its exclusive prefix sum of ``amount`` in key order.

    Keys are bucketed into narrow bands, each holding only a fraction of one task's share of the
    source. Only the band totals need a window over the whole source.
    """
    banded = sampling_units.withColumn(
        "band", floor(col("key") * get_shuffle_partitions(sampling_units.sparkSession))
    )
    band_totals = banded.groupBy("source_key", "band").agg(
        F.sum("amount").alias("total")
    )
    source_window = Window.partitionBy("source_key").orderBy("band")
    band_offset = (F.sum("total").over(source_window) - col("total")).alias(
        "earlier_bands"
    )
    bands = band_totals.select("source_key", "band", band_offset).join(
        targets, "source_key"
    )

    band_window = Window.partitionBy("source_key", "band").orderBy(*SAMPLING_COLUMNS)
    preceding_total = (
        col("earlier_bands") + F.sum("amount").over(band_window) - col("amount")
    )
    return join_lookup(banded, bands, ["source_key", "band"], "inner").withColumn(
        "before", preceding_total
    )
