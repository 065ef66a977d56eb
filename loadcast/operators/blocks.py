"""Split long series into blocks so that window functions never process one in a single task.

Split points are positions in the full sort order, taken from a hash sample of the rows. They follow
the data distribution, so a series is split evenly even if most of its rows share one timestamp.
Short series are not split. Sampling only affects load balancing, never the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from loadcast.functions.times import JSON_TIMESTAMP_OPTIONS
from loadcast.operators.search import SortedList
from loadcast.operators.timeline import Timeline
from loadcast.session import checkpointed
from loadcast.settings import MIN_BLOCK_ROWS, get_shuffle_partitions

BLOCK_COL = "_block"
OVERLAP_COL = "_borrowed"
TASK_COL = "_task"

# Split points are collected to the driver and embedded in the query plan, so their count is capped.
MAX_SPLIT_POINTS = 65_536
BLOCKS_PER_TASK = 2

# Overlap with the previous block is about 1 row in 4 for small blocks and 1 in 16 otherwise.
MOST_OVERLAP, USUAL_OVERLAP = 4, 16
MIN_SAMPLES_PER_BLOCK = 64

# With one block per task, sizes must be more uniform, so a denser (but capped) sample is used.
EVEN_SAMPLES_PER_BLOCK = 2_048
MAX_EVEN_SAMPLES = 1 << 20


@dataclass(frozen=True)
class BlockPartitioner:
    """Range partitioner that splits a table's series into blocks, numbered in sort order.

    ``fences`` holds two boundaries per split point: the start of the next block's overlap rows and
    the start of the block itself. ``cut_series`` holds the key hashes of the series that are split,
    and ``tasks`` is the effective parallelism for the table.
    """

    timeline: Timeline
    fences: SortedList
    cut_series: frozenset[int]
    tasks: int

    @classmethod
    def plan(
        cls, df: DataFrame, timeline: Timeline, lookback: int = 0
    ) -> BlockPartitioner:
        """Choose split points for ``df``, with at least ``lookback`` rows of overlap at each."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        min_rows = MIN_BLOCK_ROWS.of(df.sparkSession)
        rows_per_sample = max(
            min_rows / max(MOST_OVERLAP * lookback, MIN_SAMPLES_PER_BLOCK), 1
        )
        sample = checkpointed(_sample(df.select(*timeline.columns), rows_per_sample))
        lengths = sample.groupBy(*timeline.keys).agg(F.count("*").alias("_length"))
        sample_size, max_length = (
            n or 0 for n in lengths.agg(F.sum("_length"), F.max("_length")).first()
        )

        # All lengths below are measured in sampled rows.
        target_blocks = min(BLOCKS_PER_TASK * num_partitions, MAX_SPLIT_POINTS // 2)
        block_length = max(
            sample_size // target_blocks,
            round(min_rows / rows_per_sample),
            lookback + 1,
        )
        splits = []
        if max_length > block_length:
            # Downsample to target_blocks * samples_per_block rows, regardless of table size.
            samples_per_block = min(
                block_length, max(USUAL_OVERLAP * lookback, MIN_SAMPLES_PER_BLOCK)
            )
            splits = _compute_split_points(
                _sample(sample, rows_per_sample * block_length / samples_per_block),
                timeline,
                samples_per_block,
                lookback,
            )

        boundaries = [
            bound
            for split in splits
            for bound in (split.overlap_start, split.block_start)
        ]
        return cls(
            timeline,
            SortedList(boundaries, sample.schema),
            cut_series=frozenset(split.series for split in splits),
            tasks=min(sample_size // block_length + 1, num_partitions),
        )

    @classmethod
    def even(
        cls, df: DataFrame, order: tuple[str, ...], num_rows: int, num_blocks: int
    ) -> BlockPartitioner:
        """Split ``num_rows`` rows into ``num_blocks`` ranges, deterministically across sessions."""
        timeline, splits = Timeline((), order[0], order[1:]), []
        sort_keys_df = df.select(*order)
        if num_blocks > 1:
            target_samples = min(num_blocks * EVEN_SAMPLES_PER_BLOCK, MAX_EVEN_SAMPLES)
            sample = checkpointed(
                _sample(sort_keys_df, max(num_rows / target_samples, 1))
            )
            splits = _compute_split_points(
                sample, timeline, sample.count() // num_blocks + 1, 0
            )
        boundaries = [
            bound
            for split in splits
            for bound in (split.overlap_start, split.block_start)
        ]
        split_series = frozenset(split.series for split in splits)
        return cls(
            timeline,
            SortedList(boundaries, sort_keys_df.schema),
            split_series,
            len(splits) + 1,
        )

    @property
    def count(self) -> int:
        """The number of block IDs in use."""
        return len(self.fences.items) // 2 + 1

    @property
    def partition(self) -> tuple[str, ...]:
        """The window partition columns for the output of :meth:`spread`."""
        return (*self.timeline.keys, BLOCK_COL, TASK_COL)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign rows to blocks and distribute the blocks round-robin to avoid hash collisions."""
        if not self.cut_series:
            return self.label(df).withColumn(TASK_COL, lit(0))
        task_offset = pmod(expr(_series_hash(self.timeline)), lit(self.tasks)).cast(
            "int"
        )
        assigned_df = self.label(df).withColumn(
            TASK_COL, (task_offset + col(BLOCK_COL)) % self.tasks
        )
        return assigned_df.repartitionById(self.tasks, TASK_COL)

    def label(self, df: DataFrame) -> DataFrame:
        """Add block IDs and copy the rows just before each split into the next block as overlap."""
        if not self.cut_series:
            return df.withColumns({BLOCK_COL: lit(0), OVERLAP_COL: lit(False)})
        boundary_index = col("_fences_passed")
        primary_block = shiftright(boundary_index, 1)
        last_block = shiftright(boundary_index + 1, 1)
        return (
            self.fences.with_place(df, struct(*self.timeline.columns), "_fences_passed")
            .withColumn(BLOCK_COL, explode(sequence(primary_block, last_block)))
            .withColumn(OVERLAP_COL, col(BLOCK_COL) != primary_block)
            .drop("_fences_passed")
        )

    def may_be_cut(self) -> Column:
        """Return a predicate that is true for the rows of every series with multiple blocks."""
        return expr(
            f"{_series_hash(self.timeline)} IN ({', '.join(map(str, self.cut_series))})"
        )

    def of_cut_series(self, spark: SparkSession) -> DataFrame:
        """Return the series keys and IDs of the blocks on both sides of each split point."""
        boundaries_df = spark.range(1, numPartitions=1).select(
            posexplode(self.fences.literal())
        )
        keys = [col("col")[key].alias(key) for key in self.timeline.keys]
        return boundaries_df.select(
            *keys, shiftright(col("pos") + 1, 1).alias(BLOCK_COL)
        )


def _compute_split_points(
    sample: DataFrame, timeline: Timeline, samples_per_block: int, lookback: int
) -> list[Row]:
    """Return sorted split points, one at every ``samples_per_block``-th sampled row of a series."""
    window = Window.partitionBy(*timeline.keys).orderBy(*timeline.order)
    sort_key = struct(*timeline.columns)
    ranked_df = sample.select(
        expr(_series_hash(timeline)).alias("series"),
        row_number().over(window).alias("rank"),
        # The sample is a subset of the input, so these bounds are at least ``lookback`` rows apart.
        lag(sort_key, lookback).over(window).alias("overlap_start"),
        sort_key.alias("block_start"),
    )
    splits_df = (
        ranked_df.filter(col("rank") % samples_per_block == 0)
        .orderBy("block_start")
        .limit(MAX_SPLIT_POINTS)
    )
    json_cols = (
        to_json(c, JSON_TIMESTAMP_OPTIONS).alias(c)
        for c in ("overlap_start", "block_start")
    )
    return splits_df.select("series", *json_cols).collect()


def _sample(df: DataFrame, rows_per_sample: float) -> DataFrame:
    """Take a deterministic hash sample that is a superset of any sample at a lower rate.

    Sampling is implemented as a filter, so it runs at the scan.
    """
    num_buckets = 1 << 48
    return df.filter(
        pmod(xxhash64(*df.columns), lit(num_buckets)) < num_buckets / rows_per_sample
    )


def _series_hash(timeline: Timeline) -> str:
    return f"xxhash64(0, {', '.join(timeline.keys)})" if timeline.keys else "0L"
