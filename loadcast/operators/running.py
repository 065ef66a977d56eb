"""Running sums, running maxima and row numbers over series of any length.

Each block of a series is a separate window partition. Contributions from other blocks come from
a table of partial aggregates with one row per block, the only data exchanged between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, coalesce, col, desc, greatest, lit

from loadcast.operators.blocks import BLOCK_COL, OVERLAP_COL, TASK_COL, BlockPartitioner
from loadcast.operators.timeline import Timeline


class RunningFrame(Enum):
    """The window frame of a running aggregate within its series."""

    SO_FAR = (Window.unboundedPreceding, Window.currentRow)
    AHEAD = (Window.unboundedPreceding, -1)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)

    def window(
        self, partition_cols: tuple[str, ...], order: tuple[str, ...]
    ) -> WindowSpec:
        """Build the window spec for this frame.

        ``AHEAD`` reverses the sort order because an unbounded-following frame takes quadratic time.
        """
        direction = desc if self is RunningFrame.AHEAD else asc
        window_spec = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order)
        )
        return window_spec.rowsBetween(*self.value)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    span: RunningFrame


def add_known(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls. The result is null if both are null."""
    return coalesce(left + right, left, right)


def running_sum(
    value: Column, frame: RunningFrame = RunningFrame.SO_FAR
) -> RunningAggregate:
    """Define the sum of ``value`` over ``frame``; null if there are no non-null values."""
    return RunningAggregate(F.sum, add_known, value, frame)


def running_max(
    value: Column, frame: RunningFrame = RunningFrame.SO_FAR
) -> RunningAggregate:
    """Define the maximum of ``value`` over ``frame``; null if there are no non-null values."""
    return RunningAggregate(F.max, greatest, value, frame)


def with_running_aggregates(
    df: DataFrame, timeline: Timeline, aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add a column for each running aggregate in ``aggs``."""
    blocks = BlockPartitioner.plan(df, timeline)
    return _merge_block_aggregates(
        _scan(blocks.spread(df), blocks, aggs), df, blocks, aggs
    )


def with_row_numbers(
    df: DataFrame, timeline: Timeline, row_number_col: str, *, total: str | None = None
) -> DataFrame:
    """Add a 1-based row number per series and, optionally, the series' row count."""
    aggs = {row_number_col: running_sum(lit(1))}
    if total:
        aggs[total] = running_sum(lit(1), RunningFrame.WHOLE)
    return with_running_aggregates(df, timeline, aggs)


def sort_with_row_numbers(
    df: DataFrame, order: tuple[str, ...], row_number_col: str
) -> DataFrame:
    """Sort a table globally and add 1-based row numbers, shuffling the rows only once.

    Partition ``i`` of the result is block ``i``, so output file names follow the sort order.
    """
    timeline = Timeline((), order[0], order[1:])
    aggs = {row_number_col: running_sum(lit(1))}
    blocks = BlockPartitioner.plan(df, timeline)
    partitioned = (
        blocks.label(df)
        .withColumn(TASK_COL, col(BLOCK_COL))
        .repartitionById(blocks.count, TASK_COL)
    )
    numbered = _merge_block_aggregates(
        _scan(partitioned, blocks, aggs), df, blocks, aggs
    )
    return numbered.sortWithinPartitions(row_number_col)


def _scan(
    partitioned: DataFrame,
    blocks: BlockPartitioner,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    def aggregate_within_block(agg: RunningAggregate) -> Column:
        window_spec = agg.span.window(blocks.partition, blocks.timeline.order)
        return agg.aggregate(agg.value).over(window_spec)

    partials = partitioned.withColumns(
        {name: aggregate_within_block(agg) for name, agg in aggs.items()}
    )
    return partials.drop(OVERLAP_COL, TASK_COL)


def _merge_block_aggregates(
    partials: DataFrame,
    df: DataFrame,
    blocks: BlockPartitioner,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    if not blocks.cut_series:
        return partials.drop(BLOCK_COL)

    keys = blocks.timeline.keys
    aliases = {name: f"_of_block_{name}" for name in (*keys, BLOCK_COL, *aggs)}
    offsets = _aggregate_blocks(df, blocks, aggs).select(
        *keys,
        BLOCK_COL,
        *(_block_offset(name, agg, keys) for name, agg in aggs.items()),
    )
    # There is one row per block, so the limit on split points bounds the broadcast size.
    join_condition = reduce(
        and_, (col(c).eqNullSafe(col(aliases[c])) for c in (*keys, BLOCK_COL))
    )
    joined = partials.join(
        broadcast(offsets.toDF(*aliases.values())), join_condition, "left"
    )
    merged_cols = {
        name: agg.combine(col(name), col(aliases[name])) for name, agg in aggs.items()
    }
    return joined.withColumns(merged_cols).drop(BLOCK_COL, *aliases.values())


def _aggregate_blocks(
    df: DataFrame, blocks: BlockPartitioner, aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Aggregate each split series to one row per block, including blocks with no values."""
    has_value = reduce(or_, (agg.value.isNotNull() for agg in aggs.values()))
    block_keys = (*blocks.timeline.keys, BLOCK_COL)
    return (
        blocks.label(df.filter(blocks.may_be_cut() & has_value))
        .select(*block_keys, *(agg.value.alias(name) for name, agg in aggs.items()))
        .unionByName(blocks.of_cut_series(df.sparkSession), allowMissingColumns=True)
        .groupBy(*block_keys)
        .agg(*(agg.aggregate(col(name)).alias(name) for name, agg in aggs.items()))
    )


def _block_offset(name: str, agg: RunningAggregate, keys: tuple[str, ...]) -> Column:
    """Return the partial aggregate that the series' other blocks contribute to a block's rows."""
    preceding, following = (
        agg.aggregate(col(name)).over(
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for order in (asc(BLOCK_COL), desc(BLOCK_COL))
    )
    offset_by_frame = {
        RunningFrame.SO_FAR: preceding,
        RunningFrame.AHEAD: following,
        RunningFrame.WHOLE: agg.combine(preceding, following),
    }
    return offset_by_frame[agg.span]
