"""Sort-based as-of and interval joins that avoid the row explosion of a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadcast.functions.times import duration_micros, epoch_micros, shift_timestamp
from loadcast.operators.lookup import join_lookup
from loadcast.operators.running import (
    RunningFrame,
    add_known,
    running_max,
    running_sum,
    with_running_aggregates,
)
from loadcast.operators.timeline import Timeline
from loadcast.session import checkpointed

# Cell width grows by a factor of 2 ** 3 at each grid level of the interval sweep.
GRID_STEP_BITS = 3


@dataclass(frozen=True)
class AsOfSide:
    """The right side of an as-of join and the maximum age of a match (``None`` for no limit)."""

    rows: DataFrame
    timeline: Timeline
    tolerance: timedelta | None = None


def asof_join(
    left: DataFrame,
    keys: Sequence[str],
    time_col: str,
    right_sides: Mapping[str, AsOfSide],
) -> DataFrame:
    """Add a struct column per right side with its latest row at or before each left row's time.

    Timestamp ties are resolved by the side's tiebreak columns, in descending order. The struct is
    null if there is no match within the tolerance. All sides share one shuffle.
    """
    # Left rows sort after right rows with the same timestamp. The hash lets a skewed timestamp be
    # split across blocks.
    events = left.withColumns(
        {"_is_left": lit(True), "_spread": xxhash64(*left.columns)}
    )
    for name, side in right_sides.items():
        right_timeline = side.timeline
        payload_cols = [
            column
            for column in side.rows.columns
            if column not in right_timeline.columns
        ]
        right_events = side.rows.dropna(
            subset=[*right_timeline.keys, right_timeline.time]
        ).select(
            *(
                col(right_key).alias(left_key)
                for right_key, left_key in zip(right_timeline.keys, keys, strict=True)
            ),
            col(right_timeline.time).alias(time_col),
            lit(False).alias("_is_left"),
            xxhash64(*right_timeline.columns).alias("_spread"),
            struct(*right_timeline.order, *payload_cols).alias(name),
        )
        events = events.unionByName(right_events, allowMissingColumns=True)

    timeline = Timeline(tuple(keys), time_col, ("_is_left", "_spread"))
    latest_aggs = {name: running_max(col(name)) for name in right_sides}
    # Checkpoint because the events are read three times: to plan, aggregate and scan the blocks.
    forward_filled = with_running_aggregates(
        checkpointed(events), timeline, latest_aggs
    )
    joined = forward_filled.filter("_is_left").drop("_is_left", "_spread")
    for name, side in right_sides.items():
        if side.tolerance is not None:
            cutoff = shift_timestamp(
                col(time_col), -duration_micros(side.tolerance), "MICROSECOND"
            )
            match = col(name)
            joined = joined.withColumn(
                name, when(match[side.timeline.time] >= cutoff, match)
            )
    return joined


def interval_coverage(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    version_cols: Sequence[str],
) -> AsOfSide:
    """Convert overlapping intervals ``[start, end)`` into a right side for :func:`asof_join`.

    The result has one row per interval boundary. ``match_count`` is the number of intervals active
    from that boundary on, and ``best`` holds the latest of them by ``version_cols``.

    Each interval is assigned to the coarsest grid whose cells are no longer than the interval. In
    each of the few cells it overlaps, it then extends to the cell's start or end, so one forward
    and one backward scan find all intervals covering a timestamp, regardless of overlap depth.
    """
    payload_cols = [
        name
        for name in intervals.columns
        if name not in (*keys, start, end, *version_cols)
    ]
    start_micros = epoch_micros(col(start))
    end_micros = epoch_micros(col(end))
    log2_duration = length(F.bin(end_micros - start_micros)) - 1
    unique_intervals = checkpointed(
        intervals.filter(col(start) < col(end))
        .groupBy(*keys, start, end)
        .agg(
            count("*").alias("_count"),
            F.max(struct(*version_cols, *payload_cols)).alias("_best"),
        )
        .withColumn("_grid", log2_duration - log2_duration % GRID_STEP_BITS)
    )

    def to_cell(micros):
        return call_function("shiftright", micros, col("_grid"))

    reaches_cell_end = col("_cell") < to_cell(end_micros)
    segments = unique_intervals.withColumn(
        "_cell", explode(sequence(to_cell(start_micros), to_cell(end_micros - 1)))
    )
    segments = segments.select(
        *keys,
        "_grid",
        "_cell",
        when(reaches_cell_end, col(start)).otherwise(col(end)).alias("since"),
        lit(False).alias("_is_edge"),
        xxhash64(start, end).alias("_spread"),
        when(reaches_cell_end, struct("_count", "_best")).alias("_opens"),
        when(~reaches_cell_end, struct("_count", "_best")).alias("_closes"),
    )

    # A bitmask records which grid levels a key uses; every boundary is looked up in each of them.
    grid_masks = unique_intervals.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, _grid))").alias("_grids")
    )
    boundaries = unique_intervals.select(
        *keys, explode(array(start, end)).alias("since")
    ).distinct()
    boundary_events = (
        join_lookup(boundaries, grid_masks, keys)
        .withColumn("_grid", explode(lit(list(range(0, 64, GRID_STEP_BITS)))))
        .filter(bit_get("_grids", "_grid") == 1)
        .withColumns(
            {"_cell": to_cell(epoch_micros(col("since"))), "_is_edge": lit(True)}
        )
        .drop("_grids")
    )

    cell_coverage = with_running_aggregates(
        checkpointed(segments.unionByName(boundary_events, allowMissingColumns=True)),
        Timeline((*keys, "_grid", "_cell"), "since", ("_is_edge", "_spread")),
        {
            "_opened": running_sum(col("_opens._count")),
            "_best_opened": running_max(col("_opens._best")),
            "_unclosed": running_sum(col("_closes._count"), RunningFrame.AHEAD),
            "_best_unclosed": running_max(col("_closes._best"), RunningFrame.AHEAD),
        },
    )
    active_count = coalesce(F.sum(add_known(col("_opened"), col("_unclosed"))), lit(0))
    coverage = (
        cell_coverage.filter("_is_edge")
        .groupBy(*keys, "since")
        .agg(
            active_count.alias("match_count"),
            F.max(greatest("_best_opened", "_best_unclosed")).alias("best"),
        )
    )
    return AsOfSide(checkpointed(coverage), Timeline(tuple(keys), "since"))
