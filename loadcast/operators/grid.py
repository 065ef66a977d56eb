"""Regular time grids: half-hourly resampling and detection of missing settlement periods.

Both operators aggregate first, so their window partitions hold one row per slot or day. Partition
size is therefore bounded by the series' time span, regardless of reading frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    isnotnull,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from loadcast.functions import times
from loadcast.operators.timeline import Timeline
from loadcast.settings import get_shuffle_partitions

GAP_CHUNK_SIZE = 4_096


def resample_half_hourly(df: DataFrame, timeline: Timeline, column: str) -> DataFrame:
    """Resample each series to one row per half hour, from its first slot to its last.

    ``column`` becomes the mean of the slot's ``value_count`` values. Slots without values are
    forward-filled and flagged with ``is_filled``.
    """
    keys, slot = timeline.keys, col("slot_start")
    slots_df = df.groupBy(
        *keys, times.floor_minutes(col(timeline.time)).alias("slot_start")
    ).agg(F.count(column).alias("value_count"), avg(column).alias(column))
    series_window = Window.partitionBy(*keys).orderBy(slot)
    fill_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = slots_df.withColumn(
        column, last(column, ignorenulls=True).over(fill_window)
    )
    grid_df = _repeat_rows(
        filled_df, times.periods_between(slot, lead(slot).over(series_window))
    )

    value_count = when(col("_step") == 0, col("value_count")).otherwise(0)
    return grid_df.select(
        *keys,
        times.shift_timestamp(
            slot, col("_step") * times.PERIOD_MINUTES, "MINUTE"
        ).alias("slot_start"),
        value_count.alias("value_count"),
        column,
        ((value_count == 0) & isnotnull(column)).alias("is_filled"),
    )


def day_completeness(
    readings: DataFrame,
    keys: Sequence[str],
    column: str,
    zone: str = times.SETTLEMENT_ZONE,
) -> DataFrame:
    """Report the periods with no value in ``column`` for each series and settlement day."""
    day = col("settlement_date")
    period = col("settlement_period")

    # Every day has at least this many periods, so only higher ones need a day-length check.
    min_periods = 46
    in_range = coalesce(
        (period >= 1)
        & ((period <= min_periods) | (period <= times.periods_in_day(day, zone))),
        lit(False),
    )
    period_bit = when(
        in_range & isnotnull(column), expr("shiftleft(1L, settlement_period)")
    )
    agg_exprs = {
        "_present": bit_or(period_bit),
        "reading_count": F.count("*"),
        "bad_period_count": count_if(~in_range),
    }
    daily_df = readings.groupBy(*keys, day).agg(
        *(v.alias(name) for name, v in agg_exprs.items())
    )

    next_day = lead(day).over(Window.partitionBy(*keys).orderBy(day))
    step = col("_step")
    grid_df = _repeat_rows(daily_df, date_diff(next_day, day)).withColumns(
        {
            "settlement_date": date_add(day, step.cast("int")),
            **{
                name: coalesce(when(step == 0, col(name)), lit(0)) for name in agg_exprs
            },
        }
    )
    all_periods = sequence(lit(1), "expected_periods")
    return grid_df.withColumn(
        "expected_periods", times.periods_in_day(day, zone)
    ).select(
        *keys,
        day,
        "expected_periods",
        bit_count("_present").alias("present_periods"),
        F.filter(all_periods, lambda p: bit_get("_present", p) == 0).alias(
            "missing_periods"
        ),
        "reading_count",
        "bad_period_count",
    )


def _repeat_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times (once if null), with a zero-based ``_step`` index.

    Steps are generated in chunks that are repartitioned across tasks, so even a very long gap
    produces neither an oversized array nor a straggler task.
    """
    last_step = col("_last_step")
    chunk_start = col("_chunk")
    return (
        df.withColumn("_last_step", coalesce(count, lit(1)).cast("long") - 1)
        .withColumn("_chunk", explode(sequence(lit(0), last_step, lit(GAP_CHUNK_SIZE))))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_chunk")
        .withColumn(
            "_step",
            explode(
                sequence(
                    chunk_start, least(chunk_start + (GAP_CHUNK_SIZE - 1), last_step)
                )
            ),
        )
        .drop("_last_step", "_chunk")
    )
