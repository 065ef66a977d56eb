"""Time-based lags and rolling means for series with at most one row per timestamp."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    try_divide,
    unix_date,
    when,
)

from loadcast.functions.times import DAY_MICROS, HOUR_MICROS, epoch_micros
from loadcast.operators.running import (
    RunningFrame,
    add_known,
    running_sum,
    with_running_aggregates,
)
from loadcast.operators.timeline import Timeline


def with_elapsed_lags(
    df: DataFrame, timeline: Timeline, column: str, hours: Sequence[int]
) -> DataFrame:
    """Add ``lag_<h>h``: the value exactly ``h`` hours earlier, to the microsecond.

    A row and its lags share the same timestamp modulo the GCD of ``hours``. Partitioning by that
    offset bounds each window partition by the series' time span, regardless of reading frequency.
    """
    micros = epoch_micros(col(timeline.time))
    offset = pmod("_micros", lit(math.gcd(*hours) * HOUR_MICROS))
    window = Window.partitionBy(*timeline.keys, "_phase").orderBy("_micros")
    lags = {
        f"lag_{h}h": F.max(column).over(
            window.rangeBetween(-h * HOUR_MICROS, -h * HOUR_MICROS)
        )
        for h in hours
    }
    offset_df = df.withColumn("_micros", micros).withColumn("_phase", offset)
    return offset_df.withColumns(lags).drop("_micros", "_phase")


def with_elapsed_means(
    df: DataFrame, timeline: Timeline, column: str, days: Sequence[int]
) -> DataFrame:
    """Add ``mean_<h>h`` and ``count_<h>h`` over a trailing window of ``h = 24 * days`` hours.

    A range frame would recompute the whole window for every row, which is slow for dense series.
    Instead, each window is split into the current day up to the row, the preceding full days, and
    the remainder of the window's first day. That remainder is computed from copies of the rows
    shifted forward by the window length. Values are never subtracted, so an outlier causes no
    floating-point error after it leaves the window.
    """
    keys = timeline.keys
    timestamp = col(timeline.time)
    value = col(column)
    partial_agg = struct(
        value.alias("sum"), value.isNotNull().cast("long").alias("count")
    )
    shift = col("_shift")
    is_original = col("_shift") == 0
    dated_df = df.withColumns(
        {
            "_day": unix_date(timestamp.cast("date")),
            "_of_day": pmod(epoch_micros(timestamp), lit(DAY_MICROS)),
        }
    )
    exploded_df = dated_df.withColumn("_shift", explode(lit([0, *days]))).select(
        *keys,
        (col("_day") + shift).alias("_day"),
        "_of_day",
        (-shift).alias("_echo_first"),
        when(is_original, struct(*(c for c in df.columns if c not in keys))).alias(
            "_row"
        ),
        *(when(is_original, partial_agg).alias(f"_head_{d}") for d in days),
        *(when(shift == d, partial_agg).alias(f"_tail_{d}") for d in days),
    )
    # Full-day aggregates have a null time of day, so they sort before the day's first row.
    events_df = exploded_df.unionByName(
        _aggregate_full_days(dated_df, keys, column, days), allowMissingColumns=True
    )

    frames = {"head": RunningFrame.SO_FAR, "tail": RunningFrame.AHEAD}
    running_sums_df = with_running_aggregates(
        events_df,
        Timeline((*keys, "_day"), "_of_day", ("_echo_first",)),
        {
            f"_{part}_{d}_{field}": running_sum(col(f"_{part}_{d}.{field}"), frame)
            for part, frame in frames.items()
            for d in days
            for field in ("sum", "count")
        },
    )

    def sum_partials(d: int, field: str) -> Column:
        return reduce(add_known, (col(f"_{part}_{d}_{field}") for part in frames))

    return running_sums_df.filter(isnotnull("_row")).select(
        *keys,
        "_row.*",
        *(
            try_divide(sum_partials(d, "sum"), sum_partials(d, "count")).alias(
                f"mean_{24 * d}h"
            )
            for d in days
        ),
        *(sum_partials(d, "count").alias(f"count_{24 * d}h") for d in days),
    )


def _aggregate_full_days(
    dated_df: DataFrame, keys: Sequence[str], column: str, days: Sequence[int]
) -> DataFrame:
    """For each day and multi-day window, compute the sum and count over the window's full days."""
    daily_df = dated_df.groupBy(*keys, "_day").agg(
        F.sum(column).alias("sum"), count(column).alias("count")
    )

    def sum_full_days(d: int) -> Column:
        window = Window.partitionBy(*keys).orderBy("_day").rangeBetween(1 - d, -1)
        return struct(
            *(F.sum(field).over(window).alias(field) for field in ("sum", "count"))
        )

    return daily_df.select(
        *keys, "_day", *(sum_full_days(d).alias(f"_head_{d}") for d in days if d > 1)
    )
