"""Deduplication, latest-version selection and top-N rows per key.

These operators reduce each input partition before the shuffle, so only the candidate rows of a
hot key are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, coalesce, col, desc, isnotnull, lit

from loadcast.operators.running import with_row_numbers
from loadcast.operators.timeline import Timeline
from loadcast.session import checkpointed
from loadcast.settings import BROADCAST_BYTES

# Size of a row with a single ID column in Spark's row format.
_ID_BYTES = 16


def deduplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Drop exact duplicates, shuffling full rows only where the numeric ``id_col`` is duplicated.

    IDs are counted first. If there are too many duplicate IDs to broadcast, all rows are shuffled.
    """
    join_key = coalesce(id_col, lit(0))
    id_counts = df.groupBy(join_key.alias("_repeated")).count()
    duplicate_ids = checkpointed(id_counts.filter("count > 1").drop("count"))
    if duplicate_ids.count() * _ID_BYTES > BROADCAST_BYTES.of(df.sparkSession):
        return df.distinct()
    unique_rows, duplicate_rows = (
        df.join(broadcast(duplicate_ids), join_key == col("_repeated"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.distinct())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_cols``."""
    return _top_n_per_key(
        df, keys, [desc(name) for name in version_cols], 1, "_rank"
    ).drop("_rank")


def first_rows(
    df: DataFrame, timeline: Timeline, count: int, rank: str = "row_no"
) -> DataFrame:
    """Return the ``count`` earliest rows of each series, with ``rank`` 1 for the earliest."""
    if _supports_rank_limit_pushdown(df, count):
        return _top_n_per_key(
            df, timeline.keys, [asc(name) for name in timeline.order], count, rank
        )
    numbered = with_row_numbers(df, timeline, rank)
    return numbered.filter(col(rank) <= count).withColumn(rank, col(rank).cast("int"))


def last_rows(
    df: DataFrame, timeline: Timeline, count: int, rank: str = "row_no"
) -> DataFrame:
    """Return the ``count`` latest rows of each series, with ``rank`` 1 for the latest."""
    if _supports_rank_limit_pushdown(df, count):
        return _top_n_per_key(
            df, timeline.keys, [desc(name) for name in timeline.order], count, rank
        )
    reverse_rank = col("_length") - col(rank) + 1
    numbered = with_row_numbers(df, timeline, rank, total="_length")
    return (
        numbered.filter(reverse_rank <= count)
        .withColumn(rank, reverse_rank.cast("int"))
        .drop("_length")
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the last loaded reading per series and timestamp, even if its value is null."""
    timestamped = readings.filter(isnotnull("ts"))
    return latest_per_key(timestamped, ["series_id", "ts"], ["loaded_at", "reading_id"])


def current_intervals(intervals: DataFrame) -> DataFrame:
    """Return the last fetched carbon interval per city and start time."""
    return latest_per_key(
        intervals, ["city_id", "datetime_from"], ["fetched_at", "interval_id"]
    )


def _supports_rank_limit_pushdown(df: DataFrame, count: int) -> bool:
    """Check whether Spark pushes a rank limit of this size down to each input partition."""
    return count < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int, rank: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= count)
