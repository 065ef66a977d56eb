"""Resolve and normalize the time, demand and weather columns of external schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loadcast.errors import NoDataError
from loadcast.functions.parsing import convert_type
from loadcast.functions.times import timestamp_literal, shift_timestamp
from loadcast.functions.values import quoted
from loadcast.operators.running import with_row_numbers
from loadcast.operators.timeline import Timeline

# Accepted source column names, in priority order. Matching is case-sensitive.
TIME_COLUMN_ALIASES = (
    "datetime",
    "timestamp",
    "SETTLEMENT_DATE",
    "time",
    "date",
    "datetime_from",
)
DEMAND_COLUMN_ALIASES = (
    "ND",
    "TSD",
    "ENGLAND_WALES_DEMAND",
    "demand_mw",
    "value",
    "demand",
    "Demand",
)
WEATHER_COLUMN_ALIASES = {
    "temperature": ("temperature", "temperature_c", "temp", "Temperature"),
    "humidity": ("humidity", "humidity_percent", "Humidity"),
    "pressure": ("pressure", "pressure_hpa", "Pressure"),
    "wind_speed": ("wind_speed", "wind_speed_ms", "WindSpeed"),
}

# Data without timestamps is assumed to be hourly, starting at this time.
SYNTHETIC_START = datetime(2024, 1, 1)


def resolve_column(candidates: Sequence[str], columns: Sequence[str]) -> str | None:
    """Return the first of ``candidates`` present in ``columns``, or ``None``."""
    return next((name for name in candidates if name in columns), None)


def synthetic_time(row_index: Column) -> Column:
    """Return the synthetic hourly timestamp for the 0-based ``row_index``."""
    return shift_timestamp(timestamp_literal(SYNTHETIC_START), row_index, "HOUR")


def with_synthetic_time(
    df: DataFrame, load_order: Timeline, output_col: str = "ts"
) -> DataFrame:
    """Add a 0-based ``row_no`` per series and an hourly timestamp derived from it."""
    numbered = with_row_numbers(df, load_order, "row_no").withColumn(
        "row_no", col("row_no") - 1
    )
    return numbered.withColumn(output_col, synthetic_time(col("row_no")))


def normalize_time(
    df: DataFrame, candidates: Sequence[str] = ("ts", *TIME_COLUMN_ALIASES)
) -> DataFrame:
    """Add ``ts`` from the first of ``candidates`` present in ``df``, if any."""
    time_col = resolve_column(candidates, df.columns)
    return (
        df
        if time_col is None
        else df.withColumn("ts", _cast_column(df, time_col, "timestamp_ntz"))
    )


def normalize_demand(df: DataFrame, load_order: Timeline | None = None) -> DataFrame:
    """Add the standard ``ts`` and ``nd`` columns to a demand table by resolving their aliases.

    A table without a time column gets synthetic timestamps ordered by ``load_order``.
    """
    demand_col = resolve_column(("nd", *DEMAND_COLUMN_ALIASES), df.columns)
    if demand_col is None:
        raise NoDataError(f"none of {', '.join(df.columns)} is a demand column")
    normalized = normalize_time(
        df.withColumn("nd", _cast_column(df, demand_col, "double"))
    )
    if "ts" in normalized.columns:
        return normalized
    if load_order is None:
        raise NoDataError(f"none of {', '.join(df.columns)} is a time column")
    return with_synthetic_time(normalized, load_order).drop("row_no")


def normalize_weather(df: DataFrame) -> DataFrame:
    """Rename weather measure columns to their standard names and cast them to double."""
    sources = {
        m: resolve_column(aliases, df.columns)
        for m, aliases in WEATHER_COLUMN_ALIASES.items()
    }
    resolved = {measure: source for measure, source in sources.items() if source}
    normalized = df.withColumns(
        {m: _cast_column(df, source, "double") for m, source in resolved.items()}
    )
    return normalized.drop(
        *(source for m, source in resolved.items() if source.lower() != m)
    )


def _cast_column(df: DataFrame, column: str, target_type: str) -> Column:
    return convert_type(col(quoted(column)), dict(df.dtypes)[column], target_type)
