"""Arithmetic and formatting helpers for TIMESTAMP_NTZ columns.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert a TIMESTAMP_NTZ using the
session time zone, which shifts values that fall in a DST transition. These helpers avoid that.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    floor,
    hour,
    lit,
    minute,
    rpad,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    translate,
    unix_date,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
PERIOD_MINUTES = 30
SETTLEMENT_ZONE = "Europe/London"

# JSON options that preserve microsecond precision in timestamps.
JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Used as the default run timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a TIMESTAMP_NTZ literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(ts: Column) -> Column:
    """Convert ``ts`` to microseconds since the Unix epoch."""
    seconds = (ts - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def shift_timestamp(ts: Column, amount: Column | int, unit: str) -> Column:
    """Add ``amount`` to ``ts`` in the given unit, such as ``"MINUTE"`` or ``"HOUR"``."""
    return timestamp_add(unit, lit(amount), ts)


def as_utc(ts_ltz: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return shift_timestamp(timestamp_literal(EPOCH), unix_micros(ts_ltz), "MICROSECOND")


def floor_minutes(ts: Column, minutes: int = PERIOD_MINUTES) -> Column:
    """Round ``ts`` down to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    return shift_timestamp(
        ts.cast("date").cast("timestamp_ntz"),
        minute_of_day - minute_of_day % minutes,
        "MINUTE",
    )


def day_start(day: Column, zone: str | None = None) -> Column:
    """Return midnight on ``day``. If ``zone`` is given, convert its local midnight to UTC."""
    if zone is None:
        return day.cast("timestamp_ntz")
    # Unlike convert_timezone, to_utc_timestamp resolves the time zone once instead of per row.
    midnight = timestamp_micros(unix_date(day) * DAY_MICROS)
    return as_utc(to_utc_timestamp(midnight, zone))


def period_start(day: Column, period: Column, zone: str | None = None) -> Column:
    """Return the start time of a 1-based settlement period. Periods are not range-checked."""
    return shift_timestamp(
        day_start(day, zone), (period.cast("long") - 1) * PERIOD_MINUTES, "MINUTE"
    )


def periods_between(start: Column, end: Column) -> Column:
    """Count the complete half-hour periods between ``start`` and ``end``."""
    return floor((end - start).cast("long") / (PERIOD_MINUTES * 60))


def periods_in_day(day: Column, zone: str = SETTLEMENT_ZONE) -> Column:
    """Count the half-hour periods in a local day: 48, or 46 or 50 on DST transition days."""
    return periods_between(
        day_start(day, zone), day_start(date_add(day, 1), zone)
    ).cast("int")


def report_time(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(ts.cast("string"), ".", 1)


def message_time(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``, omitting the fraction if it is zero."""
    text = ts.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def run_stamp(ts: Column) -> Column:
    """Format ``ts`` as ``yyyyMMdd_HHmmss``."""
    return translate(report_time(ts), " -:", "_")


def date_partition_columns(day: Column) -> dict[str, Column]:
    """Return the raw zone's zero-padded ``year``, ``month`` and ``day`` partition columns."""
    date_str = day.cast("date").cast("string")
    return {
        "year": substring_index(date_str, "-", 1),
        "month": substring(date_str, -5, 2),
        "day": substring(date_str, -2, 2),
    }


def date_partition_path(year: Column, month: Column, day: Column) -> Column:
    """Build the partition path ``year=.../month=.../day=...``, or null if any part is null."""
    return concat(lit("year="), year, lit("/month="), month, lit("/day="), day)
