"""Holiday and school term features.

Both calendars are deduplicated by date before they are broadcast, which bounds their size and
prevents join fan-out from duplicate or overlapping entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from dateutil.easter import easter
from dateutil.relativedelta import MO, relativedelta
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    sequence,
    sort_array,
    unix_date,
)
from pyspark.sql.types import IntegerType

from loadcast.functions.calendar import SATURDAY
from loadcast.functions.values import flag
from loadcast.operators.search import SortedList
from loadcast.session import small_table


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Add ``is_holiday``: 1 if the row's date is a ``holiday_date``."""
    return _flag_days(df, time_col, holidays, col("holiday_date"), "is_holiday")


def with_school_term(
    df: DataFrame, terms: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Add ``is_school_term``: 1 if the row's date is within a term, start and end inclusive."""
    valid_terms_df = terms.filter(col("starts_on") <= col("ends_on"))
    term_dates = explode(sequence("starts_on", "ends_on"))
    return _flag_days(df, time_col, valid_terms_df, term_dates, "is_school_term")


def with_days_to_holiday(
    df: DataFrame, holidays: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Add ``days_to_holiday``: 0 on a holiday, and null after the last holiday in the calendar."""
    (holiday_days,) = holidays.agg(
        sort_array(collect_set(unix_date("holiday_date")))
    ).first()
    calendar = SortedList([str(day) for day in holiday_days], IntegerType())
    epoch_day = unix_date(col(time_col).cast("date"))
    indexed_df = calendar.with_place(df, epoch_day - 1, "_holidays_past")
    next_holiday = get(calendar.literal(), "_holidays_past")
    return indexed_df.withColumn("days_to_holiday", next_holiday - epoch_day).drop(
        "_holidays_past"
    )


def bank_holidays(
    spark: SparkSession,
    years: Iterable[int],
    overrides: Mapping[date, str | None] | None = None,
) -> DataFrame:
    """Generate the regular bank holidays of England and Wales, for lakes with no holiday table.

    ``overrides`` maps a date to a name to add a one-off holiday, or to ``None`` to remove one.
    """
    names_by_date = {
        day: name for year in years for day, name in _regular_holidays(year).items()
    }
    rows = sorted(
        (day, name)
        for day, name in {**names_by_date, **(overrides or {})}.items()
        if name
    )
    return small_table(spark, rows, "holiday_date DATE, holiday_name STRING")


def _regular_holidays(year: int) -> dict[date, str]:
    fixed_holidays = {
        date(year, 1, 1): "New Year's Day",
        date(year, 12, 25): "Christmas Day",
        date(year, 12, 26): "Boxing Day",
    }
    holidays = {
        **fixed_holidays,
        easter(year) - timedelta(days=2): "Good Friday",
        easter(year) + timedelta(days=1): "Easter Monday",
        date(year, 5, 1) + relativedelta(weekday=MO): "Early May bank holiday",
        date(year, 5, 31) + relativedelta(weekday=MO(-1)): "Spring bank holiday",
        date(year, 8, 31) + relativedelta(weekday=MO(-1)): "Summer bank holiday",
    }
    for day, name in fixed_holidays.items():
        if day.weekday() >= SATURDAY:
            substitute = day
            while substitute.weekday() >= SATURDAY or substitute in holidays:
                substitute += timedelta(days=1)
            holidays[substitute] = f"{name} (substitute day)"
    return holidays


def _flag_days(
    df: DataFrame, time_col: str, calendar: DataFrame, date_expr: Column, flag_col: str
) -> DataFrame:
    dates_df = broadcast(calendar.select(date_expr.alias("_listed_day")).distinct())
    joined_df = df.join(
        dates_df, col(time_col).cast("date") == col("_listed_day"), "left"
    )
    return joined_df.withColumn(flag_col, flag(isnotnull("_listed_day"))).drop(
        "_listed_day"
    )
