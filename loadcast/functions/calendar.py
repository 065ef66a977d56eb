"""Calendar and time-of-day features derived from timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    dayofmonth,
    dayofyear,
    quarter,
    sin,
    weekday,
    weekofyear,
    year,
)

from loadcast.functions.values import flag

# Period of each cycle used for sine/cosine encoding.
CYCLE_LENGTHS = {"hour": 24, "dow": 7, "month": 12, "doy": 365.25}

# Weekday indices, with Monday as 0.
MONDAY, FRIDAY, SATURDAY = 0, 4, 5

# Inclusive start and end hour of each daypart.
BUSINESS_HOURS = (9, 17)
MORNING_PEAK = (7, 9)
EVENING_PEAK = (17, 20)
NIGHT = (22, 6)

# Months in each season.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Extract date and time components. Monday is day 0, and weeks are ISO weeks."""
    return {
        "year": year(ts),
        "month": F.month(ts),
        "day": dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_week": weekday(ts),
        "day_of_year": dayofyear(ts),
        "week_of_year": weekofyear(ts),
        "quarter": quarter(ts),
    }


def cyclical_encodings(**positions: Column) -> dict[str, Column]:
    """Encode each cycle as ``<cycle>_sin`` and ``<cycle>_cos``, so 23:00 is adjacent to 00:00."""
    encodings = {}
    for cycle, position in positions.items():
        angle = 2 * math.pi * position / CYCLE_LENGTHS[cycle]
        encodings |= {f"{cycle}_sin": sin(angle), f"{cycle}_cos": cos(angle)}
    return encodings


def calendar_cyclical_encodings(ts: Column) -> dict[str, Column]:
    """Return cyclical encodings for hour, day of week, month and day of year."""
    return cyclical_encodings(
        hour=F.hour(ts), dow=weekday(ts), month=F.month(ts), doy=dayofyear(ts)
    )


def weekend_flag(ts: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return flag(weekday(ts) >= SATURDAY)


def daypart_flags(hour: Column, is_weekend: Column) -> dict[str, Column]:
    """Return flags for business hours, the morning and evening demand peaks, and night."""
    night_start, night_end = NIGHT
    return {
        "is_business_hours": flag(hour.between(*BUSINESS_HOURS) & (is_weekend == 0)),
        "is_peak_morning": flag(hour.between(*MORNING_PEAK)),
        "is_peak_evening": flag(hour.between(*EVENING_PEAK)),
        "is_night": flag((hour >= night_start) | (hour <= night_end)),
    }


def season_flags(month: Column) -> dict[str, Column]:
    """One-hot encode the season of ``month``."""
    return {
        f"is_{season}": flag(month.isin(*months)) for season, months in SEASONS.items()
    }


def time_flags(ts: Column) -> dict[str, Column]:
    """Return the day-of-week, daypart and season flags for a timestamp."""
    return {
        "is_weekend": weekend_flag(ts),
        "is_monday": flag(weekday(ts) == MONDAY),
        "is_friday": flag(weekday(ts) == FRIDAY),
        **daypart_flags(F.hour(ts), weekend_flag(ts)),
        **season_flags(F.month(ts)),
    }


def calendar_features(ts: Column) -> dict[str, Column]:
    """Return all calendar components, cyclical encodings and flags for a timestamp."""
    return calendar_parts(ts) | calendar_cyclical_encodings(ts) | time_flags(ts)
