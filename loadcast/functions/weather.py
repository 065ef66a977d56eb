"""Weather features: degree days, comfort indices and threshold flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from loadcast.functions.values import flag

# Maps each standard measure to its column name in the raw zone.
RAW_COLUMN_NAMES = {
    "temperature": "temperature_c",
    "humidity": "humidity_percent",
    "pressure": "pressure_hpa",
    "wind_speed": "wind_speed_ms",
}
MEASURES = tuple(RAW_COLUMN_NAMES)
RAW_MEASURES = tuple(RAW_COLUMN_NAMES.values())

# Base temperatures for heating and cooling degree days, and the wind chill threshold.
HEATING_BELOW_C = 18
COOLING_ABOVE_C = 22
WIND_CHILL_BELOW_C = 10

# Normal range of each measure, followed by the flag names for values below and above it.
FLAG_THRESHOLDS = {
    "temperature": (0, 30, "temp_extreme_cold", "temp_extreme_hot"),
    "wind_speed": (2, 15, "wind_calm", "wind_strong"),
    "humidity": (30, 80, "humidity_low", "humidity_high"),
    "pressure": (1000, 1020, "pressure_low", "pressure_high"),
}


def _positive_part(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)


def degree_days(temperature: Column) -> dict[str, Column]:
    """Return heating (``hdd``) and cooling (``cdd``) degree days; null if temperature is null."""
    return {
        "hdd": _positive_part(HEATING_BELOW_C - temperature),
        "cdd": _positive_part(temperature - COOLING_ABOVE_C),
    }


def heat_index(temperature: Column, humidity: Column) -> Column:
    """Return humidity-weighted temperature (a linear proxy, not the meteorological formula)."""
    return temperature + 0.5 * (humidity - 50) / 100 * temperature


def wind_chill(temperature: Column, wind_speed: Column) -> Column:
    """Subtract half the wind speed from temperatures below the threshold (a linear proxy)."""
    adjusted_temp = temperature - 0.5 * wind_speed
    return when(temperature < WIND_CHILL_BELOW_C, adjusted_temp).otherwise(temperature)


def weather_indices(available_columns: list[str]) -> dict[str, Column]:
    """Return the degree days and comfort indices computable from ``available_columns``."""
    if "temperature" not in available_columns:
        return {}
    temperature = col("temperature")
    indices = degree_days(temperature)
    if "humidity" in available_columns:
        indices["heat_index"] = heat_index(temperature, col("humidity"))
    if "wind_speed" in available_columns:
        indices["wind_chill"] = wind_chill(temperature, col("wind_speed"))
    return indices


def weather_flags(available_columns: list[str]) -> dict[str, Column]:
    """Return threshold flags for each standard measure in ``available_columns``."""
    flags = {}
    for measure, (low, high, low_flag, high_flag) in FLAG_THRESHOLDS.items():
        if measure in available_columns:
            value = col(measure)
            flags |= {low_flag: flag(value < low), high_flag: flag(value > high)}
            if measure == "temperature":
                flags["temp_comfortable"] = flag(
                    value.between(HEATING_BELOW_C, COOLING_ABOVE_C)
                )
    return flags
