"""Carbon intensity and renewable generation features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from loadcast.functions.values import flag

ACTUAL_INTENSITY = "carbon_intensity_actual"
FORECAST_INTENSITY = "carbon_intensity_forecast"
INTENSITIES = (ACTUAL_INTENSITY, FORECAST_INTENSITY)

# All supported carbon intensity column names.
INTENSITY_COLUMN_NAMES = (*INTENSITIES, "intensity_forecast", "intensity_actual")

# Band labels, and the inclusive lower bounds (g/kWh) of the medium and high bands.
INTENSITY_BANDS = ("low", "medium", "high")
MEDIUM_FROM, HIGH_FROM = 200, 300


def intensity_band(intensity: Column) -> Column:
    """Return the band label for a carbon intensity, or null if the intensity is null."""
    low, medium, high = INTENSITY_BANDS
    return (
        when(intensity < MEDIUM_FROM, low)
        .when(intensity < HIGH_FROM, medium)
        .when(intensity >= HIGH_FROM, high)
    )


def actual_or_forecast_intensity(interval: Column) -> Column:
    """Return the actual intensity from an interval struct, falling back to the forecast."""
    return coalesce(interval[ACTUAL_INTENSITY], interval[FORECAST_INTENSITY])


def band_flags(available_columns: list[str]) -> dict[str, Column]:
    """Return ``<column>_low``, ``_medium`` and ``_high`` flags per available intensity column."""
    return {
        f"{name}_{band}": flag(intensity_band(col(name)) == band)
        for name in INTENSITY_COLUMN_NAMES
        if name in available_columns
        for band in INTENSITY_BANDS
    }


def forecast_errors(available_columns: list[str]) -> dict[str, Column]:
    """Return the signed (actual - forecast) and absolute intensity error if both columns exist."""
    if not set(INTENSITIES) <= set(available_columns):
        return {}
    error = col(ACTUAL_INTENSITY) - col(FORECAST_INTENSITY)
    return {"carbon_forecast_error": error, "carbon_forecast_abs_error": F.abs(error)}


def renewable_output(demand_col: str = "nd") -> dict[str, Column]:
    """Return capacity factors, total wind and solar output and its share of demand, unclipped."""
    total_generation = col("wind_generation") + col("solar_generation")
    return {
        "wind_cf": try_divide("wind_generation", "wind_capacity"),
        "solar_cf": try_divide("solar_generation", "solar_capacity"),
        "total_renewable_generation": total_generation,
        "renewable_share": try_divide(total_generation, demand_col),
    }
