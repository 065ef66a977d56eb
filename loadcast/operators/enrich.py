"""Enrich demand readings with each city's weather and carbon intensity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when, xxhash64

from loadcast.functions.values import any_null, columns_of_type, quoted
from loadcast.functions.weather import MEASURES, degree_days
from loadcast.operators.lookup import join_lookup
from loadcast.operators.roles import normalize_weather
from loadcast.operators.selection import first_rows
from loadcast.operators.time_joins import AsOfSide, interval_coverage
from loadcast.operators.timeline import OBSERVATIONS, Timeline

CITY_KEYS = ("city_id",)
WEATHER_MAX_AGE = timedelta(hours=3)


def join_on_timestamp(
    readings: DataFrame,
    other: DataFrame,
    time_col: str,
    suffix: str,
    keys: Sequence[str] = CITY_KEYS,
) -> DataFrame:
    """Left-join the rows of ``other`` whose ``time_col`` exactly matches the reading's ``ts``.

    Conflicting column names get ``suffix`` on the right side. Including the timestamp in the join
    key distributes a hot city across all tasks, and adaptive execution splits skewed timestamps.
    """
    join_keys = [*keys, "ts"]
    conflicting_cols = (set(readings.columns) & set(other.columns)) - {*keys, time_col}
    right_df = other.withColumnsRenamed(
        {**{c: c + suffix for c in conflicting_cols}, time_col: "ts"}
    )

    # Readings with a null city or timestamp never match; salt them to avoid null-key skew.
    has_null_key = any_null(join_keys)
    salt = when(has_null_key, xxhash64("*")).otherwise(0)
    joined_df = readings.withColumn("_spread", salt).join(
        right_df.withColumn("_spread", has_null_key.cast("long")),
        [*join_keys, "_spread"],
        "left",
    )
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*readings.columns, *right_df.columns]))
    )


def join_first_observation(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each city's first observation (by time and ID), adding only columns not yet present."""
    keys = _get_join_keys(readings, weather)
    timeline = Timeline(
        keys, "ts" if "ts" in weather.columns else "obs_id", ("obs_id",)
    )
    first_obs_df = first_rows(weather, timeline, 1, "_rank").drop("_rank")
    new_cols = [
        name
        for name in first_obs_df.columns
        if name not in (*readings.columns, *CITY_KEYS)
    ]
    return join_lookup(readings, first_obs_df.select(*keys, *new_cols), keys)


def weather_means(weather: DataFrame, keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Average the measures and degree days per city. Degree days are computed before averaging."""
    normalized_df = normalize_weather(weather)
    measures = {name: col(name) for name in MEASURES if name in normalized_df.columns}
    if "temperature" in measures:
        measures |= degree_days(measures["temperature"])
    return _aggregate_means(normalized_df, keys, measures)


def carbon_means(carbon: DataFrame, keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Average each measure per city, across all versions of all intervals."""
    return _aggregate_means(
        carbon, keys, {name: col(quoted(name)) for name in _get_measure_columns(carbon)}
    )


def city_weather_and_carbon_means(weather: DataFrame, carbon: DataFrame) -> DataFrame:
    """Return the mean weather and carbon intensity for each city."""
    return weather_means(weather).join(carbon_means(carbon), list(CITY_KEYS), "full")


def with_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join weather on timestamp, falling back to the first observation if it has no ``ts``."""
    normalized_df = normalize_weather(weather)
    if "ts" in normalized_df.columns:
        return _join_on_city_and_time(readings, normalized_df, "_weather")
    return join_first_observation(readings, normalized_df)


def with_carbon(readings: DataFrame, carbon: DataFrame) -> DataFrame:
    """Join carbon data on timestamp, falling back to its means if it has no ``ts``."""
    if "ts" in carbon.columns:
        return _join_on_city_and_time(readings, carbon, "_carbon")
    keys = _get_join_keys(readings, carbon)
    pruned_df = carbon.drop(*(name for name in readings.columns if name not in keys))
    return (
        join_lookup(readings, carbon_means(pruned_df, keys), keys)
        if _get_measure_columns(pruned_df)
        else readings
    )


def with_carbon_and_weather(
    readings: DataFrame, carbon: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return the equivalent of :func:`with_carbon` followed by :func:`with_weather`.

    When join order cannot affect the result, carbon means are joined last to keep them out of the
    weather join.
    """
    reading_cols = set(readings.columns)
    weather_cols = normalize_weather(weather).columns
    weather_output_cols = {*weather_cols, *(f"{name}_weather" for name in weather_cols)}
    if (
        "ts" in carbon.columns
        or (set(carbon.columns) - reading_cols - set(CITY_KEYS)) & weather_output_cols
    ):
        return with_weather(with_carbon(readings, carbon), weather)
    with_weather_df = with_weather(readings, weather)
    enriched_df = with_carbon(with_weather_df, carbon)
    carbon_cols = [
        name for name in enriched_df.columns if name not in with_weather_df.columns
    ]
    output_cols = dict.fromkeys(
        [*readings.columns, *carbon_cols, *with_weather_df.columns]
    )
    return enriched_df.selectExpr(*map(quoted, output_cols))


def build_weather_as_of(
    weather: DataFrame, tolerance: timedelta = WEATHER_MAX_AGE
) -> AsOfSide:
    """Build the weather side of an as-of join by city."""
    return AsOfSide(weather, OBSERVATIONS, tolerance)


def build_carbon_as_of(carbon: DataFrame) -> AsOfSide:
    """Build the carbon side of an as-of join by city, using the last-fetched covering interval."""
    version_cols = ["fetched_at", "interval_id"]
    return interval_coverage(
        carbon, CITY_KEYS, "datetime_from", "datetime_to", version_cols
    )


def _get_join_keys(readings: DataFrame, other: DataFrame) -> tuple[str, ...]:
    """Return the city keys present on both sides. With none, ``other`` applies to every reading."""
    return tuple(
        name for name in CITY_KEYS if name in readings.columns and name in other.columns
    )


def _join_on_city_and_time(
    readings: DataFrame, other: DataFrame, suffix: str
) -> DataFrame:
    """Join on city and timestamp.

    If the readings have no city column, ``other`` is averaged across cities to avoid join fan-out.
    """
    keys = _get_join_keys(readings, other)
    if not keys and set(CITY_KEYS) <= set(other.columns):
        measure_cols = _get_measure_columns(other)
        value_cols = other.drop("ts", *CITY_KEYS).columns
        agg_exprs = (
            (avg if name in measure_cols else F.min)(quoted(name)).alias(name)
            for name in value_cols
        )
        other = other.groupBy("ts").agg(*agg_exprs)
    return join_on_timestamp(readings, other, "ts", suffix, keys)


def _get_measure_columns(df: DataFrame) -> list[str]:
    numeric_cols = columns_of_type(df, "double", "float", "bigint", "int")
    return [name for name in numeric_cols if not name.endswith("_id")]


def _aggregate_means(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    means = [avg(value).alias(name) for name, value in measures.items()]
    return df.groupBy(*keys).agg(*means) if means else df.select(*keys).distinct()
