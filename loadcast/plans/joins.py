"""Jobs that join weather and carbon intensity to demand readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from loadcast.functions.energy import ACTUAL_INTENSITY, FORECAST_INTENSITY, INTENSITIES
from loadcast.functions.weather import MEASURES, RAW_MEASURES
from loadcast.operators import enrich
from loadcast.operators.lookup import join_lookup
from loadcast.operators.roles import normalize_weather
from loadcast.operators.time_joins import asof_join
from loadcast.sources.tables import Tables

_OBSERVATION_COLUMNS = ("city_id", "ts", *RAW_MEASURES, "weather_description")


def join_weather_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to weather observations on city and exact timestamp."""
    tables = Tables(spark, data_dir)
    readings = tables.rows("demand_readings", "series_id", "city_id", "ts", "nd")
    weather = normalize_weather(tables.rows("weather_obs", *_OBSERVATION_COLUMNS))
    return enrich.join_on_timestamp(readings, weather, "ts", "_weather").select(
        "reading_id",
        "obs_id",
        "series_id",
        "ts",
        "nd",
        *MEASURES,
        "weather_description",
    )


def join_carbon_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to carbon intervals on city and exact interval start time."""
    tables = Tables(spark, data_dir)
    readings = tables.rows("demand_readings", "series_id", "city_id", "ts", "nd")
    value_cols = (FORECAST_INTENSITY, ACTUAL_INTENSITY, "carbon_intensity_index")
    carbon = tables.rows("carbon_intervals", "city_id", "datetime_from", *value_cols)
    return enrich.join_on_timestamp(
        readings, carbon, "datetime_from", "_carbon"
    ).select("reading_id", "interval_id", "series_id", "ts", "nd", *value_cols)


def attach_first_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its city's first observation, for when weather can't be time-aligned."""
    tables = Tables(spark, data_dir)
    readings = tables.rows("demand_readings", "series_id", "city_id", "ts")
    weather = tables.with_copies("weather_obs", *_OBSERVATION_COLUMNS)
    return enrich.join_first_observation(readings, weather).drop("city_id")


def attach_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its city's overall mean weather, degree days and carbon intensity."""
    tables = Tables(spark, data_dir)
    city_means = enrich.city_weather_and_carbon_means(
        tables.rows("weather_obs", "city_id", *RAW_MEASURES),
        tables.rows("carbon_intervals", "city_id", *INTENSITIES),
    )
    return join_lookup(
        tables.rows("demand_readings", "city_id"), city_means, enrich.CITY_KEYS
    )


def join_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to its city's most recent weather, with a three-hour tolerance."""
    tables = Tables(spark, data_dir)
    weather = enrich.build_weather_as_of(
        tables.rows("weather_obs", "city_id", "ts", *RAW_MEASURES)
    )
    joined = asof_join(
        tables.timed_readings("city_id"), enrich.CITY_KEYS, "ts", {"weather": weather}
    )
    return joined.select(
        "reading_id",
        "series_id",
        "ts",
        "weather.obs_id",
        col("weather.ts").alias("obs_ts"),
        *(f"weather.{measure}" for measure in RAW_MEASURES),
    )


def join_carbon_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the most recently fetched carbon interval containing its timestamp."""
    tables = Tables(spark, data_dir)
    interval_cols = ("city_id", "datetime_from", "datetime_to", "fetched_at")
    carbon = enrich.build_carbon_as_of(
        tables.rows("carbon_intervals", *interval_cols, *INTENSITIES)
    )
    joined = asof_join(
        tables.timed_readings("city_id"), enrich.CITY_KEYS, "ts", {"carbon": carbon}
    )
    return joined.select(
        "reading_id",
        "series_id",
        "ts",
        coalesce("carbon.match_count", lit(0)).alias("match_count"),
        *(
            f"carbon.best.{name}"
            for name in ("interval_id", FORECAST_INTENSITY, ACTUAL_INTENSITY)
        ),
    )
