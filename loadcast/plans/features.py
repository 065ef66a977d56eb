"""One job per feature family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from loadcast.functions import calendar, energy, weather
from loadcast.operators import features, holidays, windows
from loadcast.operators.elapsed import with_elapsed_lags, with_elapsed_means
from loadcast.operators.quantiles import Quantile, approximate_quantiles
from loadcast.operators.roles import normalize_weather
from loadcast.operators.timeline import (
    CURRENT_READINGS,
    INTERVALS,
    OBSERVATIONS,
    READINGS,
)
from loadcast.operators.windows import with_row_features
from loadcast.session import checkpointed
from loadcast.sources.history import LakeTables
from loadcast.sources.tables import Tables


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add date and time components and their cyclical encodings to every reading."""
    ts = col("ts")
    columns = calendar.calendar_parts(ts) | calendar.calendar_cyclical_encodings(ts)
    return _reading_times(Tables(spark, data_dir)).withColumns(columns)


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day-type, time-of-day, season and holiday flags to every reading."""
    tables = Tables(spark, data_dir)
    flagged = _reading_times(tables).withColumns(calendar.time_flags(col("ts")))
    return holidays.with_holiday_flag(flagged, tables.holidays())


def holiday_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the days until the next holiday and a school-term flag to every reading."""
    tables = Tables(spark, data_dir)
    readings = holidays.with_days_to_holiday(_reading_times(tables), tables.holidays())
    return holidays.with_school_term(readings, tables.stored("school_terms"))


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive degree days, comfort indices and threshold flags for every observation."""
    obs_df = normalize_weather(
        Tables(spark, data_dir).rows("weather_obs", *weather.RAW_MEASURES)
    )
    derived_cols = weather.weather_indices(obs_df.columns) | weather.weather_flags(
        obs_df.columns
    )
    return obs_df.withColumns(derived_cols).select("obs_id", *derived_cols)


def weather_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1-row and 24-row lags of each weather measure, per city."""
    row_features = features.weather_lags(weather.MEASURES)
    return _compute_observation_features(
        Tables(spark, data_dir), weather.RAW_MEASURES, row_features
    )


def weather_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive temperature change, pressure trend and a temperature anomaly score, per city."""
    measures = ("temperature_c", "pressure_hpa")
    return _compute_observation_features(
        Tables(spark, data_dir), measures, features.weather_trends()
    )


def carbon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive intensity bands, changes and forecast errors for every carbon interval."""
    intervals = Tables(spark, data_dir).rows(
        "carbon_intervals", "city_id", "datetime_from", *energy.INTENSITIES
    )
    available_cols = intervals.columns
    bands = energy.band_flags(available_cols)
    errors = energy.forecast_errors(available_cols)
    rates = features.carbon_rates(available_cols)
    features_df = with_row_features(intervals, INTERVALS, rates).withColumns(
        bands | errors
    )
    return features_df.select(
        "interval_id", "city_id", "datetime_from", *bands, *rates, *errors
    )


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lagged demand and its latest change to every reading."""
    readings = Tables(spark, data_dir).timed_readings("nd")
    lagged = with_row_features(readings, READINGS, features.demand_lags("nd"))
    return lagged.withColumnRenamed("nd", "demand_current")


def demand_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means and the volatility of demand to every reading."""
    readings = Tables(spark, data_dir).timed_readings("nd")
    return with_row_features(
        readings, READINGS, features.demand_rolling_stats("nd")
    ).drop("nd")


def demand_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reading relative to the preceding 168 readings."""
    row_features = {
        "history_count": windows.RollingFrame(
            "nd", features.WEEK_ROWS, current=False
        ).count(),
        "demand_anomaly_score": windows.anomaly_score("nd", features.WEEK_ROWS),
    }
    return with_row_features(
        Tables(spark, data_dir).timed_readings("nd"), READINGS, row_features
    )


def demand_quartile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings in the bottom and top quartiles of their series, using exact quantiles."""
    readings = Tables(spark, data_dir).rows("demand_readings", "series_id", "nd")
    return features.with_quartile_flags(checkpointed(readings), READINGS.keys, "nd")


def approx_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand quartiles per series in a single pass, with at most 0.1% rank error."""
    readings = (
        Tables(spark, data_dir)
        .rows("demand_readings", "series_id", "nd")
        .dropna(subset="nd")
    )
    quartiles = {
        f"q{percent}": Quantile("nd", percent / 100) for percent in (25, 50, 75)
    }
    return approximate_quantiles(
        readings, READINGS.keys, quartiles, size_as="value_count"
    )


def renewable_features(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Derive capacity factors, total renewable output and its share of demand.

    If a lake is provided, demand records ingested into it are included.
    """
    input_cols = (
        "nd",
        "wind_generation",
        "wind_capacity",
        "solar_generation",
        "solar_capacity",
    )
    tables = LakeTables.of(spark, data_dir, lake_root)
    readings = tables.rows("demand_readings", "series_id", *input_cols)
    return readings.withColumns(energy.renewable_output()).drop(*input_cols)


def elapsed_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lags and rolling means, so gaps and sampling rate don't shift them."""
    readings = Tables(spark, data_dir).current_readings("nd")
    lagged = checkpointed(
        with_elapsed_lags(readings, CURRENT_READINGS, "nd", hours=(1, 24, 168))
    )
    return with_elapsed_means(lagged, CURRENT_READINGS, "nd", days=(1, 7)).drop(
        "count_168h"
    )


def _reading_times(tables: Tables) -> DataFrame:
    return tables.rows("demand_readings", "ts").filter(isnotnull("ts"))


def _compute_observation_features(
    tables: Tables,
    measures: tuple[str, ...],
    row_features: dict[str, windows.RowFeature],
) -> DataFrame:
    obs_df = normalize_weather(tables.rows("weather_obs", "city_id", "ts", *measures))
    features_df = with_row_features(obs_df, OBSERVATIONS, row_features)
    return features_df.select("obs_id", "city_id", "ts", *row_features)
