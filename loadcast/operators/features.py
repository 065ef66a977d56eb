"""Feature definitions and the feature tables built from them.

In row-based features the suffixes ``_1h``, ``_24h`` and ``_168h`` count rows, not hours. For
time-based lags and means, see :mod:`loadcast.operators.elapsed`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, max_by, try_divide, when

from loadcast.functions import calendar, energy, weather
from loadcast.functions.times import floor_minutes
from loadcast.functions.values import columns_of_type, flag
from loadcast.operators import enrich, impute, windows
from loadcast.operators.blocks import BlockPartitioner
from loadcast.operators.elapsed import with_elapsed_lags
from loadcast.operators.holidays import with_holiday_flag
from loadcast.operators.lookup import join_lookup
from loadcast.operators.quantiles import Quantile, clustered_quantiles, exact_quantiles
from loadcast.operators.roles import normalize_weather
from loadcast.operators.selection import current_readings
from loadcast.operators.time_joins import asof_join
from loadcast.operators.timeline import CURRENT_READINGS, READINGS
from loadcast.operators.windows import RowFeature, with_row_features
from loadcast.session import Stage, checkpointed, staged

DAY_ROWS, WEEK_ROWS = 24, 168
LAG_ROWS = (1, DAY_ROWS, WEEK_ROWS)
MEAN_ROWS = (DAY_ROWS, WEEK_ROWS)

# Tiebreakers for rows with the same timestamp in the wide table, used where present.
# Only ingested records have a page ID, and they sort after historical rows.
READING_IDS = ("page_id", "record_no", "reading_id")
ROW_IDS = (*READING_IDS, "obs_page_id", "obs_id", "interval_id")

# Quartile flags are not meaningful for a series with this many rows or fewer, so they are null.
QUARTILE_ROW_THRESHOLD = 100

# Added to a rolling mean in the denominator to avoid division by zero.
RATIO_EPSILON = 1e-6

# Calendar features used by the models.
MODEL_CYCLES = ("hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos")
MODEL_FLAGS = (
    "is_weekend",
    "is_business_hours",
    "is_peak_morning",
    "is_peak_evening",
    "is_winter",
    "is_summer",
)
MODEL_PARTS = ("hour", "day_of_week", "month", "day_of_year")

_SERIES_ROW_COUNT_COL = "_series_rows"


@dataclass(frozen=True)
class FeatureSources:
    """Source tables for feature engineering. Duplicates are counted as separate rows."""

    readings: DataFrame
    weather: DataFrame
    carbon: DataFrame
    holidays: DataFrame

    def with_climate(self, df: DataFrame) -> DataFrame:
        """Join per-city weather and carbon means to ``df``, which is derived from the readings."""
        city_means_df = enrich.city_weather_and_carbon_means(self.weather, self.carbon)
        return join_lookup(
            df, city_means_df, enrich.CITY_KEYS, skewed_like=self.readings
        )

    def by_half_hour(self) -> FeatureSources:
        """Return a copy with the readings aggregated to mean demand per series and half hour."""
        valid_df = self.readings.dropna(subset=["ts", "nd"])
        means_df = valid_df.groupBy(
            "series_id", floor_minutes(col("ts")).alias("ts")
        ).agg(
            F.max("reading_id").alias("reading_id"),
            max_by("city_id", "reading_id").alias("city_id"),
            avg("nd").alias("nd"),
        )
        return replace(self, readings=checkpointed(means_df))


def lags(
    column: str, prefix: str, offsets: Sequence[int] = LAG_ROWS
) -> dict[str, RowFeature]:
    """Define ``<prefix>_lag_<n>h``: the value ``n`` rows earlier."""
    return {f"{prefix}_lag_{n}h": windows.lag(column, n) for n in offsets}


def rolling_means(
    column: str, prefix: str, *, current: bool = True
) -> dict[str, RowFeature]:
    """Define ``<prefix>_ma_<n>h``: the rolling mean over ``n`` rows.

    The window ends at the current row if ``current`` is true, and at the previous row otherwise.
    """
    return {
        f"{prefix}_ma_{n}h": windows.RollingFrame(column, n, current).mean()
        for n in MEAN_ROWS
    }


def demand_lags(column: str) -> dict[str, RowFeature]:
    """Define the lags and first difference of demand."""
    return {**lags(column, "demand"), "demand_rate_1h": windows.lag_difference(column)}


def demand_rolling_stats(column: str) -> dict[str, RowFeature]:
    """Define the rolling means and standard deviation of demand."""
    rolling_std = windows.RollingFrame(column, DAY_ROWS).std()
    return {**rolling_means(column, "demand"), "demand_std_24h": rolling_std}


def weather_lags(available_cols: Sequence[str]) -> dict[str, RowFeature]:
    """Define 1-row and 24-row lags for each weather measure in ``available_cols``."""
    measures = [measure for measure in weather.MEASURES if measure in available_cols]
    return {
        name: lag for m in measures for name, lag in lags(m, m, (1, DAY_ROWS)).items()
    }


def weather_trends() -> dict[str, RowFeature]:
    """Define temperature and pressure trends and a temperature anomaly score."""
    return {
        "temp_rate_1h": windows.lag_difference("temperature"),
        "pressure_trend_6h": windows.lag_difference("pressure", 6),
        "temp_anomaly_score": windows.anomaly_score("temperature", DAY_ROWS),
    }


def carbon_rates(available_cols: Sequence[str]) -> dict[str, RowFeature]:
    """Define the first difference of each carbon intensity column in ``available_cols``."""
    intensity_cols = [
        name for name in energy.INTENSITY_COLUMN_NAMES if name in available_cols
    ]
    return {f"{name}_rate_1h": windows.lag_difference(name) for name in intensity_cols}


def with_quartile_flags(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the exact ``q25`` and ``q75`` per series, and flag values strictly outside that range."""
    quartiles_df = exact_quantiles(
        df, keys, _quartiles(column), size_as=_SERIES_ROW_COUNT_COL
    )
    return _flag_quartiles(join_lookup(df, quartiles_df, keys), column)


def with_calendar(
    df: DataFrame, holidays: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add the requested calendar features derived from ``ts``, plus ``is_holiday``."""
    feature_exprs = calendar.calendar_features(col("ts"))
    return with_holiday_flag(
        df.withColumns({name: feature_exprs[name] for name in feature_names}), holidays
    )


def build_full_features(sources: FeatureSources, stage: Stage = staged) -> DataFrame:
    """Build the wide feature table, with one row per timestamped reading and join match.

    The result reads from an intermediate table materialized by ``stage``.
    """
    readings = sources.readings.filter(isnotnull("ts")).withColumn(
        "demand_current", col("nd")
    )
    enriched_df = enrich.with_carbon_and_weather(
        readings, sources.carbon, sources.weather
    )

    available_cols = enriched_df.columns
    row_features = {
        **weather_lags(available_cols),
        **carbon_rates(available_cols),
        **demand_lags("demand_current"),
        **demand_rolling_stats("demand_current"),
    }
    partitioner = BlockPartitioner.plan(
        readings,
        build_timeline(readings, READING_IDS),
        windows.required_lookback(row_features),
    )
    windowed_df = stage(
        with_row_features(
            enriched_df, build_timeline(enriched_df), row_features, blocks=partitioner
        )
    )

    # Add features that depend only on the current row last, so they are never shuffled or staged.
    derived_df = windowed_df.withColumns(
        {
            **weather.weather_indices(available_cols),
            **weather.weather_flags(available_cols),
            **energy.band_flags(available_cols),
            **energy.forecast_errors(available_cols),
        }
    )
    features_df = _flag_quartiles_and_impute(derived_df).withColumns(
        calendar.calendar_features(col("ts"))
    )
    return with_holiday_flag(features_df, sources.holidays)


def build_timeline(df: DataFrame, id_cols: Sequence[str] = ROW_IDS) -> Timeline:
    """Build a timeline that orders each series by time, then by the ``id_cols`` found in ``df``."""
    return replace(
        READINGS, tiebreak=tuple(name for name in id_cols if name in df.columns)
    )


def model_features(sources: FeatureSources) -> DataFrame:
    """Build the narrow feature table for analysis, with missing values imputed.

    The rolling means and ratio include the current row's demand. For training, use
    :func:`loadcast.models.examples.training_examples`, which avoids this target leakage.
    """
    targets_df = labelled_readings(sources.readings)
    row_features = lags("target", "target") | rolling_means("target", "target")
    ratio = try_divide("target", col("target_ma_24h") + RATIO_EPSILON)
    windowed_df = with_row_features(targets_df, READINGS, row_features).withColumn(
        "target_to_daily_avg", ratio
    )
    staged_df = staged(sources.with_climate(windowed_df))
    imputed_df = impute.fill_with_medians(
        staged_df, READINGS.keys, columns_of_type(staged_df, "double")
    )
    return with_calendar(
        imputed_df, sources.holidays, (*MODEL_PARTS, *MODEL_CYCLES, *MODEL_FLAGS)
    )


def aligned_features(sources: FeatureSources) -> DataFrame:
    """As-of join weather and carbon intensity to each current reading. Nulls are not imputed."""
    current_df = current_readings(sources.readings).select(
        "series_id", "city_id", "ts", "nd"
    )
    lagged_df = checkpointed(
        with_elapsed_lags(current_df, CURRENT_READINGS, "nd", [24])
    )
    weather_df = normalize_weather(sources.weather).select(
        "obs_id", "city_id", "ts", "temperature"
    )
    join_sides = {
        "weather": enrich.build_weather_as_of(weather_df),
        "carbon": enrich.build_carbon_as_of(sources.carbon),
    }
    temperature = col("weather.temperature")
    aligned_df = asof_join(lagged_df, enrich.CITY_KEYS, "ts", join_sides).select(
        "series_id",
        "ts",
        "nd",
        temperature,
        *(
            value.alias(name)
            for name, value in weather.degree_days(temperature).items()
        ),
        energy.actual_or_forecast_intensity(col("carbon.best")).alias(
            "carbon_intensity"
        ),
        "lag_24h",
    )
    return with_holiday_flag(aligned_df, sources.holidays)


def labelled_readings(readings: DataFrame) -> DataFrame:
    """Select the IDs, timestamp and demand (as ``target``) of readings with a non-null ``ts``."""
    timestamped_df = readings.filter(isnotnull("ts"))
    return timestamped_df.select(
        "reading_id", "series_id", "city_id", "ts", col("nd").alias("target")
    )


def _flag_quartiles_and_impute(df: DataFrame) -> DataFrame:
    """Add demand quartile flags, then impute nulls, using one table of per-series statistics."""
    keys = READINGS.keys
    values_df = df.drop(*ROW_IDS, *keys, *enrich.CITY_KEYS)
    numeric_cols = columns_of_type(values_df, "double")
    string_cols = columns_of_type(values_df, "string")
    quantile_specs = _quartiles("demand_current") | impute.median_fills(numeric_cols)
    stats_df = clustered_quantiles(
        df, keys, quantile_specs, size_as=_SERIES_ROW_COUNT_COL
    )
    if string_cols:
        stats_df = stats_df.join(
            impute.mode_fills(df, keys, string_cols), list(keys), "left"
        )
    flagged_df = _flag_quartiles(join_lookup(df, stats_df, keys), "demand_current")
    return impute.apply_fills(flagged_df, numeric_cols, string_cols)


def _quartiles(column: str) -> dict[str, Quantile]:
    return {"q25": Quantile(column, 0.25), "q75": Quantile(column, 0.75)}


def _flag_quartiles(df: DataFrame, column: str) -> DataFrame:
    has_enough_rows = col(_SERIES_ROW_COUNT_COL) > QUARTILE_ROW_THRESHOLD
    flags = {
        "demand_low": when(has_enough_rows, flag(col(column) < col("q25"))),
        "demand_high": when(has_enough_rows, flag(col(column) > col("q75"))),
    }
    return df.withColumns(flags).drop(_SERIES_ROW_COUNT_COL)
