"""Jobs for timestamp normalization, deduplication, imputation and completeness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull, lit

from loadcast.functions import times
from loadcast.functions.parsing import iso_timestamp
from loadcast.functions.weather import RAW_MEASURES
from loadcast.operators.grid import day_completeness, resample_half_hourly
from loadcast.operators.impute import fill_with_medians, fill_with_modes
from loadcast.operators.quantiles import approximate_quantiles
from loadcast.operators.revisions import collapse_copies
from loadcast.operators.roles import with_synthetic_time
from loadcast.operators.timeline import CURRENT_READINGS, Timeline
from loadcast.session import checkpointed
from loadcast.sources.feeds import balancing_records
from loadcast.sources.tables import Tables

SETTLEMENT_PERIOD = ("series_id", "settlement_date", "settlement_period")
METERED_COLUMNS = (
    "nd",
    "tsd",
    "england_wales_demand",
    "wind_generation",
    "solar_generation",
)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping revised values as separate rows."""
    deduplicated = collapse_copies(Tables(spark, data_dir).stored("demand_readings"))
    return deduplicated.select(
        "reading_id", "series_id", "ts", "nd", "first_loaded_at", "copies"
    )


def synthetic_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series hourly timestamps in load order, as a fallback for unusable timestamps."""
    readings = Tables(spark, data_dir).rows(
        "demand_readings", "series_id", "nd", "loaded_at"
    )
    load_order = Timeline(("series_id",), "loaded_at", ("reading_id",))
    indexed = with_synthetic_time(readings, load_order, "synthetic_ts")
    return indexed.select("reading_id", "series_id", "row_no", "synthetic_ts", "nd")


def parse_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format telemetry timestamps; derive report time, run stamp and partition path."""
    records = Tables(spark, data_dir).rows("stream_records", "event_time")
    ts = col("ts")
    return records.withColumn("ts", iso_timestamp(col("event_time"))).select(
        "record_id",
        ts,
        times.report_time(ts).alias("report_time"),
        times.run_stamp(ts).alias("run_stamp"),
        times.date_partition_path(**times.date_partition_columns(ts)).alias("folder"),
    )


def settlement_time_utc(
    spark: SparkSession, data_dir: str, zone: str = times.SETTLEMENT_ZONE
) -> DataFrame:
    """Convert settlement periods to UTC to avoid duplicates and gaps at DST transitions."""
    readings = Tables(spark, data_dir).rows("demand_readings", *SETTLEMENT_PERIOD)
    day = col("settlement_date")
    period = col("settlement_period")
    in_range = coalesce(period.between(1, col("periods_in_day")), lit(False))
    return readings.withColumns(
        {
            "utc_start": times.period_start(day, period, zone),
            "periods_in_day": times.periods_in_day(day, zone),
        }
    ).withColumn("in_range", in_range)


def settlement_day_completeness(
    spark: SparkSession, data_dir: str, zone: str = times.SETTLEMENT_ZONE
) -> DataFrame:
    """List the missing periods and days of each series to identify what to backfill."""
    readings = Tables(spark, data_dir).rows("demand_readings", *SETTLEMENT_PERIOD, "nd")
    return day_completeness(readings, ["series_id"], "nd", zone)


def fill_half_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a gap-free half-hourly grid so that row lags match elapsed time."""
    return resample_half_hourly(
        Tables(spark, data_dir).current_readings("nd"), CURRENT_READINGS, "nd"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing demand and generation values with the exact median per series."""
    readings = checkpointed(
        Tables(spark, data_dir).rows("demand_readings", "series_id", *METERED_COLUMNS)
    )
    return fill_with_medians(
        readings, ["series_id"], METERED_COLUMNS, count_as="filled_count"
    )


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather measures with a single-pass approximate median per city."""
    weather = Tables(spark, data_dir).rows("weather_obs", "city_id", *RAW_MEASURES)
    return fill_with_medians(
        weather,
        ["city_id"],
        RAW_MEASURES,
        estimator=approximate_quantiles,
        count_as="filled_count",
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather descriptions with the mode per city."""
    weather = Tables(spark, data_dir).rows(
        "weather_obs", "city_id", "weather_description"
    )
    flagged = weather.withColumn("was_missing", isnull("weather_description"))
    return fill_with_modes(flagged, ["city_id"], ["weather_description"])


def reconcile_demand_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the balancing feed with the stored demand history, by series and day."""
    tables = Tables(spark, data_dir)
    period_keys = list(SETTLEMENT_PERIOD)
    records = balancing_records(tables.stored("feed_pages")).dropna(
        subset=[*period_keys, "demand_mw"]
    )
    reported = records.groupBy(period_keys).agg(avg("demand_mw").alias("reported"))
    readings = tables.rows("demand_readings", *period_keys, "nd").dropna(
        subset=[*period_keys, "nd"]
    )
    stored = readings.groupBy(period_keys).agg(avg("nd").alias("stored"))
    abs_diff = F.abs(col("reported") - col("stored"))
    return (
        reported.join(stored, period_keys, "left")
        .groupBy("series_id", "settlement_date")
        .agg(
            count("*").alias("balancing_periods"),
            count(abs_diff).alias("matched_periods"),
            avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )
