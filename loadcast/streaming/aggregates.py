"""Streaming aggregations. There is no watermark, so late rows always update their aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnull

from loadcast.functions.times import floor_minutes, utc_now
from loadcast.operators.impute import UNKNOWN
from loadcast.plans.reports import LOGGED
from loadcast.sources.lake import Lake
from loadcast.sources.tables import Tables
from loadcast.streaming.intake import with_event_time
from loadcast.streaming.runner import foreach_updated_batch, run_streams

CITY_HOUR_KEYS = ("city_id", "hour_start")


def stream_half_hour_windows(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate live telemetry into half-hourly demand and temperature metrics per sender."""
    lake = Lake.at(spark, lake_root)
    table = lake.table(
        "half_hour_figures", ("source_name", "window_start"), "window_start"
    )
    records = Tables(spark, data_dir).distinct_stream(
        "stream_records", "source_name", "event_time", "demand", "temperature"
    )
    metrics = (
        with_event_time(records)
        .dropna(subset="ts")
        .fillna({"source_name": UNKNOWN})
        .groupBy("source_name", floor_minutes(col("ts")).alias("window_start"))
        .agg(
            count("*").alias("record_count"),
            avg("demand").alias("mean_demand"),
            F.max("demand").alias("peak_demand"),
            avg("temperature").alias("mean_temperature"),
        )
    )
    run_streams(lake, half_hours=foreach_updated_batch(metrics, table.upsert))
    return table.read()


def stream_weather_join(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join the demand and weather streams to produce hourly demand with mean temperature.

    Both streams are aggregated by hour before the join, so individual readings are never joined to
    observations, and either stream may run arbitrarily far ahead of the other.
    """
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    weather_table = lake.table("hourly_weather", CITY_HOUR_KEYS, "hour_start")
    demand_table = lake.table(
        "hourly_demand", (*CITY_HOUR_KEYS, "series_id"), "hour_start"
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        is_weather = isnull("series_id")
        weather = updates.filter(is_weather).selectExpr(
            *CITY_HOUR_KEYS, "count AS obs_count", "mean AS mean_temperature"
        )
        demand = updates.filter(~is_weather).selectExpr(
            "series_id",
            *CITY_HOUR_KEYS,
            "count AS reading_count",
            "mean AS mean_demand",
        )
        weather_table.upsert(weather, batch_id)
        if demand_table.version() >= 0:
            stale_rows = demand_table.matching(weather).join(
                demand, list(demand_table.key), "left_anti"
            )
            demand = demand.unionByName(stale_rows.select(demand.columns))
        stored_weather = weather_table.read(
            where=weather_table.near(updates, "hour_start")
        )
        joined = demand.join(stored_weather, list(CITY_HOUR_KEYS), "left").fillna(
            {"obs_count": 0}
        )
        demand_table.upsert(
            joined.select(*demand.columns, "obs_count", "mean_temperature"), batch_id
        )

    readings = tables.distinct_stream(
        "demand_readings", "series_id", "city_id", "ts", "nd"
    )
    observations = tables.distinct_stream(
        "weather_obs", "city_id", "ts", "temperature_c"
    )
    hourly = (
        readings.dropna(subset=["city_id", "ts"])
        .unionByName(observations, allowMissingColumns=True)
        .groupBy(
            "series_id", "city_id", floor_minutes(col("ts"), 60).alias("hour_start")
        )
        .agg(
            count("*").alias("count"),
            avg(coalesce("nd", "temperature_c")).alias("mean"),
        )
    )
    run_streams(lake, weather_join=foreach_updated_batch(hourly, upsert_batch))
    return demand_table.read()


def stream_dashboard_metrics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write running statistics and accuracy per series to a JSON report, replaced every batch."""
    lake = Lake.at(spark, lake_root)
    report = lake.report("live_metrics")
    predictions = Tables(spark, data_dir).distinct_stream(
        "prediction_log", "series_id", "ts", LOGGED.actual, LOGGED.predicted
    )
    metrics = predictions.groupBy("series_id").agg(
        count("*").alias("total_predictions"),
        avg("predicted_demand").alias("mean_predicted_demand"),
        F.max("predicted_demand").alias("max_predicted_demand"),
        F.max("ts").alias("last_ts"),
        LOGGED.pair_count,
        LOGGED.mae,
        LOGGED.rmse,
    )

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        report.publish(batch_df, utc_now(), batch_id=batch_id)

    run_streams(
        lake,
        live_metrics=metrics.writeStream.outputMode("complete").foreachBatch(publish),
    )
    return report.latest().read()
