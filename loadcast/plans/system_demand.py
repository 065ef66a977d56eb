"""Demand aggregated across series at the city and system levels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, max_by, when

from loadcast.functions.times import floor_minutes, utc_now
from loadcast.session import checkpointed
from loadcast.sources.lake import Lake
from loadcast.sources.tables import Tables

AREA_KEYS = ("area_level", "city_id")

# Tolerance for matching the daily peak, since floating-point totals depend on summation order.
PEAK_TOLERANCE_MW = 1e-6


def system_demand_peaks(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Save half-hourly city and system totals, and return their daily peak, minimum and mean.

    A series' load in a half-hour slot is the mean of its current readings, attributed to the city
    of the slot's latest reading. Series with a null city form a separate area. Gaps are not filled.
    """
    readings = (
        Tables(spark, data_dir).current_readings("city_id", "nd").dropna(subset="nd")
    )
    slots = readings.groupBy("series_id", floor_minutes(col("ts")).alias("slot_start"))
    loads = _expand_area_levels(
        checkpointed(
            slots.agg(
                avg("nd").alias("load_mw"), max_by("city_id", "ts").alias("city_id")
            )
        )
    )
    totals = loads.groupBy(*AREA_KEYS, "slot_start").agg(
        F.sum("load_mw").alias("total_mw")
    )
    snapshot = (
        Lake.at(spark, lake_root)
        .processed("area_demand")
        .publish(totals, clock or utc_now())
    )

    day = col("slot_start").cast("date").alias("usage_date")
    daily_peak = F.max("total_mw").over(Window.partitionBy(*AREA_KEYS, "usage_date"))
    peak_slot = when(
        col("total_mw") >= daily_peak - PEAK_TOLERANCE_MW, col("slot_start")
    )
    slot_totals = snapshot.read().select("*", day).withColumn("at_peak", peak_slot)
    series_days = loads.select(*AREA_KEYS, day, "series_id").distinct()
    combined = slot_totals.unionByName(series_days, allowMissingColumns=True)
    return combined.groupBy(*AREA_KEYS, "usage_date").agg(
        count("series_id").alias("series_count"),
        count("slot_start").alias("slot_count"),
        F.max("total_mw").alias("peak_mw"),
        F.min("at_peak").alias("peak_at"),
        F.min("total_mw").alias("min_mw"),
        avg("total_mw").alias("mean_mw"),
    )


def _expand_area_levels(loads: DataFrame) -> DataFrame:
    exploded = loads.withColumn("area_level", explode(lit(["city", "system"])))
    return exploded.withColumn(
        "city_id", when(col("area_level") == "city", col("city_id"))
    )
