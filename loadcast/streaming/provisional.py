"""Half-hourly demand history that falls back to live telemetry until settled readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, when

from loadcast.functions.times import floor_minutes
from loadcast.operators.lookup import join_lookup
from loadcast.operators.selection import latest_per_key
from loadcast.sources.lake import Lake
from loadcast.sources.tables import Tables
from loadcast.streaming.intake import with_event_time
from loadcast.streaming.runner import run_streams

SLOT_KEYS = ("series_id", "slot_start")


def stream_provisional_demand(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain half-hourly demand per series, using telemetry until settled readings replace it.

    Telemetry and readings are stored in a table by half-hour slot, and each batch recomputes the
    affected slots. The query itself is therefore stateless and never drops late data.
    """
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    reports = lake.table(
        "demand_reports", (*SLOT_KEYS, "is_live", "row_id"), "slot_start"
    )
    history = lake.table("provisional_demand", SLOT_KEYS, "slot_start")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        senders = tables.senders().select("source_name", "series_id")
        live_df = join_lookup(
            batch_df.filter("is_live").drop("series_id"),
            senders,
            ["source_name"],
            "inner",
        )
        updates = (
            live_df.unionByName(batch_df.filter("NOT is_live"))
            .drop("source_name")
            .distinct()
        )
        reports.upsert(
            updates.withColumn("slot_start", floor_minutes(col("ts"))), batch_id
        )
        affected_slots = reports.changes(batch_id).select(*SLOT_KEYS)
        history.upsert(
            _aggregate_half_hours(reports.matching(affected_slots)), batch_id
        )

    records = with_event_time(tables.stream("stream_records")).dropna(subset="demand")
    readings = tables.stream("demand_readings").selectExpr(
        "false AS is_live",
        "reading_id AS row_id",
        "series_id",
        "ts",
        "nd AS demand",
        "loaded_at",
    )
    combined = readings.unionByName(
        records.selectExpr(
            "true AS is_live", "record_id AS row_id", "source_name", "ts", "demand"
        ),
        allowMissingColumns=True,
    )
    run_streams(
        lake,
        provisional_demand=combined.dropna(subset="ts").writeStream.foreachBatch(
            upsert_batch
        ),
    )
    # A revision with null demand can clear a previously populated slot.
    return history.read().dropna(subset="demand_current")


def _aggregate_half_hours(reports: DataFrame) -> DataFrame:
    is_live = col("is_live")
    demand = col("demand")
    latest_settled = latest_per_key(
        reports.filter(~is_live), ["series_id", "ts"], ["loaded_at", "row_id"]
    )
    metrics = (
        latest_settled.unionByName(reports.filter(is_live))
        .groupBy(*SLOT_KEYS)
        .agg(
            count(when(is_live, demand)).alias("live_count"),
            avg(when(is_live, demand)).alias("live_demand"),
            count(when(~is_live, demand)).alias("settled_count"),
            avg(when(~is_live, demand)).alias("settled_demand"),
        )
    )
    return metrics.withColumns(
        {
            "is_provisional": col("settled_count") == 0,
            "demand_current": coalesce("settled_demand", "live_demand"),
        }
    )
