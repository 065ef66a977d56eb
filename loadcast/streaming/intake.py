"""Streaming ingestion of feed responses and telemetry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from loadcast.functions.parsing import iso_timestamp
from loadcast.plans.ingest import store_records
from loadcast.session import run_concurrently, small_table
from loadcast.sources import feeds
from loadcast.sources.lake import Lake
from loadcast.sources.tables import SCHEMAS, Tables, deduplicate_stream
from loadcast.streaming.runner import FileStream, run_streams

LATENESS_THRESHOLD = timedelta(hours=2)

# Maps each streamed feed to its page parser and demand column.
_STREAMED_FEEDS = {
    feeds.DEMAND: (feeds.demand_records, "nd"),
    feeds.BALANCING: (feeds.balancing_records, "demand_mw"),
}


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``ts``: ``event_time`` as a UTC timestamp, or null if it can't be parsed."""
    return records.withColumn("ts", iso_timestamp(col("event_time")))


def stream_ingest_feeds(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest incoming demand and balancing responses; return daily totals of the stored records.

    Records go to the same datasets as in batch ingestion, and existing records are skipped.
    """
    lake = Lake.at(spark, lake_root)

    def ingest_batch(pages: DataFrame, _batch_id: int) -> None:
        def ingest_feed(feed: feeds.Feed) -> None:
            parse, _ = _STREAMED_FEEDS[feed]
            store_records(lake, feed, parse(pages))

        run_concurrently(pages.sparkSession, ingest_feed, _STREAMED_FEEDS)

    def read_feed_records(feed: feeds.Feed) -> DataFrame:
        parse, demand_col = _STREAMED_FEEDS[feed]
        dataset = lake.raw(feed.name)
        empty_df = small_table(spark, [], SCHEMAS["feed_pages"])
        return (dataset.read() if dataset.exists() else parse(empty_df)).select(
            lit(feed.name).alias("feed"),
            "settlement_date",
            "page_id",
            col(demand_col).alias("mw"),
        )

    page_stream = Tables(spark, data_dir).stream("feed_pages")
    run_streams(lake, feed_ingest=page_stream.writeStream.foreachBatch(ingest_batch))
    records = read_feed_records(feeds.DEMAND).union(read_feed_records(feeds.BALANCING))
    return records.groupBy("feed", "settlement_date").agg(
        count("*").alias("record_count"),
        count_distinct("page_id").alias("page_count"),
        count("mw").alias("demand_count"),
        F.sum("mw").alias("demand_sum"),
    )


def stream_validate_records(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate telemetry and quarantine invalid or late records.

    Clean and quarantined records are two partitions of one sink, so they are committed atomically.
    """
    lake = Lake.at(spark, lake_root)
    validation_status = (
        when(isnull("ts"), "bad_time")
        .when(isnull("demand"), "no_demand")
        .when(col("arrived_at") > col("ts") + LATENESS_THRESHOLD, "late")
        .otherwise("ok")
    )
    records = deduplicate_stream(
        Tables(spark, data_dir).stream("stream_records"), "record_id"
    )
    routed = (
        with_event_time(records)
        .withColumn("verdict", validation_status)
        .withColumn(
            "route", when(col("verdict") == "ok", "clean").otherwise("quarantine")
        )
    )
    sink = FileStream(lake, "validated", routed.schema)
    run_streams(lake, validation=sink.writer(routed).partitionBy("route"))
    return sink.read().select("record_id", "source_name", "ts", "demand", "verdict")
