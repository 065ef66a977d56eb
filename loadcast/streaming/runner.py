"""Helpers for running checkpointed streaming queries and connecting them through file streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loadcast.session import checkpointed, session_settings
from loadcast.settings import TRIGGER_SECONDS, get_shuffle_partitions
from loadcast.sources import files
from loadcast.sources.lake import Lake
from loadcast.sources.tables import stream_options

# Late rows must never be dropped, so no watermark bounds the state. Keep it on disk in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_streams(lake: Lake, **writers: DataStreamWriter) -> None:
    """Run streaming queries, checkpointing each in the lake under its keyword name.

    By default, queries run sequentially and stop after processing the available input. If the
    session sets ``spark.loadcast.triggerSeconds``, they run concurrently until one stops or fails.
    """
    _run_queries(lake, writers, TRIGGER_SECONDS.of(lake.spark))


def drain_streams(lake: Lake, **writers: DataStreamWriter) -> None:
    """Like :func:`run_streams`, but for bounded input: always stop once it has been processed."""
    _run_queries(lake, writers, interval=0)


def _run_queries(
    lake: Lake, writers: Mapping[str, DataStreamWriter], interval: int
) -> None:
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            queries.append(_start_query(lake, name, writer.trigger(**trigger)))
            if not interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def foreach_updated_batch(
    aggregated_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each batch's updated groups and batch ID.

    The batch is materialised first. Spark commits streaming state only when a batch is fully
    evaluated, which would not happen if the handler skipped a replayed batch.
    """
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda updates, batch_id: handler(checkpointed(updates), batch_id)
    )


@dataclass(frozen=True)
class FileStream:
    """An append-only stream in a lake. The file sink's metadata log ensures exactly-once output."""

    lake: Lake
    name: str
    schema: StructType
    zone: str = "streams"

    def exists(self) -> bool:
        """Return whether a query writing to this stream has ever been started."""
        return files.exists(self.lake.spark, f"{self._path}/_spark_metadata")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends ``stream_df`` to this stream."""
        return stream_df.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        """Read all appended rows as a batch DataFrame."""
        return self.lake.spark.read.schema(self.schema).parquet(self._path)

    def follow(self) -> DataFrame:
        """Read the rows as a streaming DataFrame. Safe to call before anything is appended."""
        spark = self.lake.spark
        files.make_folder(spark, self._path)
        return spark.readStream.load(
            self._path, "parquet", self.schema, **stream_options(spark)
        )

    @property
    def _path(self) -> str:
        return self.lake.path(self.zone, self.name)


def _start_query(lake: Lake, name: str, writer: DataStreamWriter) -> StreamingQuery:
    """Start a checkpointed query, temporarily applying defaults for unset session settings.

    A query keeps the settings it started with, so the caller's session can be restored afterwards.
    """
    spark = lake.spark
    defaults = {
        **STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
    }
    missing_settings = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with session_settings(spark, missing_settings):
        return writer.option(
            "checkpointLocation", lake.path("checkpoints", name)
        ).start()
