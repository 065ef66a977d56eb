"""Directory layout of the data lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadcast.session import new_scratch_path
from loadcast.sources.keyed_table import KeyedTable
from loadcast.sources.listing import list_objects
from loadcast.sources.raw_zone import DatePartitionedDataset
from loadcast.sources.snapshots import SnapshotSeries

ZONES = ("raw", "processed", "features", "models", "predictions")


@dataclass(frozen=True)
class Lake:
    """A directory on any Hadoop-compatible file system that contains the data lake zones."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Return the lake at ``root``, or a new one in the session's shared scratch directory."""
        return cls(spark, root.rstrip("/") if root else new_scratch_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    def raw(self, name: str) -> DatePartitionedDataset:
        """Return a dataset in the raw zone."""
        return DatePartitionedDataset(self.spark, self.path("raw", name))

    def processed(self, name: str) -> SnapshotSeries:
        """Return the snapshot series for a table that is fully rebuilt on every run."""
        return SnapshotSeries(self.spark, self.path("processed", name), name)

    def table(self, name: str, key_cols: tuple[str, ...], time_col: str) -> KeyedTable:
        """Return a keyed table that is maintained by upserts."""
        return KeyedTable(self.spark, self.path("features", name), key_cols, time_col)

    def predictions(self) -> SnapshotSeries:
        """Return the snapshot series for each run's scored rows."""
        return SnapshotSeries(
            self.spark, self.path("predictions", "scored"), "predictions"
        )

    def report(self, name: str) -> SnapshotSeries:
        """Return the snapshot series for a recurring JSON report."""
        return SnapshotSeries(self.spark, self.path("predictions", name), name, "json")

    def quarantine(self, name: str) -> SnapshotSeries:
        """Return the snapshot series for rejected input."""
        return SnapshotSeries(self.spark, self.path("quarantine", name), name)

    def objects(self) -> DataFrame:
        """List the lake's data files using the ``lake_objects`` schema."""
        return list_objects(self.spark, self.root)
