"""Immutable snapshots stored as directories of Parquet or JSON files.

The manifest is written last and acts as the commit marker. An interrupted run therefore leaves
nothing visible to readers, and no cleanup is needed before a rerun.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadcast.errors import NoDataError
from loadcast.functions.times import JSON_TIMESTAMP_OPTIONS
from loadcast.sources import files
from loadcast.sources.tables import stream_options

MANIFEST = "_manifest.json"
STAMP_FORMAT = "%Y%m%d_%H%M%S"

_FORMAT_OPTIONS = {"parquet": {}, "json": JSON_TIMESTAMP_OPTIONS}


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot directory and its manifest."""

    spark: SparkSession
    path: str
    manifest: dict[str, Any]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> Snapshot:
        """Write ``df`` to a new directory, and record its schema, row count and ``metadata``."""
        spark = df.sparkSession
        df.write.partitionBy(*partition_by).save(
            path, file_format, **_FORMAT_OPTIONS[file_format]
        )
        manifest = {**metadata, "format": file_format, "schema": df.schema.jsonValue()}
        manifest = {
            "record_count": cls(spark, path, manifest).read().count(),
            **manifest,
        }
        files.write_json(spark, f"{path}/{MANIFEST}", manifest)
        return cls(spark, path, manifest)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot | None:
        """Return the snapshot at ``path``, or ``None`` if none has been committed there."""
        manifest = files.read_json(spark, f"{path}/{MANIFEST}")
        return None if manifest is None else cls(spark, path, manifest)

    @property
    def schema(self) -> StructType:
        """The schema recorded in the manifest."""
        return StructType.fromJson(self.manifest["schema"])

    @property
    def record_count(self) -> int:
        """The number of rows."""
        return self.manifest["record_count"]

    def read(self) -> DataFrame:
        """Read the snapshot as a batch DataFrame."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Read the snapshot as a streaming DataFrame."""
        return self._load(self.spark.readStream.options(**stream_options(self.spark)))

    def _load(self, reader) -> DataFrame:
        file_format = self.manifest["format"]
        path = files.literal_path(self.path)
        return reader.load(
            path, file_format, self.schema, **_FORMAT_OPTIONS[file_format]
        )


@dataclass(frozen=True)
class SnapshotSeries:
    """Timestamped snapshots of a recurring output, with a pointer to the latest.

    ``latest_<name>.json`` points to the latest snapshot. Replacing that file switches the output
    atomically, whereas overwriting a directory would expose empty or inconsistent data to readers.
    """

    spark: SparkSession
    folder: str
    name: str
    file_format: str = "parquet"

    def publish(
        self, df: DataFrame, processing_time: datetime, **metadata: Any
    ) -> Snapshot:
        """Write ``<name>_<yyyyMMdd_HHmmss>`` and mark it as the latest, retaining earlier snapshots."""
        snapshot_name = next_available_name(
            self.spark, self.folder, f"{self.name}_{processing_time:{STAMP_FORMAT}}"
        )
        snapshot = Snapshot.write(
            df,
            f"{self.folder}/{snapshot_name}",
            file_format=self.file_format,
            processing_date=processing_time.isoformat(),
            **metadata,
        )
        files.write_json(self.spark, self._pointer, {"snapshot": snapshot_name})
        return snapshot

    def exists(self) -> bool:
        """Return whether any snapshot has been published."""
        return files.exists(self.spark, self._pointer)

    def latest(self) -> Snapshot:
        """Return the most recently published snapshot."""
        pointer = files.read_json(self.spark, self._pointer)
        snapshot = pointer and Snapshot.open(
            self.spark, f"{self.folder}/{pointer['snapshot']}"
        )
        if not snapshot:
            raise NoDataError(f"no {self.name} snapshot is published in {self.folder}")
        return snapshot

    def history(self) -> list[Snapshot]:
        """Return all committed snapshots in timestamp order."""
        name_pattern = re.compile(rf"{re.escape(self.name)}_\d{{8}}_\d{{6}}(_\d+)?")
        names = filter(
            name_pattern.fullmatch, files.list_names(self.spark, self.folder)
        )
        snapshots = (
            Snapshot.open(self.spark, f"{self.folder}/{name}") for name in names
        )
        return [snapshot for snapshot in snapshots if snapshot]

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/latest_{self.name}.json"


def next_available_name(spark: SparkSession, directory: str, name: str) -> str:
    """Return ``name``, adding a numeric suffix if an earlier or interrupted run already used it."""
    candidates = itertools.chain(
        [name], (f"{name}_{n:03d}" for n in itertools.count(2))
    )
    return next(
        candidate
        for candidate in candidates
        if not files.exists(spark, f"{directory}/{candidate}")
    )
