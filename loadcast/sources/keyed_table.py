"""Merge-on-read upserts on plain Parquet: append changed rows and read the latest row per key."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    month,
    pmod,
    shiftright,
    unix_date,
    year,
)
from pyspark.sql.types import LongType, StructField, StructType

from loadcast.errors import NoDataError
from loadcast.operators.selection import latest_per_key
from loadcast.session import checkpointed
from loadcast.settings import MAX_TABLE_PARTS, get_shuffle_partitions
from loadcast.sources import files
from loadcast.sources.snapshots import Snapshot, next_available_name
from loadcast.sources.tables import stream_options

VERSION = "_version"

# Rows are hashed into buckets by their first key column. Data is partitioned by month and bucket
# range, and files are sorted by bucket and day to allow Parquet page skipping on either column.
BUCKET_BITS = 10
TASKS_PER_PARTITION = 16
_MONTH, _RANGE, _BUCKET, _DAY = _FILING = ("_month", "_range", "_bucket", "_day")

_UPSERT, _COMPACTED = "upsert", "compacted"
_PART_PATTERN = re.compile(
    rf"part=(?P<kind>{_UPSERT}|{_COMPACTED})_(?P<version>\d+)(_\d+)?"
)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, partitioned by its first key column and its ``time`` key column.

    Each upsert writes a versioned snapshot of the changed rows, so its cost scales with the size of
    the change. Upserts are atomic, and repeating one with the same version is a no-op. Assumes a
    single writer at a time. Key columns must not be null.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    time: str

    def version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return next((part.manifest["version"] for part in self._parts()), -1)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version > current_version:
            versioned_df = df.withColumn(VERSION, lit(version).cast("long"))
            self._write(versioned_df, _UPSERT, first=version, last=version)
            self._compact_if_due()

    def merge(
        self, updates_df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``reduce_fn`` to the updates and matching existing rows, and upsert the result.

        ``reduce_fn`` must return one row per key. Only new or changed rows are written.
        """
        if self.version() < 0:
            self.upsert(reduce_fn(updates_df))
            return
        updates_df = checkpointed(reduce_fn(updates_df))
        existing_df = checkpointed(self.matching(updates_df))
        changed_df = checkpointed(
            reduce_fn(existing_df.unionByName(updates_df)).subtract(existing_df)
        )
        if not changed_df.isEmpty():
            self.upsert(changed_df)

    def read(self, *, where: Column | None = None, versions: bool = False) -> DataFrame:
        """Read the current rows, including the version that wrote each if ``versions`` is set.

        ``where`` must be a predicate on key columns or one returned by :meth:`near`.
        """
        parts = list(self._parts())
        if not parts:
            raise NoDataError(f"nothing has been written to {self.path}")
        df = self._newest_rows(parts, where)
        return df if versions else df.drop(VERSION)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows that match ``df`` on the key columns it contains.

        ``df`` must include the first key column and the time column.
        """
        join_keys = [name for name in self.key if name in df.columns]
        existing_df = self.read(where=self.near(df, self.time))
        keys_df = df.select(join_keys).distinct()
        return existing_df.join(keys_df, join_keys, "left_semi").select(
            existing_df.columns
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the upsert with the given version."""
        for part_version, kind, path in self._entries():
            if (part_version, kind) == (version, _UPSERT) and (
                part := Snapshot.open(self.spark, path)
            ):
                return self._scan([part]).drop(VERSION)
        raise NoDataError(f"{self.path} has no version {version}")

    def follow(self, schema: StructType) -> DataFrame:
        """Return a stream of the upserted rows with their version.

        An upsert that was interrupted and retried may be delivered twice, so consumers should keep
        the highest version per key.
        """
        versioned_schema = StructType([*schema, StructField(VERSION, LongType())])
        reader = self.spark.readStream.schema(versioned_schema).options(
            **stream_options(self.spark)
        )
        pattern = f"{files.literal_path(self.path)}/part={_UPSERT}_*"
        return reader.option("recursiveFileLookup", "true").parquet(pattern)

    def near(self, df: DataFrame, time_col: str | None = None) -> Column:
        """Build a predicate that prunes partitions and Parquet pages by the series and days in ``df``.

        Without ``time_col``, it matches all days. Its size is bounded by the number of buckets and
        calendar days.
        """
        day = col(time_col).cast("date") if time_col else lit(None).cast("date")
        agg_exprs = (
            collect_set(value)
            for value in (self._bucket, _year_month(day), unix_date(day))
        )
        buckets, months, days = df.agg(*agg_exprs).first()
        ranges = {
            bucket >> shift for bucket in buckets for shift in range(BUCKET_BITS + 1)
        }
        series_filter = _is_in(_RANGE, ranges) & _is_in(_BUCKET, buckets)
        return (
            series_filter & _is_in(_MONTH, months) & _is_in(_DAY, days)
            if time_col
            else series_filter
        )

    def superseded_parts(self, before_version: int) -> list[str]:
        """List the directories that reads no longer need, for storage lifecycle rules to expire.

        Upserts from ``before_version`` onwards are retained, so pass the oldest version that a
        streaming consumer still needs.
        """
        active_paths = {part.path for part in self._parts()}
        cutoff_version = min(before_version, self.version())
        old_paths = (
            path
            for part_version, _, path in self._entries()
            if part_version < cutoff_version
        )
        return [path for path in old_paths if path not in active_paths]

    @property
    def _bucket(self) -> Column:
        """The bucket ID, with a leading 1 bit so each binary prefix identifies one bucket range."""
        bucket_key = (
            lit("") if self.key[0] == self.time else col(self.key[0]).cast("string")
        )
        return pmod(F.hash(bucket_key), lit(1 << BUCKET_BITS)) + (1 << BUCKET_BITS)

    def _compact_if_due(self) -> None:
        """Compact the recent parts into one when the part limit is exceeded.

        The oldest part is included once the recent parts total at least as many rows as it has.
        """
        *recent_parts, oldest_part = parts = list(self._parts())
        if len(parts) <= MAX_TABLE_PARTS.of(self.spark):
            return
        needs_full_compaction = (
            sum(part.record_count for part in recent_parts) >= oldest_part.record_count
        )
        parts_to_compact = parts if needs_full_compaction else recent_parts
        first = parts_to_compact[-1].manifest["first_version"]
        last = parts_to_compact[0].manifest["version"]
        self._write(self._newest_rows(parts_to_compact), _COMPACTED, first, last)

    def _write(self, df: DataFrame, kind: str, first: int, last: int) -> None:
        target_range_count = get_shuffle_partitions(self.spark) // TASKS_PER_PARTITION
        range_bits = min(max(target_range_count.bit_length() - 1, 0), BUCKET_BITS)
        bucketed_df = df.withColumns(
            {
                _BUCKET: self._bucket,
                _DAY: unix_date(col(self.time).cast("date")),
                _MONTH: _year_month(col(self.time)),
                _RANGE: shiftright(self._bucket, BUCKET_BITS - range_bits),
            }
        )
        rebalanced_df = bucketed_df.hint("rebalance", _MONTH, _RANGE)
        sorted_df = rebalanced_df.sortWithinPartitions(*_FILING, self.time)
        part_name = next_available_name(
            self.spark, self.path, f"part={kind}_{last:010d}"
        )
        Snapshot.write(
            sorted_df,
            f"{self.path}/{part_name}",
            partition_by=[_MONTH, _RANGE],
            first_version=first,
            version=last,
        )

    def _entries(self) -> list[tuple[int, str, str]]:
        """List each part's version, kind and path: newest first, compactions before upserts."""
        matches = filter(
            None, map(_PART_PATTERN.fullmatch, files.list_names(self.spark, self.path))
        )
        entries = (
            (int(m["version"]), m["kind"], f"{self.path}/{m[0]}") for m in matches
        )
        return sorted(entries, key=lambda entry: (-entry[0], entry[1] != _COMPACTED))

    def _parts(self) -> Iterator[Snapshot]:
        """Yield the committed parts that together cover each version exactly once, newest first."""
        min_covered_version = math.inf
        for version, _, path in self._entries():
            if version < min_covered_version and (
                part := Snapshot.open(self.spark, path)
            ):
                min_covered_version = part.manifest["first_version"]
                yield part

    def _newest_rows(
        self, parts: Sequence[Snapshot], where: Column | None = None
    ) -> DataFrame:
        *recent_parts, oldest_part = [
            part for part in parts if part.record_count
        ] or parts[:1]
        base_df = self._scan([oldest_part], where)
        if not recent_parts:
            return base_df
        # The oldest part is usually by far the largest, so anti-join it instead of ranking its rows.
        updates_df = self._scan(recent_parts, where)
        unchanged_df = base_df.join(
            updates_df.select(*self.key), list(self.key), "left_anti"
        )
        return latest_per_key(updates_df, self.key, [VERSION]).unionByName(unchanged_df)

    def _scan(
        self, parts: Sequence[Snapshot], where: Column | None = None
    ) -> DataFrame:
        schema = parts[0].schema
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(files.literal_path(part.path) for part in parts))
        df = df if where is None else df.filter(where)
        return df.select(*(name for name in schema.names if name not in _FILING))


def _is_in(col_name: str, values: Collection[int]) -> Column:
    return (
        expr(f"{col_name} IN ({', '.join(map(str, values))})") if values else lit(False)
    )


def _year_month(timestamp: Column) -> Column:
    """Return the year and month as a ``yyyyMM`` integer."""
    return year(timestamp) * 100 + month(timestamp)
