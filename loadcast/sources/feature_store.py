"""Incremental refresh of stored row features, matching a full rebuild even with late-arriving data.

A new row affects the features of the next ``lookback`` rows in its series and depends on the
previous ``lookback`` rows. A small index of row counts per series and day identifies the days that
contain those rows, so a refresh reads and recomputes only those days.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from loadcast.operators import windows
from loadcast.operators.lookup import join_lookup
from loadcast.operators.timeline import Timeline
from loadcast.session import checkpointed
from loadcast.sources.keyed_table import VERSION, KeyedTable
from loadcast.sources.lake import Lake

REFRESH_STATE = "refresh_state"
NEW = "new"
RECOMPUTED = "recomputed"
KEPT = "kept"


@dataclass(frozen=True)
class FeatureStore:
    """A table of rows and their row features, stored under ``name`` in a data lake."""

    lake: Lake
    name: str
    timeline: Timeline
    features: Mapping[str, windows.RowFeature]

    @property
    def table(self) -> KeyedTable:
        """The keyed table that stores the rows and their features."""
        return self.lake.table(self.name, self.timeline.columns, self.timeline.time)

    def refresh(self, updates_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``updates_df`` and return the new and recomputed rows.

        Rows with a null time, duplicates and rows that are already stored are ignored, so a refresh
        is idempotent. A row with changed values replaces the stored one. Streaming callers pass
        the batch ID as ``version``; a replayed batch returns the rows from its first attempt.
        """
        current_version = self.table.version()
        version = current_version + 1 if version is None else version
        if version > current_version:
            self._index_last_refresh()
            valid_df = updates_df.filter(isnotnull(self.timeline.time)).distinct()
            self.table.upsert(self._affected_by(valid_df), version)
        return self.table.changes(version)

    def read(self, since: int) -> DataFrame:
        """Return all rows with their latest refresh state.

        Rows last written before version ``since`` are marked as ``KEPT``.
        """
        state = when(col(VERSION) >= since, col(REFRESH_STATE)).otherwise(KEPT)
        return (
            self.table.read(versions=True)
            .withColumn(REFRESH_STATE, state)
            .drop(VERSION)
        )

    def _affected_by(self, updates_df: DataFrame) -> DataFrame:
        if self.table.version() < 0:
            initial_df = windows.with_row_features(
                updates_df, self.timeline, self.features
            )
            return initial_df.withColumn(REFRESH_STATE, lit(NEW))

        updates_df = checkpointed(updates_df)
        existing_df = self._stored_near(updates_df).select(
            *updates_df.columns, lit(False).alias("_new")
        )
        combined_df = existing_df.unionByName(updates_df.withColumn("_new", lit(True)))
        row_struct = struct(*updates_df.columns)
        grouped_df = combined_df.groupBy(*self.timeline.columns).agg(
            max_by(row_struct, "_new").alias("row"),
            F.min("_new").alias("_new"),
            when(F.min("_new") | (F.min(row_struct) != F.max(row_struct)), True).alias(
                "_changed"
            ),
        )
        merged_df = checkpointed(grouped_df.select("row.*", "_new", "_changed"))

        change_frame = windows.RollingFrame(
            "_changed", windows.required_lookback(self.features) + 1
        )
        row_features = {**self.features, "_changes_in_reach": change_frame.count()}
        state = when(col("_new"), NEW).when(col("_changes_in_reach") > 0, RECOMPUTED)
        features_df = windows.with_row_features(
            merged_df, self.timeline, row_features
        ).withColumn(REFRESH_STATE, state)
        return features_df.dropna(subset=REFRESH_STATE).drop(
            "_new", "_changed", "_changes_in_reach"
        )

    def _stored_near(self, updates_df: DataFrame) -> DataFrame:
        """Return the stored rows for every day within ``lookback`` rows of an updated day."""
        series_keys = self.timeline.keys
        index_keys = list(self._index.key)
        updated_days_df = (
            updates_df.select(*series_keys, self._day)
            .distinct()
            .withColumn("_touched", lit(True))
        )
        index_df = self._index.read(where=self._index.near(updates_df))
        if series_keys:
            index_df = index_df.join(
                updated_days_df.select(*series_keys).distinct(),
                list(series_keys),
                "left_semi",
            )
        days_df = index_df.join(updated_days_df, index_keys, "full").fillna(
            0, ["row_count"]
        )

        # These window partitions contain only one row per day.
        series_window = Window.partitionBy(*series_keys)
        asc_window = series_window.orderBy("day")
        desc_window = series_window.orderBy(desc("day"))
        offsets_df = days_df.withColumn("_end", F.sum("row_count").over(asc_window))
        end_offset = col("_end")
        start_offset = col("_end") - col("row_count")
        row_distance = least(
            start_offset - F.max(when(col("_touched"), end_offset)).over(asc_window),
            F.min(when(col("_touched"), start_offset)).over(desc_window) - end_offset,
        )
        in_lookback = col("_between") < max(windows.required_lookback(self.features), 1)
        required_days_df = offsets_df.withColumn("_between", row_distance).filter(
            in_lookback & (col("row_count") > 0)
        )
        required_days_df = checkpointed(required_days_df.select(index_keys))
        existing_df = self.table.read(where=self.table.near(required_days_df, "day"))
        return join_lookup(
            existing_df.select(*updates_df.columns, self._day),
            required_days_df,
            index_keys,
            "left_semi",
        )

    def _index_last_refresh(self) -> None:
        """Add the previous refresh's new row counts to the index, which lags by at most one version."""
        index, version = self._index, self.table.version()
        if index.version() >= version:
            return
        inserted_df = self.table.changes(version).filter(col(REFRESH_STATE) == NEW)
        counts_df = inserted_df.groupBy(*self.timeline.keys, self._day).agg(
            count("*").alias("row_count")
        )
        if index.version() >= 0:
            counts_df = checkpointed(counts_df)
            combined_df = counts_df.unionByName(index.matching(counts_df))
            counts_df = combined_df.groupBy(*index.key).agg(
                F.sum("row_count").alias("row_count")
            )
        index.upsert(counts_df, version)

    @property
    def _index(self) -> KeyedTable:
        return self.lake.table(f"{self.name}_days", (*self.timeline.keys, "day"), "day")

    @property
    def _day(self) -> Column:
        return col(self.timeline.time).cast("date").alias("day")
