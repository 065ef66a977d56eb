"""The input tables: one Parquet file or folder per table, read with a declared schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loadcast.errors import NoDataError
from loadcast.functions.values import replace_nan_with_null
from loadcast.operators.holidays import bank_holidays
from loadcast.operators.selection import current_readings, first_rows, deduplicate_rows
from loadcast.operators.timeline import Timeline
from loadcast.session import small_table
from loadcast.settings import STREAM_BATCH_BYTES
from loadcast.sources import files

log = logging.getLogger(__name__)

SCHEMAS = {
    "feed_pages": """
        page_id BIGINT, feed STRING, series_id BIGINT, city_id BIGINT, fetched_at TIMESTAMP_NTZ,
        http_status INT, body STRING""",
    "demand_readings": """
        reading_id BIGINT, series_id BIGINT, city_id BIGINT, settlement_date DATE,
        settlement_period INT, ts TIMESTAMP_NTZ, nd DOUBLE, tsd DOUBLE, england_wales_demand DOUBLE,
        wind_generation DOUBLE, wind_capacity DOUBLE, solar_generation DOUBLE,
        solar_capacity DOUBLE, loaded_at TIMESTAMP_NTZ""",
    "weather_obs": """
        obs_id BIGINT, city_id BIGINT, ts TIMESTAMP_NTZ, temperature_c DOUBLE,
        humidity_percent DOUBLE, pressure_hpa DOUBLE, wind_speed_ms DOUBLE,
        wind_direction_deg DOUBLE, cloud_cover_percent DOUBLE, weather_description STRING,
        visibility_m DOUBLE""",
    "carbon_intervals": """
        interval_id BIGINT, city_id BIGINT, datetime_from TIMESTAMP_NTZ, datetime_to TIMESTAMP_NTZ,
        carbon_intensity_forecast DOUBLE, carbon_intensity_actual DOUBLE,
        carbon_intensity_index STRING, fetched_at TIMESTAMP_NTZ""",
    "csv_uploads": """
        upload_id BIGINT, folder STRING, series_id BIGINT, city_id BIGINT, file_name STRING,
        file_text STRING""",
    "stream_records": """
        record_id BIGINT, source_name STRING, event_time STRING, test_data STRING,
        temperature DOUBLE, demand DOUBLE, arrived_at TIMESTAMP_NTZ""",
    "prediction_log": """
        prediction_id BIGINT, series_id BIGINT, model_name STRING, ts TIMESTAMP_NTZ,
        actual_demand DOUBLE, predicted_demand DOUBLE, temperature DOUBLE,
        predicted_at TIMESTAMP_NTZ""",
    "scenarios": """
        scenario_id BIGINT, scenario STRING, hour_of_day INT, day_of_week INT, month_of_year INT,
        is_weekend INT, is_holiday INT, temperature DOUBLE, humidity DOUBLE, pressure DOUBLE,
        wind_speed DOUBLE""",
    "lake_objects": "object_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "cities": "city_id BIGINT, city STRING, latitude DOUBLE, longitude DOUBLE",
    "public_holidays": "holiday_date DATE, holiday_name STRING",
    "school_terms": "term_name STRING, starts_on DATE, ends_on DATE",
    "meters": "series_id BIGINT, city_id BIGINT, source_name STRING",
}

# Deduplication key for each table that may contain duplicate rows.
ROW_IDS = {
    "demand_readings": "reading_id",
    "weather_obs": "obs_id",
    "carbon_intervals": "interval_id",
    "stream_records": "record_id",
    "prediction_log": "prediction_id",
}

DEFAULT_HOLIDAY_YEARS = range(1990, 2100)
UNBOUNDED_RETENTION = timedelta(days=36_500)


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that limit micro-batch size, even with a large backlog."""
    return {"maxBytesPerTrigger": str(STREAM_BATCH_BYTES.of(spark))}


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on ``id_col``, however far apart the duplicates arrive.

    Spark shuffles all duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_col].unique(), batch[id_col]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in a folder, each stored as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self._path(table))

    def stored(self, table: str, *, optional: bool = False) -> DataFrame:
        """Read a table exactly as stored. A missing ``optional`` table is read as empty."""
        if self.has(table):
            path = files.literal_path(self._path(table))
            return self.spark.read.schema(SCHEMAS[table]).parquet(path)
        if not optional:
            raise NoDataError(f"table {table} is missing from {self.folder}")
        log.warning(
            "table %s is missing from %s; going on without it", table, self.folder
        )
        return small_table(self.spark, [], SCHEMAS[table])

    def with_copies(
        self, table: str, *columns: str, optional: bool = False
    ) -> DataFrame:
        """Read a table, keeping duplicates and replacing NaN with null.

        Selects the row ID and ``columns``, or all columns if none are given.
        """
        raw_df = self.stored(table, optional=optional)
        return replace_nan_with_null(
            raw_df.select(ROW_IDS[table], *columns) if columns else raw_df
        )

    def rows(
        self, table: str, *columns: str, optional: bool = False, ids_first: bool = False
    ) -> DataFrame:
        """Like :meth:`with_copies`, but deduplicated. Only the selected columns are shuffled.

        ``ids_first`` adds a pass over the IDs so that rows without duplicates skip the shuffle.
        """
        df = self.with_copies(table, *columns, optional=optional)
        return deduplicate_rows(df, ROW_IDS[table]) if ids_first else df.distinct()

    def timed_readings(self, *columns: str) -> DataFrame:
        """Return ID, series, ``ts`` and ``columns`` of distinct readings with a non-null ``ts``."""
        return self.rows("demand_readings", "series_id", "ts", *columns).filter(
            "ts IS NOT NULL"
        )

    def current_readings(self, *columns: str) -> DataFrame:
        """Return the keys and ``columns`` of the last loaded reading per series and timestamp."""
        versions = self.with_copies(
            "demand_readings", "series_id", "ts", "loaded_at", *columns
        )
        return current_readings(versions).select("series_id", "ts", *columns)

    def has_demand(self) -> bool:
        """Return whether any demand reading has a non-null timestamp."""
        return (
            not self.stored("demand_readings", optional=True)
            .filter("ts IS NOT NULL")
            .isEmpty()
        )

    def holidays(self) -> DataFrame:
        """Return the holiday calendar, falling back to regular bank holidays if it is missing."""
        if self.has("public_holidays"):
            return self.stored("public_holidays")
        return bank_holidays(self.spark, DEFAULT_HOLIDAY_YEARS)

    def senders(self) -> DataFrame:
        """Return the lowest ``series_id`` and its city for each ``source_name`` in ``meters``."""
        meters = self.stored("meters", optional=True).dropna(subset="source_name")
        return first_rows(meters, Timeline(("source_name",), "series_id"), 1).drop(
            "row_no"
        )

    def stream(
        self, table: str, *, file_memory: timedelta = UNBOUNDED_RETENTION
    ) -> DataFrame:
        """Read a table as a file stream, replacing NaN with null.

        ``file_memory`` sets ``maxFileAge``: files that much older than the newest file are ignored
        and no longer tracked.
        """
        if not self.has(table):
            raise NoDataError(f"table {table} is missing from {self.folder}")
        options = {**stream_options(self.spark), "maxFileAge": f"{file_memory.days}d"}
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(**options)
        # Use a glob pattern so that the path can be either a single file or a folder.
        return replace_nan_with_null(
            reader.parquet(f"{files.literal_path(self.folder)}/{{{table}}}.parquet")
        )

    def distinct_stream(self, table: str, *columns: str) -> DataFrame:
        """Stream ``columns``, deduplicated by row ID however far apart the duplicates arrive."""
        id_col = ROW_IDS[table]
        stream_df = self.stream(table).select(id_col, *columns)
        return deduplicate_stream(stream_df, id_col).drop(id_col)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
