"""The raw zone: append-only Parquet datasets partitioned as ``year=YYYY/month=MM/day=DD``."""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    regexp_extract,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import StructType

from loadcast.errors import NoDataError
from loadcast.functions.times import date_partition_path, date_partition_columns
from loadcast.session import small_table
from loadcast.settings import MIN_BLOCK_ROWS, get_shuffle_partitions
from loadcast.sources import files
from loadcast.sources.listing import list_objects

DATE_PARTITION_COLUMNS = ("year", "month", "day")
FILES_PER_TASK = 4

_SCHEMA_FILE = "_schema.json"
_RETIRED_FILE = "_retired.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatePartitionedDataset:
    """A date-partitioned dataset in the raw zone.

    Each file name contains the ID of the write that produced it. Compaction marks writes as
    retired, which excludes their files from subsequent reads.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the dataset has ever been appended to, even with no rows."""
        return self._schema() is not None

    def append(
        self,
        df: DataFrame,
        date_col: str,
        *,
        order: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        """Append ``df``, partitioned by the date in ``date_col``, with each file sorted by ``order``.

        If ``key`` is given, rows whose key is already stored are skipped, so an interrupted or
        repeated append is safe to rerun. ``df`` is evaluated more than once.
        """
        existing_schema = self._schema()
        output_df = df.withColumns(date_partition_columns(col(date_col)))
        files_per_day = _files_per_day(df, date_col)
        if key and existing_schema is not None:
            output_df = self._not_yet_stored(output_df, date_col, list(key))
        self._extend_schema(existing_schema or StructType(), output_df.schema)

        repartitioned_df = repartition_by_output_file(output_df, files_per_day)
        sorted_df = repartitioned_df.sortWithinPartitions(
            *DATE_PARTITION_COLUMNS, *map(asc_nulls_last, order)
        )

        # Use a unique attempt ID so that the commit can't publish files left by a killed run.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        sorted_df.write.options(**write_options).parquet(
            self.path, "append", list(DATE_PARTITION_COLUMNS)
        )

    def read(self, *, folders: bool = False) -> DataFrame:
        """Read all rows, including the year, month and day partition columns if ``folders`` is set."""
        df = self._scan([self.path])
        return df if folders else df.drop(*DATE_PARTITION_COLUMNS)

    def read_range(self, start: date, end: date) -> DataFrame:
        """Read the partitions from ``start`` to ``end`` inclusive, without listing files in others."""
        days = (
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        )
        return self._scan(self._folders_of(days)).drop(*DATE_PARTITION_COLUMNS)

    def read_folders(self, partition_dirs: Iterable[str]) -> DataFrame:
        """Read the given ``year=YYYY/month=MM/day=DD`` partitions, including the partition columns."""
        return self._scan(
            [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
        )

    def files(self) -> DataFrame:
        """List the active data files, each with its ``folder`` and ``write_id``."""
        return self._listing().filter(~col("write_id").isin(self._retired()))

    def retired_files(self) -> DataFrame:
        """List the files that are no longer read and can be expired, in the format of :meth:`files`."""
        return self._listing().filter(col("write_id").isin(self._retired()))

    def set_retired(self, write_ids: Iterable[str]) -> None:
        """Atomically replace the list of write IDs whose files are excluded from reads."""
        files.write_json(self.spark, f"{self.path}/{_RETIRED_FILE}", sorted(write_ids))

    def _retired(self) -> list[str]:
        return files.read_json(self.spark, f"{self.path}/{_RETIRED_FILE}") or []

    def _listing(self) -> DataFrame:
        return (
            list_objects(self.spark, self.path)
            .filter("size_bytes > 0")
            .withColumns(
                {
                    "folder": substring_index(
                        "object_path", "/", len(DATE_PARTITION_COLUMNS)
                    ),
                    "write_id": _extract_write_id("object_path"),
                }
            )
        )

    def _not_yet_stored(
        self, df: DataFrame, date_col: str, key_cols: list[str]
    ) -> DataFrame:
        days, min_key, max_key = df.agg(
            collect_set(col(date_col).cast("date")),
            F.min(key_cols[0]),
            F.max(key_cols[0]),
        ).first()
        existing_df = self._scan(self._folders_of([*days, None]))
        existing_keys_df = existing_df.filter(
            col(key_cols[0]).between(min_key, max_key)
        ).select(key_cols)
        return df.join(existing_keys_df, key_cols, "left_anti").select(df.columns)

    def _folders_of(self, days: Iterable[date | None]) -> list[str]:
        day_dirs_by_month: dict[str, set[str]] = {}
        for day in days:
            year, month, day_of_month = (
                day.isoformat().split("-") if day else [_NULL_PARTITION] * 3
            )
            month_dir = f"{self.path}/year={year}/month={month}"
            day_dirs_by_month.setdefault(month_dir, set()).add(f"day={day_of_month}")
        return [
            f"{month_path}/{name}"
            for month_path, day_dirs in day_dirs_by_month.items()
            for name in files.list_names(self.spark, month_path)
            if name in day_dirs
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self._schema()
        if schema is None:
            raise NoDataError(f"nothing has been written to {self.path}")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(files.literal_path, paths))
        # Spark pushes file name predicates down to the listing, so retired files are never opened.
        retired_ids = self._retired()
        return (
            df.filter(~_extract_write_id("_metadata.file_name").isin(retired_ids))
            if retired_ids
            else df
        )

    def _schema(self) -> StructType | None:
        schema_json = files.read_json(self.spark, f"{self.path}/{_SCHEMA_FILE}")
        return None if schema_json is None else StructType.fromJson(schema_json)

    def _extend_schema(
        self, existing_schema: StructType, incoming_schema: StructType
    ) -> None:
        new_fields = [
            field
            for field in incoming_schema
            if field.name not in existing_schema.names
        ]
        if new_fields:
            merged_schema = StructType([*existing_schema, *new_fields])
            files.write_json(
                self.spark, f"{self.path}/{_SCHEMA_FILE}", merged_schema.jsonValue()
            )


def _extract_write_id(file_name_col: str) -> Column:
    return regexp_extract(
        file_name_col, "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", 0
    )


def _day_partition_path() -> Column:
    return date_partition_path(
        *(coalesce(name, lit(_NULL_PARTITION)) for name in DATE_PARTITION_COLUMNS)
    )


def _files_per_day(df: DataFrame, date_col: str) -> dict[str, int]:
    """Return the output file count per day: normally one, or more to spread a skewed day over tasks."""
    spark = df.sparkSession
    daily_counts_df = df.groupBy(col(date_col).cast("date").alias("_date")).count()
    path_counts_df = daily_counts_df.withColumns(
        date_partition_columns(col("_date"))
    ).select(_day_partition_path(), "count")
    row_counts = dict(path_counts_df.collect())
    target_file_count = FILES_PER_TASK * get_shuffle_partitions(spark)
    rows_per_file = max(
        sum(row_counts.values()) / target_file_count, MIN_BLOCK_ROWS.of(spark)
    )
    return {
        path: math.ceil(count / rows_per_file) for path, count in row_counts.items()
    }


def repartition_by_output_file(
    df: DataFrame, files_per_day: dict[str, int]
) -> DataFrame:
    """Repartition ``df`` to co-locate each output file's rows, given the file count per day partition.

    Skewed days are salted by input partition ID, since hashing cannot separate duplicate rows.
    """
    spark = df.sparkSession
    num_partitions = min(
        max(sum(files_per_day.values()), 1), get_shuffle_partitions(spark)
    )
    skewed_days = [(day, count) for day, count in files_per_day.items() if count > 1]
    if not skewed_days:
        return df.repartition(num_partitions, *DATE_PARTITION_COLUMNS)
    # Safe to broadcast: the table has at most one row per calendar day.
    file_counts_df = broadcast(
        small_table(spark, skewed_days, "_day STRING, _files INT")
    )
    joined_df = df.join(file_counts_df, _day_partition_path() == col("_day"), "left")
    salted_df = joined_df.withColumn("_file", spark_partition_id() % col("_files"))
    return salted_df.repartition(num_partitions, *DATE_PARTITION_COLUMNS, "_file").drop(
        "_day", "_files", "_file"
    )
