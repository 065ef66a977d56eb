"""Queries over a lake object listing with ``object_path``, ``size_bytes`` and ``modified_at``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    split_part,
    struct,
)

from loadcast.functions.times import epoch_micros, timestamp_literal
from loadcast.operators.selection import first_rows
from loadcast.operators.timeline import Timeline
from loadcast.session import small_table

FRESHNESS_WINDOW = timedelta(days=7)
MAX_SAMPLE_PATHS = 3
MIB = 1 << 20
DAY_PARTITION_PATTERN = r"\A(.+)/year=([^/]+)/month=([^/]+)/day=([^/]+)/"


def is_recent(as_of: datetime) -> Column:
    """Check whether an object was modified less than seven days before ``as_of``, or after it."""
    return col("modified_at") > timestamp_literal(as_of - FRESHNESS_WINDOW)


def in_zone(zone: str) -> Column:
    """Check whether an object's path is under ``zone``."""
    return col("object_path").startswith(f"{zone}/")


def zone_inventory(objects: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Return the object count, total size and first few paths per zone, including empty zones."""
    zone_objects_df = objects.filter(
        col("object_path").contains("/") & _path_segment(1).isin(*zones)
    ).select(
        _path_segment(1).alias("lake_zone"),
        "object_path",
        (col("size_bytes") / MIB).alias("mib"),
    )
    first_objects_df = first_rows(
        zone_objects_df, Timeline(("lake_zone",), "object_path"), MAX_SAMPLE_PATHS
    )
    samples_df = first_objects_df.select(
        "lake_zone", struct("object_path", "mib").alias("sample")
    )
    zones_df = small_table(
        objects.sparkSession, [(zone,) for zone in zones], "lake_zone STRING"
    )
    samples = sort_array(collect_list("sample"))
    return (
        zone_objects_df.unionByName(samples_df, allowMissingColumns=True)
        .unionByName(zones_df, allowMissingColumns=True)
        .groupBy("lake_zone")
        .agg(
            count("object_path").alias("object_count"),
            coalesce(F.sum("mib"), lit(0.0)).alias("total_mib"),
            samples["object_path"].alias("sample_paths"),
            samples["mib"].alias("sample_mib"),
        )
    )


def dataset_freshness(objects: DataFrame, as_of: datetime) -> DataFrame:
    """For each ``raw/SITE/DATASET/``, report the object count and whether any object is recent."""
    dataset_objects_df = objects.filter(
        in_zone("raw") & (size(split("object_path", "/", 4)) == 4)
    )
    recent_count = count_if(is_recent(as_of))
    return dataset_objects_df.groupBy(
        _path_segment(2).alias("site"), _path_segment(3).alias("dataset")
    ).agg(
        count("*").alias("object_count"),
        recent_count.alias("recent_count"),
        F.max("modified_at").alias("last_modified"),
        (recent_count > 0).alias("is_fresh"),
    )


def partition_freshness(objects: DataFrame, as_of: datetime) -> DataFrame:
    """Report file statistics and freshness for each ``DATASET/year=*/month=*/day=*`` partition.

    Freshness is reported for both the partition and its dataset. The partition that holds a
    dataset's undated rows has a null date.
    """
    dataset, *date_parts = (
        regexp_extract("object_path", DAY_PARTITION_PATTERN, group)
        for group in range(1, 5)
    )
    partition_date = concat_ws("-", *date_parts).try_cast("date").alias("folder_date")
    partition_objects_df = objects.filter(
        col("object_path").rlike(DAY_PARTITION_PATTERN)
    )
    partitions_df = partition_objects_df.groupBy(
        dataset.alias("dataset"), partition_date
    ).agg(
        count("*").alias("object_count"),
        count_if(col("size_bytes") == 0).alias("empty_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
        bool_or(is_recent(as_of)).alias("is_recent"),
    )
    # Each window partition holds only one row per day.
    any_recent = bool_or("is_recent").over(Window.partitionBy("dataset"))
    return partitions_df.withColumn("dataset_fresh", any_recent)


def latest_best_models(objects: DataFrame) -> DataFrame:
    """Return the most recently modified best model per site, breaking ties by ascending path."""
    is_best_model = col("object_path").rlike(r"\Amodels/[^/]+/models/best_model_")
    fields = ("object_path", "size_bytes", "modified_at")
    sort_key = struct(-epoch_micros(col("modified_at")), *fields)
    return (
        objects.filter(in_zone("models") & is_best_model)
        .groupBy(_path_segment(2).alias("site"))
        .agg(F.min(sort_key).alias("chosen"), count("*").alias("version_count"))
        .select("site", *(f"chosen.{name}" for name in fields), "version_count")
    )


def _path_segment(position: int) -> Column:
    return split_part("object_path", lit("/"), lit(position))
