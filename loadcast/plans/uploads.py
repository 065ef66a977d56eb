"""Jobs that process CSV files exported by meter and weather station software."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from loadcast.operators.lookup import join_lookup
from loadcast.operators.selection import latest_per_key
from loadcast.sources import uploads
from loadcast.sources.tables import Tables

# Maps each data role to (owner column, primary table, fallback upload folder).
SOURCES = {
    "demand": ("series_id", "demand_readings", uploads.DEMAND_FOLDER),
    "weather": ("city_id", "weather_obs", uploads.WEATHER_FOLDER),
    "carbon": ("city_id", "carbon_intervals", None),
}


def union_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each owner's files by column name, and report the columns and distinct rows."""
    return uploads.profile_columns(Tables(spark, data_dir).stored("csv_uploads"))


def normalize_demand_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize demand files with inconsistent column names into one typed time series."""
    return uploads.demand_lines(Tables(spark, data_dir).stored("csv_uploads"))


def normalize_weather_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map inconsistent column names in weather files to the four standard measures."""
    return uploads.weather_lines(Tables(spark, data_dir).stored("csv_uploads"))


def resolve_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source for each series and city: the primary table, falling back to uploads."""
    tables = Tables(spark, data_dir)
    candidates = []
    for role, (owner_col, table, folder) in SOURCES.items():
        rows = tables.rows(table, owner_col, optional=True).withColumn(
            "records", lit(1)
        )
        candidates.append(
            _summarize_source(rows, role, owner_col, table, is_primary=True)
        )
        if folder:
            uploads_df = tables.stored("csv_uploads", optional=True).filter(
                col("folder") == folder
            )
            files = uploads.parse_valid_files(uploads_df).withColumn(
                "records", size("lines")
            )
            candidates.append(
                _summarize_source(files, role, owner_col, folder, is_primary=False)
            )
    non_empty = reduce(DataFrame.unionByName, candidates).filter(
        col("record_count") > 0
    )
    return latest_per_key(non_empty, ["data_role", "owner_id"], ["is_primary"]).drop(
        "is_primary"
    )


def demand_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each series' demand history, falling back to its uploads if it has none.

    Rows from overlapping uploads are deduplicated by series, timestamp and value.
    """
    tables = Tables(spark, data_dir)
    owner_col, table, folder = SOURCES["demand"]
    history = tables.rows(table, owner_col, "ts", "nd", optional=True)
    history_keys = tables.stored(table, optional=True).select(owner_col).distinct()
    uploads_df = tables.stored("csv_uploads", optional=True).dropna(subset=owner_col)
    fallback = uploads.demand_lines(
        join_lookup(uploads_df, history_keys, [owner_col], "left_anti")
    )
    return history.select(
        owner_col, lit(table).alias("chosen_source"), "ts", "nd"
    ).union(fallback.select(owner_col, lit(folder), "ts", "demand_current").distinct())


def _summarize_source(
    df: DataFrame, role: str, owner_col: str, source: str, *, is_primary: bool
) -> DataFrame:
    counts = (
        df.dropna(subset=owner_col)
        .groupBy(owner_col)
        .agg(F.sum("records").alias("record_count"))
    )
    return counts.select(
        lit(role).alias("data_role"),
        col(owner_col).alias("owner_id"),
        lit(source).alias("chosen_source"),
        "record_count",
        lit(is_primary).alias("is_primary"),
    )
