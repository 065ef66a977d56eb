"""List the files under a directory as a DataFrame, using only file system metadata."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from loadcast.functions.times import EPOCH, as_utc
from loadcast.session import small_table
from loadcast.sources import files
from loadcast.sources.tables import SCHEMAS


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the data files under ``root`` using the ``lake_objects`` schema, without opening them.

    Names starting with ``_`` or ``.`` (checksums, commit markers and manifests) are excluded.
    """
    if not files.exists(spark, root):
        return small_table(spark, [], SCHEMAS["lake_objects"])
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(files.literal_path(root))
    non_empty_df = files_df.select(
        col("path").alias("object_path"),
        col("length").alias("size_bytes"),
        as_utc(col("modificationTime")).alias("modified_at"),
    )
    relative_path = substr("object_path", lit(len(files.qualify_path(spark, root)) + 2))
    return non_empty_df.union(_list_empty_files(files_df)).withColumn(
        "object_path", relative_path
    )


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    """Fetch metadata for the few zero-byte files, which Spark lists but returns no rows for."""
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.Predef.genericWrapArray(files_df._jdf.inputFiles()).toSeq(),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    all_paths_df = DataFrame(uris.toDF(), spark).select(
        files.path_of_uri("value").alias("path")
    )
    rows = []
    for (path,) in all_paths_df.join(
        files_df.select("path"), "path", "left_anti"
    ).collect():
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        since_epoch = timedelta(
            milliseconds=fs.getFileStatus(hadoop_path).getModificationTime()
        )
        rows.append((path, 0, EPOCH + since_epoch))
    return small_table(spark, rows, SCHEMAS["lake_objects"])
