"""Helpers for listings and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def path_of_uri(uri_col: str) -> Column:
    """Decode a column of percent-encoded file URIs into Hadoop's path format."""
    decoded = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"^(\w+):///", "$1:/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _paths_from_statuses(spark, fs.listStatus(hadoop_path))
    )


def list_tree(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list all files and empty directories, including hidden ones, sorted by path."""
    leaf_paths = set()
    pattern = literal_path(directory.rstrip("/"))
    while True:
        pattern += "/*"
        fs, hadoop_path = get_fs_and_path(spark, pattern)
        if not (level_paths := _paths_from_statuses(spark, fs.globStatus(hadoop_path))):
            return sorted(leaf_paths)
        leaf_paths = leaf_paths.union(level_paths).difference(
            path.rpartition("/")[0] for path in level_paths
        )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path."""
    copy_args = (*get_fs_and_path(spark, source), *get_fs_and_path(spark, target))
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, delete_source, copy_args[0].getConf()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within the same file system."""
    fs, source_path = get_fs_and_path(spark, source)
    if not fs.rename(source_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def read_bytes(spark: SparkSession, path: str, start: int = 0) -> bytes:
    """Read a small file, or the tail of a large one from byte offset ``start``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(start)
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Parse a JSON file, or return ``None`` if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write ``document`` as a JSON file."""
    write_text(spark, path, json.dumps(document, indent=2))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    directory, _, name = path.rpartition("/")
    fs, target_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(spark, f"{directory}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, target_path, options)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _paths_from_statuses(spark: SparkSession, statuses) -> list[str]:
    """Fetch the paths of a ``FileStatus`` array in bulk, avoiding one JVM call per path."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
