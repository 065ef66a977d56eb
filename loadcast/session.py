"""Session defaults, and shared checkpoint storage so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.errors import LoadcastError
from loadcast.sources import files

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # pandas writes nanosecond timestamps, which Spark cannot read by default.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Capturing the Python call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep Parquet row groups small, even when individual rows are megabytes in size.
STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "2",
}

Stage = Callable[[DataFrame], DataFrame]
Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("loadcast").config(map=config).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session uses a ``local`` or ``local-cluster`` master."""
    return bool(re.fullmatch(r"local(-cluster)?(\[.*])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only one machine can do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise LoadcastError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but write Parquet so reads of wide tables can prune columns."""
    return _materialize(df, new_scratch_path(df.sparkSession, "staged"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a variant of :func:`staged` whose files are deleted when the ``with`` block exits."""
    with own_folder(spark, f"{get_checkpoint_dir(spark)}/staging") as staging_dir:
        yield lambda df: _materialize(df, f"{staging_dir}/{uuid.uuid4().hex}")


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory named ``prefix`` plus a random suffix, and delete it on exit."""
    temp_dir = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up shuffle files no longer needed."""
    spark = df.sparkSession
    with session_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        df.write.options(**STAGING_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(files.literal_path(path))


def small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run the Spark jobs of ``action`` concurrently across items; return results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
