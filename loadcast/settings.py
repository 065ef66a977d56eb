"""Tuning options for the library. Each is a Spark config property, and none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from loadcast.session import is_local_mode


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden in the session config."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.loadcast.broadcastBytes", 64 << 20)

# Minimum rows per block when splitting a long series or a large raw-zone date partition.
MIN_BLOCK_ROWS = Setting("spark.loadcast.minBlockRows", 100_000)

# Maximum series length for computing quantiles by sorting in a single task.
IN_MEMORY_QUANTILE_ROWS = Setting("spark.loadcast.inMemoryQuantileRows", 50_000)

# Maximum input size per streaming micro-batch.
STREAM_BATCH_BYTES = Setting("spark.loadcast.streamBatchBytes", 32 << 30)

# Micro-batch trigger interval. If 0, the stream stops after processing all available data.
TRIGGER_SECONDS = Setting("spark.loadcast.triggerSeconds", 0)

# Number of models fitted in parallel. Each fit caches its own binned copy of the training rows.
PARALLEL_FITS = Setting("spark.loadcast.parallelFits", 6)

# Maximum training rows cached across parallel fits. A random forest caches about 35 bytes per row.
# The boosted models for all folds share their passes over the data and count as one fit.
PARALLEL_FIT_ROWS = Setting("spark.loadcast.parallelFitRows", 10_000_000)

# Maximum number of parts a keyed table can accumulate before compaction.
MAX_TABLE_PARTS = Setting("spark.loadcast.maxTableParts", 32)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution can't resize.

    Uses the session config if set. Otherwise, local mode uses its core count, not Spark's 200.
    """
    shuffle_key = "spark.sql.shuffle.partitions"
    adaptive_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured = spark.conf.get(adaptive_key, None) or spark.conf.get(shuffle_key, None)
    if configured is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured or spark.conf.get(shuffle_key))
