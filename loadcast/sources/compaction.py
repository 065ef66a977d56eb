"""Small-file compaction and row deduplication for raw datasets.

New files are moved into their date partitions while still hidden from readers. A single write then
retires the old files and commits the new ones. Readers always see every row, and an interrupted run
leaves only retired files behind. Those are left for the storage lifecycle rules to delete.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    collect_set,
    count,
    substring_index,
)

from loadcast.session import own_folder
from loadcast.sources import files
from loadcast.sources.raw_zone import (
    DATE_PARTITION_COLUMNS,
    DatePartitionedDataset,
    repartition_by_output_file,
)

TARGET_FILE_BYTES = 128 << 20

_COMPACTED_PREFIX = "compacted-"


def compact(
    dataset: DatePartitionedDataset,
    target_file_bytes: int = TARGET_FILE_BYTES,
    order: tuple[str, ...] = (),
) -> int:
    """Rewrite the date partitions appended to since their last compaction and return their count.

    Each partition's file count is based on its size and never increases. As with appends, this
    must be the dataset's only writer.
    """
    spark = dataset.spark
    is_uncompacted = ~substring_index("object_path", "/", -1).startswith(
        _COMPACTED_PREFIX
    )
    # Safe to collect: there is at most one partition per calendar day.
    pending_partitions = (
        dataset.files()
        .groupBy("folder")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            collect_set("write_id").alias("writes"),
            bool_or(is_uncompacted).alias("is_due"),
        )
        .filter("is_due")
        .collect()
    )
    if not pending_partitions:
        return 0

    files_per_day = {
        row.folder: min(math.ceil(row.bytes / target_file_bytes), row.files)
        for row in pending_partitions
    }
    deduped_df = repartition_by_output_file(
        dataset.read_folders(files_per_day).distinct(), files_per_day
    )
    new_write_ids = {folder: str(uuid.uuid4()) for folder in files_per_day}
    retired_write_ids = set(
        dataset.retired_files().agg(collect_set("write_id")).first()[0]
    )

    with own_folder(spark, f"{dataset.path}/_compacting") as staging_dir:
        sorted_df = deduped_df.sortWithinPartitions(
            *DATE_PARTITION_COLUMNS, *map(asc_nulls_last, order)
        )
        sorted_df.write.parquet(staging_dir, "append", list(DATE_PARTITION_COLUMNS))
        dataset.set_retired(retired_write_ids.union(new_write_ids.values()))
        for folder, write_id in new_write_ids.items():
            for index, name in enumerate(
                files.list_names(spark, f"{staging_dir}/{folder}")
            ):
                dest_path = f"{dataset.path}/{folder}/{_COMPACTED_PREFIX}{index:05d}-{write_id}.parquet"
                files.rename(spark, f"{staging_dir}/{folder}/{name}", dest_path)
    dataset.set_retired(
        retired_write_ids.union(*(row.writes for row in pending_partitions))
    )
    return len(pending_partitions)
