"""DataFrame helpers for keying documents and passing size-limited batches of rows to NumPy."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from loadcast.functions.values import quoted
from loadcast.llm.arrays import bounded_slices
from loadcast.settings import get_shuffle_partitions

# Composite key used to identify and sort documents.
DOCUMENT_KEY = ["ordinal", "digest"]
MAX_ORDINAL = (1 << 63) - 1

# monotonically_increasing_id stores the row number within a partition in this many low bits.
ROW_ID_BITS = 33

# Keep batches small: intermediate arrays can be up to 50 times the size of the input text.
SLICE_BYTES = 1 << 19
ARROW_BATCH_BYTES = 4 << 20

Columns = Mapping[str, Any]


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def ordinal() -> Column:
    """Return ``doc_id`` as a non-null join and sort key. Null ids sort last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ORDINAL)).alias("ordinal")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text``, nesting other columns in ``rest`` to avoid collisions."""
    other_columns = [
        col(quoted(name)) for name in docs.columns if name.lower() != "text"
    ]
    return docs.select(
        ordinal(),
        xxhash64(to_utf8_bytes()).alias("digest"),
        col("text").cast("string").alias("text"),
        F.struct(*other_columns).alias("rest"),
    )


def unpack_documents(
    packed_df: DataFrame, docs: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Restore the columns of ``docs`` from the ``rest`` struct and add the ``results`` columns."""
    packed_fields = {
        name: col("rest")[name] for name in packed_df.schema["rest"].dataType.names
    }
    input_columns = {
        name.lower(): packed_fields.get(name, col("text")).alias(name)
        for name in docs.columns
    }
    result_columns = {name: value.alias(name) for name, value in results.items()}
    return packed_df.select(*{**input_columns, **result_columns}.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns, replacing existing columns of the same name."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_name, struct)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def batch_udf(function: Callable[..., Any], result_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``function`` on size-limited slices of its Arrow input arrays.

    Slices are sized by the first argument, which must be a string, binary or list array.
    """
    _limit_arrow_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def cast_result(values):
        if isinstance(values, pa.Array):
            return values.cast(arrow_type)
        return pa.array(values, arrow_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        sliced_args = (
            [column[rows] for column in columns]
            for rows in slice_by_size(columns[0], SLICE_BYTES)
        )
        return pa.concat_arrays(
            [cast_result([]), *(cast_result(function(*args)) for args in sliced_args)]
        )

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into filters and evaluate it twice.
    return arrow_udf(apply_in_slices, spark_type).asNondeterministic()


def slice_by_size(column: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into slices of at most ``limit`` bytes or list elements, or one oversized row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return bounded_slices(length_fn(column).fill_null(0).to_numpy(), limit)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's record batches. It must yield name-to-column mappings."""
    _limit_arrow_batches(df.sparkSession)
    to_table = table_builder(schema)

    def process_partition(batches):
        for columns in function(batches):
            yield from to_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def flat_map(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, but call ``function`` once per record batch."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(function, batches)), schema
    )


def map_groups(
    df: DataFrame,
    key: Column,
    min_batches: float,
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Bucket rows by integer key into at least ``min_batches`` batches and apply ``function`` to each.

    Rows with the same key share a batch, so many small groups need only a few Python calls.
    """
    _limit_arrow_batches(df.sparkSession)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    to_table = table_builder(schema)
    batch_id = pmod(
        key, lit(num_partitions * max(math.ceil(min_batches / num_partitions), 1))
    )
    bucketed = df.withColumns(
        {"_batch": batch_id, "_task": (batch_id % num_partitions).cast("int")}
    )
    groups = bucketed.repartitionById(num_partitions, "_task").groupBy(
        "_task", "_batch"
    )
    return groups.applyInArrow(lambda table: to_table(function(table)), schema)


def table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a converter from name-to-column mappings to Arrow tables with this exact Spark schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return (
        lambda columns: pa.table(dict(columns))
        .select(arrow_schema.names)
        .cast(arrow_schema)
    )


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Spark's default suits narrow rows, but uses hundreds of megabytes per task on document text.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(ARROW_BATCH_BYTES))
