"""Lookup joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from loadcast.functions.values import any_null, quoted
from loadcast.session import checkpointed, staged
from loadcast.settings import BROADCAST_BYTES, get_shuffle_partitions

HOT_KEY_SAMPLE_ONE_IN = 100

# Each salt gets a quarter of a task's rows, which limits skew when two hash to the same partition.
SALTS_PER_TASK = 4

_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, StructType, ArrayType, MapType)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys``; ``how`` is left, inner, left_semi or left_anti.

    The lookup is materialized once and its size measured. A small lookup is broadcast to avoid
    shuffling ``df``; a large one uses :func:`salted_join`. If ``keys`` is empty, the lookup must
    have at most one row, whose columns are added to every row of ``df``.
    """
    if not keys:
        lookup_row = lookup.select(struct(*lookup.columns)).scalar()
        return (
            df.withColumn("_lookup", lookup_row)
            .select("*", "_lookup.*")
            .drop("_lookup")
        )

    lookup = checkpointed(lookup)
    if _size_in_bytes(lookup) <= BROADCAST_BYTES.of(df.sparkSession):
        joined_df = df.join(broadcast(lookup), list(keys), how)
    else:
        joined_df = salted_join(df, lookup, keys, how, skewed_like=skewed_like)
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*df.columns, *joined_df.columns]))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its frequency.

    Key frequencies are estimated from a sample of ``df``, or of ``skewed_like`` if given, which
    should have a similar key distribution and be cheaper to compute.
    """
    keys = list(keys)
    hot_keys_df = _find_hot_keys(df if skewed_like is None else skewed_like, keys)
    num_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(*map(quoted, df.columns))
    # Rows with a null join key never match, so they can go to any partition.
    salt = when(any_null(keys), row_hash).otherwise(pmod(row_hash, num_salts))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = lookup.join(hot_keys_df, keys, "left").withColumn(
        "_salt", all_salts
    )
    # Force a sort-merge join so that Spark doesn't broadcast the lookup on a low size estimate.
    salted_lookup_df = replicated_df.drop("_salts").hint("merge")
    return (
        salted_df.drop("_salts")
        .join(salted_lookup_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` in Spark's row format."""
    fixed_size = count("*") * (8 * len(df.columns) + 8)
    variable_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    variable_sizes = (
        F.sum(_variable_length_bytes(col(quoted(f.name)), f.dataType))
        for f in variable_fields
    )
    return sum(size or 0 for size in df.agg(fixed_size, *variable_sizes).first())


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size beyond its fixed 8-byte slot, recursing into nested types."""
    size = lit(0)
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(data_type, StructType):
        size = sum(
            (8 + _variable_length_bytes(value[f.name], f.dataType) for f in data_type),
            lit(8),
        )
    elif isinstance(data_type, ArrayType):
        item_sizes = transform(
            value, lambda item: 8 + _variable_length_bytes(item, data_type.elementType)
        )
        size = aggregate(item_sizes, lit(16).cast("long"), lambda acc, x: acc + x)
    elif isinstance(data_type, MapType):
        keys_size = _variable_length_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        size = keys_size + _variable_length_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return coalesce(size, lit(0)).cast("long")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need multiple salts, with the salt count in ``_salts``.

    There can be at most a few such keys per task, so the result is safe to broadcast.
    """
    sample = df.filter(pmod(xxhash64("*"), lit(HOT_KEY_SAMPLE_ONE_IN)) == 0)
    counts_df = sample.groupBy(*keys).agg(count("*").alias("_rows"))
    row_fraction = col("_rows") / counts_df.agg(F.sum("_rows")).scalar()
    num_salts = ceil(
        row_fraction * SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    hot_keys_df = counts_df.select(*keys, num_salts.alias("_salts")).filter(
        col("_salts") > 1
    )
    return broadcast(staged(hot_keys_df))
