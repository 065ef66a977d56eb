"""JSON message serialization and deserialization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnull,
    map_values,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from loadcast.functions.times import message_time
from loadcast.functions.values import columns_of_type, replace_nan_with_null


def encode_messages(
    df: DataFrame,
    partition_key: Column,
    *,
    members: Mapping[str, str] | None = None,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Serialize each row to a ``partition_key`` and a JSON ``message``.

    ``members`` maps JSON field names to columns and defaults to all columns. Columns listed in
    ``beside`` are passed through. Null and NaN are written as an explicit ``null`` so that
    consumers can distinguish a missing value from a missing field.
    """
    ts_columns = columns_of_type(df, "timestamp_ntz", "timestamp")
    fields = [
        (message_time(col(column)) if column in ts_columns else col(column)).alias(
            field_name
        )
        for field_name, column in (members or dict(zip(df.columns, df.columns))).items()
    ]
    message = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return replace_nan_with_null(df).select(
        *beside, partition_key.alias("partition_key"), message.alias("message")
    )


def decode_messages(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse the JSON ``message`` column and append the fields in ``schema`` as columns."""
    decoded_df = df.withColumn("_members", from_json("message", schema))
    return decoded_df.select(*df.columns, "_members.*")


def null_members(message: Column) -> Column:
    """Count the ``null`` fields in a JSON object."""
    values = map_values(from_json(message, "MAP<STRING, STRING>"))
    return size(F.filter(values, isnull))
