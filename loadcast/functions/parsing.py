"""Strict parsers for numbers, dates, timestamps, JSON and CSV in string columns.

Spark's casts are too permissive for feed data (``'12d'`` becomes 12.0, ``'2024'`` becomes a date),
so each parser validates the format first. Invalid input returns null and never raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    rint,
    size,
    split,
    substring,
    timestamp_micros,
    transform,
    try_parse_json,
    when,
)

from loadcast.functions.times import as_utc

DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
PADDED_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
UNPADDED_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"
ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
# Matches one CSV field and its trailing comma: quoted (with inner quotes doubled) or unquoted.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def whole_number(text: Column) -> Column:
    """Parse a :func:`number` with no fractional part as INT (``'2.0'`` becomes 2)."""
    value = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_PATTERN) & (value == rint(value)), value.try_cast("int")
    )


def calendar_date(text: Column, *, padded: bool = True) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. With ``padded=False``, also accept ``'2024-6-1'``."""
    return when(
        text.rlike(PADDED_DATE_PATTERN if padded else UNPADDED_DATE_PATTERN),
        text.try_cast("date"),
    )


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as TIMESTAMP_NTZ, converting any offset to UTC."""
    local_ts = regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    suffix = substring(text, -6, 6)
    offset = when(
        suffix.rlike(r"\A[+-]\d\d:"), suffix.try_cast("interval hour to minute")
    )
    return local_ts - coalesce(offset, expr("INTERVAL '0:0' HOUR TO MINUTE"))


def convert_type(value: Column, source_type: str, target_type: str) -> Column:
    """Cast ``value`` between SQL types, using the strict parsers for strings where applicable.

    A BIGINT cast to TIMESTAMP_NTZ is treated as epoch nanoseconds, which is how Spark reads
    Parquet nanosecond timestamps.
    """
    if source_type == target_type:
        return value
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return as_utc(value)
    if (source_type, target_type) == ("bigint", "timestamp_ntz"):
        return as_utc(timestamp_micros(call_function("div", value, lit(1_000))))
    parsers = {"double": number, "date": calendar_date, "timestamp_ntz": iso_timestamp}
    if source_type == "string" and target_type in parsers:
        return parsers[target_type](value)
    return value.try_cast(target_type)


def with_parsed_json(
    df: DataFrame, text: str, schema: str, *, value: str, valid: str
) -> DataFrame:
    """Parse the JSON column ``text`` into a struct column ``value`` and a boolean column ``valid``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an envelope whose last field is only reached if the text is one complete JSON value.
    """
    envelope = concat(lit('{"items":['), col(text), lit('],"closed":true}'))
    envelope_schema = f"items ARRAY<STRUCT<{schema}>>, closed BOOLEAN, damaged STRING"
    parsed = col(value)
    # The corrupt record column ("damaged") is also set for valid JSON with a field type mismatch.
    is_well_formed = parsed["damaged"].isNull() | try_parse_json(envelope).isNotNull()
    is_valid = parsed["closed"] & (size(parsed["items"]) == 1) & is_well_formed
    return df.withColumn(
        value, from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    ).withColumns(
        {
            valid: coalesce(is_valid, lit(False)),
            value: when(is_valid, get(parsed["items"], 0)),
        }
    )


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines."""
    return array_remove(split(text, r"\r?\n"), "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def count_csv_fields(line: Column) -> Column:
    """Count the :func:`csv_fields` in a line, using the regex only if the line contains quotes."""
    field_count = regexp_count(concat(line, lit(",")), lit(CSV_FIELD_PATTERN))
    return when(line.contains('"'), field_count).otherwise(occurrences(line, ",") + 1)


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII ``character`` in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))
