"""Parse uploaded CSV files. Each row of ``csv_uploads`` holds a whole file with its own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from loadcast.functions.parsing import csv_fields, iso_timestamp, number, split_lines
from loadcast.operators.roles import (
    DEMAND_COLUMN_ALIASES,
    TIME_COLUMN_ALIASES,
    WEATHER_COLUMN_ALIASES,
    synthetic_time,
)

DEMAND_FOLDER = "energy_sample"
WEATHER_FOLDER = "weather_archive"
OWNER_KEYS = ("folder", "series_id", "city_id")


def parse_valid_files(uploads: DataFrame) -> DataFrame:
    """Parse each ``.csv`` upload into a ``header`` and data ``lines``, split into fields.

    A file is treated as malformed and dropped if any line has more fields than its header.
    """
    parsed = uploads.filter(col("file_name").endswith(".csv")).select(
        "upload_id",
        *OWNER_KEYS,
        transform(split_lines(col("file_text")), csv_fields).alias("_all"),
    )
    all_lines = col("_all")
    header = get(all_lines, 0)
    is_valid = array_max(transform(all_lines, array_size)) <= array_size(header)
    lines = F.slice(all_lines, 2, array_size(all_lines))
    # Drop malformed files with a generator (inline), because a filter would parse each file again.
    content = array(struct(header.alias("header"), lines.alias("lines")))
    return parsed.select("upload_id", *OWNER_KEYS, inline(when(is_valid, content)))


def demand_lines(uploads: DataFrame) -> DataFrame:
    """Return the data lines of the demand uploads, resolving time and demand by column name."""
    files = parse_valid_files(uploads.filter(col("folder") == DEMAND_FOLDER))
    lines = _explode_lines(
        files, {"time": TIME_COLUMN_ALIASES, "demand": DEMAND_COLUMN_ALIASES}
    )
    time_column_missing = isnull("time_column")
    return lines.select(
        "upload_id",
        "line_no",
        "series_id",
        "time_column",
        "demand_column",
        when(time_column_missing, synthetic_time(col("line_no") - 1))
        .otherwise(iso_timestamp(_field("time")))
        .alias("ts"),
        number(_field("demand")).alias("demand_current"),
    )


def weather_lines(uploads: DataFrame) -> DataFrame:
    """Return the data lines of the weather uploads, resolving the four measures by column name."""
    files = parse_valid_files(uploads.filter(col("folder") == WEATHER_FOLDER))
    measures = (
        number(_field(measure)).alias(measure) for measure in WEATHER_COLUMN_ALIASES
    )
    return _explode_lines(files, WEATHER_COLUMN_ALIASES).select(
        "upload_id", "line_no", "city_id", *measures
    )


def profile_columns(uploads: DataFrame) -> DataFrame:
    """Union each owner's files by column name; count distinct lines and values per column."""
    header = col("header")

    def normalize_line(fields: Column) -> Column:
        """Return a line's non-empty (name, value) pairs, sorted so column order doesn't matter."""
        cells = zip_with(header, fields, lambda name, value: array(name, value))
        return sort_array(F.filter(cells, lambda cell: cell[1] != ""))

    # Explode headers together with data lines so that each file is parsed only once. Headers keep
    # their upload_id and are counted per file, whereas identical data lines are deduplicated.
    lines = parse_valid_files(uploads).select(
        *OWNER_KEYS, "upload_id", header, posexplode(concat(array(header), "lines"))
    )
    distinct_lines = lines.select(
        *OWNER_KEYS,
        when(col("pos") == 0, col("upload_id")).alias("_header_of"),
        normalize_line(col("col")).alias("_cells"),
    ).distinct()

    # Also count every line under a null column name to get the owner's total record count.
    names = array_append(
        transform("_cells", lambda cell: cell[0]), lit(None).cast("string")
    )
    counts = (
        distinct_lines.select(
            *OWNER_KEYS, "_header_of", explode(names).alias("column_name")
        )
        .groupBy(*OWNER_KEYS, "column_name")
        .agg(
            count("_header_of").alias("file_count"),
            count_if(isnull("_header_of")).alias("filled_count"),
        )
    )
    record_count = F.max("filled_count").over(Window.partitionBy(*OWNER_KEYS))
    return counts.select(
        *OWNER_KEYS,
        "column_name",
        "file_count",
        record_count.alias("record_count"),
        "filled_count",
    ).filter(isnotnull("column_name"))


def _explode_lines(
    files: DataFrame, aliases_by_role: dict[str, Sequence[str]]
) -> DataFrame:
    """Explode files into one row per data line, resolving each role's column once per file."""
    role_columns = {}
    for role, aliases in aliases_by_role.items():
        name = get(array_intersect(lit(list(aliases)), "header"), 0)
        position = array_position("header", name).cast("int")
        role_columns |= {f"{role}_column": name, f"_{role}_at": position}
    exploded = files.withColumns(role_columns).select(
        "upload_id",
        *OWNER_KEYS,
        *role_columns,
        posexplode("lines").alias("_index", "_fields"),
    )
    return exploded.withColumn("line_no", col("_index") + 1)


def _field(role: str) -> Column:
    return try_element_at("_fields", f"_{role}_at")
