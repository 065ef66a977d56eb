"""Parse landed responses from the demand, balancing, weather and carbon feeds into typed records.

A page yields records only if its status is 200 and its entire body is valid JSON. Each page is
parsed independently, so parsing requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    explode,
    get,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform_values,
    when,
)

from loadcast.functions.parsing import (
    calendar_date,
    iso_timestamp,
    number,
    whole_number,
    with_parsed_json,
)
from loadcast.functions.times import period_start
from loadcast.operators.lookup import join_lookup

HTTP_OK = 200
DEMAND_MEASURES = ("ND", "TSD", "ENGLAND_WALES_DEMAND")
SETTLEMENT_FIELDS = ("SETTLEMENT_DATE", "SETTLEMENT_PERIOD")


def _demand_body_schema(measures: Sequence[str]) -> str:
    fields_ddl = ", ".join(f"{name} STRING" for name in (*SETTLEMENT_FIELDS, *measures))
    return f"result STRUCT<records ARRAY<STRUCT<{fields_ddl}>>>"


# The fields read from each feed. Numbers that may arrive as strings are read as strings.
BALANCING_BODY_SCHEMA = """
    data ARRAY<STRUCT<settlementDate STRING, settlementPeriod STRING, time STRING, value STRING>>"""
WEATHER_BODY_SCHEMA = """
    main STRUCT<temp DOUBLE, humidity DOUBLE, pressure DOUBLE>,
    wind STRUCT<speed DOUBLE, deg DOUBLE>,
    clouds STRUCT<`all` DOUBLE>,
    weather ARRAY<STRUCT<description STRING>>,
    visibility DOUBLE"""
CARBON_BODY_SCHEMA = """
    data ARRAY<STRUCT<
        `from` STRING,
        `to` STRING,
        intensity STRUCT<forecast DOUBLE, actual DOUBLE, index STRING>>>"""


@dataclass(frozen=True)
class Feed:
    """A feed and the columns that partition, sort and identify its records in the raw zone."""

    name: str
    day: str
    time: str
    key: tuple[str, ...] = ("page_id", "record_no")


DEMAND = Feed("demand", day="settlement_date", time="ts")
BALANCING = Feed("balancing", day="settlement_date", time="ts")
WEATHER = Feed("weather", day="ts", time="ts", key=("page_id",))
CARBON = Feed("carbon", day="datetime_from", time="datetime_from")
FEEDS = (DEMAND, BALANCING, WEATHER, CARBON)
WHOLE_DEMAND = Feed("whole_demand", day="settlement_date", time="ts")


def demand_records(
    pages: DataFrame,
    start: date = date.min,
    end: date = date.max,
    *,
    measures: Sequence[str] = DEMAND_MEASURES,
) -> DataFrame:
    """Parse the demand records dated ``start`` to ``end`` inclusive, with their page's fetch time.

    Each field in ``measures`` becomes a numeric column with a lower-case name.
    """
    parsed_df = _parse_bodies(pages, DEMAND, _demand_body_schema(measures))
    exploded_df = _explode_records(
        parsed_df, "result.records", ["series_id", "fetched_at"]
    )
    settlement_date = calendar_date(col("record.SETTLEMENT_DATE"), padded=False)
    typed_df = exploded_df.withColumns(
        {
            "settlement_date": settlement_date,
            "settlement_period": whole_number(col("record.SETTLEMENT_PERIOD")),
        }
    )
    in_range = col("settlement_date").between(start.isoformat(), end.isoformat())
    return typed_df.filter(in_range).select(
        "page_id",
        "record_no",
        "series_id",
        "settlement_date",
        "settlement_period",
        period_start(col("settlement_date"), col("settlement_period")).alias("ts"),
        *(
            number(col("record")[measure]).alias(measure.lower())
            for measure in measures
        ),
        "fetched_at",
    )


def whole_demand_records(pages: DataFrame) -> DataFrame:
    """Parse every demand record with a valid date, keeping its non-null fields in a ``fields`` map.

    Keys are the exact field names; for duplicate keys, the last occurrence is used. Each value is a
    struct that sets ``number`` for numbers and numeric strings, ``text`` for other strings, and
    ``json`` for anything else.
    """
    parsed_df = _parse_bodies(
        pages, DEMAND, "result STRUCT<records ARRAY<MAP<STRING, VARIANT>>>"
    )
    exploded_df = _explode_records(
        parsed_df, "result.records", ["series_id", "fetched_at"]
    )

    def should_keep_entry(entry: Column, index: Column) -> Column:
        later_keys = F.slice(map_keys("record"), index + 2, size("record"))
        is_null = entry["value"].isNull() | is_variant_null(entry["value"])
        return ~array_contains(later_keys, entry["key"]) & ~is_null

    def to_typed_struct(_key: Column, value: Column) -> Column:
        text = value.cast("string")
        is_string = schema_of_variant(value) == "STRING"
        return struct(
            number(text).alias("number"),
            when(is_string & number(text).isNull(), text).alias("text"),
            when(~is_string & number(text).isNull(), text).alias("json"),
        )

    raw_fields = map_from_entries(F.filter(map_entries("record"), should_keep_entry))
    typed_fields = transform_values(raw_fields, to_typed_struct)
    # Use explode so that the filter below is not pushed down, which would rebuild each map.
    fields_df = exploded_df.withColumn("fields", explode(array(typed_fields)))
    date_field, period_field = (col("fields")[name] for name in SETTLEMENT_FIELDS)
    typed_df = fields_df.drop("record", "_position").withColumns(
        {
            "settlement_date": calendar_date(date_field["text"], padded=False),
            "settlement_period": whole_number(period_field["number"].cast("string")),
        }
    )
    ts = period_start(col("settlement_date"), col("settlement_period"))
    return typed_df.dropna(subset="settlement_date").withColumn("ts", ts)


def with_numeric_fields(df: DataFrame, **fields: str) -> DataFrame:
    """Add a column to whole demand records for each named field, null if missing or non-numeric."""
    return df.withColumns(
        {col_name: col("fields")[field]["number"] for col_name, field in fields.items()}
    )


def balancing_records(pages: DataFrame) -> DataFrame:
    """Parse all balancing records, setting unparseable values to null."""
    return _explode_records(
        _parse_bodies(pages, BALANCING, BALANCING_BODY_SCHEMA), "data", ["series_id"]
    ).select(
        "page_id",
        "record_no",
        "series_id",
        calendar_date(col("record.settlementDate")).alias("settlement_date"),
        whole_number(col("record.settlementPeriod")).alias("settlement_period"),
        iso_timestamp(col("record.time")).alias("ts"),
        number(col("record.value")).alias("demand_mw"),
    )


def weather_records(pages: DataFrame, cities: DataFrame) -> DataFrame:
    """Parse one observation per complete response for a known city; optional measures default to 0."""
    body = col("_body")

    def zero_if_null(value: Column) -> Column:
        return coalesce(value, lit(0.0))

    measures = {
        "temperature_c": body["main"]["temp"],
        "humidity_percent": body["main"]["humidity"],
        "pressure_hpa": body["main"]["pressure"],
        "wind_speed_ms": zero_if_null(body["wind"]["speed"]),
        "wind_direction_deg": zero_if_null(body["wind"]["deg"]),
        "cloud_cover_percent": zero_if_null(body["clouds"]["all"]),
        "weather_description": _description(body),
        "visibility_m": zero_if_null(body["visibility"]),
    }
    # Drop incomplete bodies with inline, because a filter would parse each body again.
    observation = array(
        struct(*(value.alias(name) for name, value in measures.items()))
    )
    observations_df = _parse_bodies(pages, WEATHER, WEATHER_BODY_SCHEMA).select(
        "page_id",
        "city_id",
        col("fetched_at").alias("ts"),
        inline(when(_is_complete_weather(body), observation)),
    )
    enriched_df = join_lookup(observations_df, cities, ["city_id"], "inner")
    return enriched_df.select(
        "page_id", "city_id", "ts", "city", "latitude", "longitude", *measures
    )


def carbon_records(pages: DataFrame) -> DataFrame:
    """Parse all carbon-intensity intervals, setting unparseable values to null."""
    intensity = col("record.intensity")
    return _explode_records(
        _parse_bodies(pages, CARBON, CARBON_BODY_SCHEMA), "data", ["city_id"]
    ).select(
        "page_id",
        "record_no",
        "city_id",
        iso_timestamp(col("record.from")).alias("datetime_from"),
        iso_timestamp(col("record.to")).alias("datetime_to"),
        *(
            intensity[name].alias(f"carbon_intensity_{name}")
            for name in ("forecast", "actual", "index")
        ),
    )


def validate_pages(pages: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a ``verdict`` ('ok' or the rejection reason) and a ``record_count`` to each page."""
    combined_schema = f"result STRUCT<records ARRAY<STRING>>, data ARRAY<STRING>, {WEATHER_BODY_SCHEMA}"
    known_cities_df = cities.select("city_id", lit(True).alias("_listed")).distinct()
    parsed_df = with_parsed_json(
        join_lookup(pages, known_cities_df, ["city_id"]),
        "body",
        combined_schema,
        value="_body",
        valid="_valid",
    )

    feed, body = col("feed"), col("_body")
    is_weather = feed == WEATHER.name
    records = when(feed == DEMAND.name, body["result"]["records"]).otherwise(
        body["data"]
    )
    parsed_count = when(is_weather, 1).otherwise(coalesce(array_size(records), lit(0)))
    verdict = (
        when(~feed.isin([known_feed.name for known_feed in FEEDS]), "unknown_feed")
        .when(~col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(~col("_valid"), "bad_json")
        .when(parsed_count == 0, "no_records")
        .when(is_weather & ~_is_complete_weather(body), "incomplete")
        .when(is_weather & isnull("_listed"), "unknown_city")
        .otherwise("ok")
    )
    record_count = when(verdict == "ok", parsed_count).otherwise(0)
    validated_df = parsed_df.withColumns(
        {"verdict": verdict, "record_count": record_count}
    )
    return validated_df.drop("_listed", "_body", "_valid")


def _parse_bodies(pages: DataFrame, feed: Feed, schema: str) -> DataFrame:
    successful_df = pages.filter(
        (col("feed") == feed.name) & (col("http_status") == HTTP_OK)
    )
    return with_parsed_json(
        successful_df, "body", schema, value="_body", valid="_valid"
    )


def _explode_records(
    parsed_df: DataFrame, array_path: str, keep_cols: Sequence[str]
) -> DataFrame:
    explode_expr = posexplode(f"_body.{array_path}").alias("_position", "record")
    return parsed_df.select("page_id", *keep_cols, explode_expr).withColumn(
        "record_no", col("_position") + 1
    )


def _description(body: Column) -> Column:
    return get(body["weather"], 0)["description"]


def _is_complete_weather(body: Column) -> Column:
    main = body["main"]
    return (
        main["temp"].isNotNull()
        & main["humidity"].isNotNull()
        & main["pressure"].isNotNull()
        & _description(body).isNotNull()
    )
