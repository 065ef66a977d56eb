"""Test column functions on boundary values and subtly malformed input."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from loadcast.functions import calendar, energy, parsing, times, weather
from loadcast.functions.messages import decode_messages, encode_messages, null_members
from loadcast.functions.metrics import RegressionMetrics, sample_std
from loadcast.session import small_table
from tests.support import records


def evaluate_on_executors(spark, function, inputs, sql_type="STRING") -> dict:
    """Map each input to the result of ``function``, evaluated by executors, not the optimiser."""
    df = small_table(
        spark, [(value,) for value in inputs], f"x {sql_type}"
    ).repartition(1)
    return {
        row["x"]: row["y"] for row in records(df.withColumn("y", function(col("x"))))
    }


def active_flag_names(flags: dict):
    return concat_ws(" ", *(when(value == 1, name) for name, value in flags.items()))


def test_number_parsing_is_strict(spark):
    valid_cases = {"12": 12, " 12 ": 12, "-1.5e2": -150, "+.5": 0.5, "3.": 3}
    invalid_inputs = [
        "12d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "1,204",
        "0x1f",
        ".",
        "",
        "1\n",
        None,
    ]
    invalid_cases = dict.fromkeys(invalid_inputs)
    assert (
        evaluate_on_executors(spark, parsing.number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_integer_parsing_rejects_fractions_and_overflow(spark):
    expected = {
        "2.0": 2,
        "-3": -3,
        "1e1": 10,
        "2.5": None,
        "3000000000": None,
        "x": None,
    }
    assert evaluate_on_executors(spark, parsing.whole_number, expected) == expected


def test_date_parsing_rejects_invalid_dates_and_extra_characters(spark):
    invalid_inputs = [
        "2024-02-30",
        "2024-06-01T00:00:00",
        " 2024-06-01",
        "01-JUN-2024",
        "2024",
        "0000-01-01",
    ]
    expected = {
        "2024-06-02": date(2024, 6, 2),
        "2024-6-1": None,
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate_on_executors(spark, parsing.calendar_date, expected) == expected
    lenient = evaluate_on_executors(
        spark, lambda text: parsing.calendar_date(text, padded=False), expected
    )
    assert lenient == expected | {"2024-6-1": date(2024, 6, 1)}


def test_iso_timestamps_are_converted_to_utc(either):
    expected = {
        "2024-06-01": datetime(2024, 6, 1),
        "2024-06-01T00:30Z": datetime(2024, 6, 1, 0, 30),
        "2024-03-31 01:30": datetime(2024, 3, 31, 1, 30),
        "2024-06-01T00:30:05+01:00": datetime(2024, 5, 31, 23, 30, 5),
        "2024-06-01T00:30-00:45": datetime(2024, 6, 1, 1, 15),
        "2024-06-01T23:59:59.9999999": datetime(2024, 6, 1, 23, 59, 59, 999_999),
        **dict.fromkeys(["2024-06-01T24:00", "2024-06-01T10:00:60"]),
        **dict.fromkeys(["2024-06-01Z", "2024-06-01T10"]),
        **dict.fromkeys(
            ["2024-06-01T10:00+0100", "2024-06-01T10:00 UTC", "now", "", None]
        ),
    }
    assert evaluate_on_executors(either, parsing.iso_timestamp, expected) == expected


def test_json_validation_checks_entire_payload(spark):
    # The malformed payloads are synthetic.
    expected = {
        **dict.fromkeys(
            ['{"a": 1}', ' {"a": null, "b": [2]}\n', '{"a": "text"}'], True
        ),
        **dict.fromkeys(
            ['{"a": 1', '{"a": 1} x', '{"a": 1},{"a": 2}', "{'a': 1}"], False
        ),
        **dict.fromkeys(['{"a": NaN}', '{"a": 1,}', "<html>", " ", "", None], False),
    }
    df = small_table(spark, [(body,) for body in expected], "body STRING")
    parsed_df = parsing.with_parsed_json(
        df, "body", "a DOUBLE", value="value", valid="valid"
    )
    assert dict(parsed_df.select("body", "valid").collect()) == expected


def test_csv_fields_are_unquoted_but_not_trimmed(spark):
    expected = {
        "a, b,": ["a", " b", ""],
        '"1,204",2': ["1,204", "2"],
        '"say ""hi""",,""': ['say "hi"', "", ""],
        f'"{"long " * 20_000}"': ["long " * 20_000],
    }
    assert evaluate_on_executors(spark, parsing.csv_fields, expected) == expected


def test_settlement_periods_follow_dst_only_with_time_zone(either):
    spring = date(2024, 3, 31)
    summer = date(2024, 6, 1)
    autumn = date(2024, 10, 27)
    period_counts = {spring: 46, summer: 48, autumn: 50}
    assert (
        evaluate_on_executors(either, times.periods_in_day, period_counts, "DATE")
        == period_counts
    )

    def get_period_starts(zone):
        period_start = partial(times.period_start, lit(autumn), zone=zone)
        return evaluate_on_executors(either, period_start, [1, 49, None], "INT")

    assert get_period_starts(None) == {
        1: datetime(2024, 10, 27),
        49: datetime(2024, 10, 28),
        None: None,
    }
    assert get_period_starts("Europe/London") == {
        1: datetime(2024, 10, 26, 23),
        49: datetime(2024, 10, 27, 23),
        None: None,
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.report_time, "2024-03-31 01:45:09"),
        (times.message_time, "2024-03-31 01:45:09.250000"),
        (times.run_stamp, "20240331_014509"),
        (times.floor_minutes, datetime(2024, 3, 31, 1, 30)),
        (times.epoch_micros, 1_711_849_509_250_000),
    ],
)
def test_timestamp_in_dst_gap_is_not_shifted(strained, function, expected):
    ts = datetime(2024, 3, 31, 1, 45, 9, 250_000)
    assert evaluate_on_executors(strained, function, [ts], "TIMESTAMP_NTZ") == {
        ts: expected
    }


def test_calendar_parts_use_iso_weeks_with_monday_as_zero(spark):
    parts = calendar.calendar_parts(
        times.timestamp_literal(datetime(2024, 12, 30, 23, 59))
    )
    row = spark.range(1).withColumns(parts).first()
    assert (row.year, row.week_of_year, row.day_of_week, row.day_of_year) == (
        2024,
        1,
        0,
        365,
    )


def test_weekday_daypart_bounds_are_inclusive(spark):
    expected = {
        6: "is_night",
        9: "is_business_hours is_peak_morning",
        17: "is_business_hours is_peak_evening",
        21: "",
        22: "is_night",
        None: "",
    }

    def get_weekday_flags(hour):
        return active_flag_names(calendar.daypart_flags(hour, lit(0)))

    flags = evaluate_on_executors(spark, get_weekday_flags, expected, "INT")
    assert flags == expected


def test_weather_flags_are_not_set_at_thresholds_or_for_nulls(spark):
    rows = [(0, 30, 1000, 2), (30, 80, 1020, 15), (None,) * 4, (-1, 81, 999, 16)]
    weather_df = small_table(
        spark, rows, ", ".join(f"{name} DOUBLE" for name in weather.MEASURES)
    )
    flags = weather_df.select(
        active_flag_names(weather.weather_flags(weather_df.columns))
    ).collect()
    extreme_flags = "temp_extreme_cold wind_strong humidity_high pressure_low"
    assert [names for (names,) in flags] == ["", "", "", extreme_flags]


def test_weather_indices_require_only_their_own_inputs(spark):
    rows = [(2, 80, 12), (32, 45, 3), (10, None, None), (9, 50, None), (None, 1, 1)]
    weather_df = small_table(
        spark, rows, "temperature DOUBLE, humidity DOUBLE, wind_speed DOUBLE"
    )
    indices = weather.weather_indices(weather_df.columns)
    assert list(indices) == ["hdd", "cdd", "heat_index", "wind_chill"]
    assert weather_df.select(*indices.values()).collect() == [
        (16, 0, 2.3, -4),
        (0, 10, 31.2, 32),
        (8, 0, None, 10),
        (9, 0, 9, None),
        (None,) * 4,
    ]
    assert list(weather.weather_indices(["temperature"])) == ["hdd", "cdd"]


def test_carbon_band_lower_bounds_are_inclusive(spark):
    expected = {
        199.0: "low",
        200.0: "medium",
        299.0: "medium",
        300.0: "high",
        None: None,
    }
    assert (
        evaluate_on_executors(spark, energy.intensity_band, expected, "DOUBLE")
        == expected
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1, 1), (2, 2), (3, 5), (9, None), (None, 9)],
            (3, 2 / 3, math.sqrt(4 / 3), -1),
        ),
        ([(0.1, 0.1)] * 3, (3, 0, 0, 1)),
        ([(0.1, 1.1)] * 3, (3, 1, 1, 0)),
        ([(1, 3)], (1, 2, 2, None)),
        ([(None, 3)], (0, None, None, None)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    metrics = RegressionMetrics("actual", "predicted")
    df = small_table(spark, pairs, "actual DOUBLE, predicted DOUBLE")
    result = df.agg(metrics.pair_count, metrics.mae, metrics.rmse, metrics.r2).first()
    assert tuple(result) == pytest.approx(expected)


def test_sample_std_of_constant_column_is_zero_across_partitions(spark):
    assert (
        spark.range(1000, numPartitions=7).agg(sample_std(lit(1e9 / 3))).first()[0] == 0
    )


def test_messages_encode_explicit_nulls_and_preserve_text(spark):
    text = ' "quoted"\r\n\\ é \U0001f326 '
    schema = "text STRING, absent DOUBLE, broken DOUBLE"
    row = (text, None, math.nan, datetime(2024, 6, 1))
    df = small_table(spark, [row], f"{schema}, ts TIMESTAMP_NTZ")
    messages = encode_messages(df, lit("key"))
    decoded = decode_messages(messages, schema).first()
    assert json.loads(decoded.message) == {
        "text": text,
        "absent": None,
        "broken": None,
        "ts": "2024-06-01 00:00:00",
    }
    assert (decoded.partition_key, decoded.text, decoded.broken) == ("key", text, None)
    assert messages.select(null_members(col("message"))).first()[0] == 2
