"""Test lookup joins, temporal joins and holiday calendars."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from loadcast.operators import enrich
from loadcast.operators.holidays import bank_holidays, with_days_to_holiday
from loadcast.operators.lookup import join_lookup
from loadcast.operators.time_joins import AsOfSide, asof_join, interval_coverage
from loadcast.operators.timeline import Timeline
from loadcast.session import session_settings, small_table
from loadcast.settings import BROADCAST_BYTES
from tests.support import assert_same_rows, physical_plan, rows_per_task

# Timestamps span the Unix epoch to cover both negative and positive epoch microseconds.
START = datetime(1969, 12, 31)
PROBE_SCHEMA = "probe BIGINT, city BIGINT, ts TIMESTAMP_NTZ"


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def skewed_rows_and_lookup(spark):
    """Build a skewed DataFrame (one third hot key, one third null keys) and a lookup table."""
    row_id = col("id")
    join_key = when(row_id % 3 == 0, 5).when(row_id % 3 == 1, row_id % 50)
    lookup_df = spark.range(30).select(
        row_id.alias("key"), row_id.cast("string").alias("name")
    )
    return spark.range(30_000).withColumn("key", join_key), lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(either, how):
    df, lookup_df = skewed_rows_and_lookup(either)
    joined = join_lookup(df, lookup_df, ["key"], how)
    assert joined.columns[:2] == df.columns
    assert_same_rows(joined, df.join(lookup_df, "key", how).select(joined.columns))


def test_small_lookup_join_avoids_shuffle(spark):
    assert "hashpartitioning" not in physical_plan(
        join_lookup(*skewed_rows_and_lookup(spark), ["key"])
    )


def test_large_lookup_join_balances_hot_and_null_keys_across_partitions(strained):
    with session_settings(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = rows_per_task(
            join_lookup(*skewed_rows_and_lookup(strained), ["key"])
        )
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("tolerance", [None, timedelta(minutes=20)])
def test_asof_join_matches_brute_force(either, tolerance):
    rng = random.Random(5)

    def generate_events(count: int) -> list[tuple]:
        timestamps = [
            at_minute(rng.choice([1440, rng.randrange(0, 3000, 5)]))
            for _ in range(count)
        ]
        return [
            (n, rng.choice([1, 1, 1, 2, None]), ts) for n, ts in enumerate(timestamps)
        ]

    probes = [*generate_events(400), (-1, 3, START), (-2, 1, None)]
    observations = generate_events(60)
    right_side = AsOfSide(
        small_table(either, observations, "obs BIGINT, place BIGINT, at TIMESTAMP_NTZ"),
        Timeline(("place",), "at", ("obs",)),
        tolerance,
    )

    def find_latest_obs_id(city, ts):
        if city is None or ts is None:
            return None
        min_ts = ts - tolerance if tolerance else datetime.min
        matches = [
            (obs_ts, obs_id)
            for obs_id, obs_city, obs_ts in observations
            if obs_city == city and min_ts <= obs_ts <= ts
        ]
        return max(matches)[1] if matches else None

    joined = asof_join(
        small_table(either, probes, PROBE_SCHEMA), ["city"], "ts", {"seen": right_side}
    )
    expected = [
        {"probe": probe, "obs": find_latest_obs_id(city, ts)}
        for probe, city, ts in probes
    ]
    assert_same_rows(joined.select("probe", "seen.obs"), expected)


def test_interval_coverage_matches_brute_force_with_heavy_overlap_and_varied_lengths(
    either,
):
    rng = random.Random(11)
    intervals = []
    for interval_id in range(300):
        start = at_minute(rng.randrange(0, 3000, 10))
        sign = rng.choice([1, 1, 1, 1, 0, -1])
        duration = sign * timedelta(microseconds=int(2 ** rng.uniform(0, 48)))
        end = rng.choice([start + duration, start + timedelta(minutes=30), None])
        intervals.append(
            (interval_id, rng.choice([1, 1, 2]), start, end, rng.randrange(9))
        )
    boundaries = [
        boundary
        for _, _, *endpoints, _ in intervals
        for boundary in endpoints
        if boundary
    ]
    timestamps = [
        boundary + timedelta(microseconds=rng.choice([-1, 0, 1, 10**8]))
        for boundary in boundaries
    ]
    probes = [
        (n, rng.choice([1, 1, 2, 3, None]), ts) for n, ts in enumerate(timestamps)
    ]

    def compute_coverage(city, ts) -> dict:
        matches = [
            (version, interval_id)
            for interval_id, interval_city, start, end, version in intervals
            if interval_city == city and end and start <= ts < end
        ]
        return {
            "match_count": len(matches),
            "number": max(matches)[1] if matches else None,
        }

    schema = "number BIGINT, city BIGINT, starts TIMESTAMP_NTZ, ends TIMESTAMP_NTZ, version INT"
    right_side = interval_coverage(
        small_table(either, intervals, schema),
        ["city"],
        "starts",
        "ends",
        ["version", "number"],
    )
    joined = asof_join(
        small_table(either, probes, PROBE_SCHEMA), ["city"], "ts", {"cover": right_side}
    )
    assert_same_rows(
        joined.selectExpr(
            "probe", "nvl(cover.match_count, 0) match_count", "cover.best.number"
        ),
        [{"probe": probe, **compute_coverage(city, ts)} for probe, city, ts in probes],
    )


def test_timestamp_join_fans_out_suffixes_conflicting_columns_and_never_matches_null_keys(
    spark,
):
    schema = "city_id BIGINT, ts TIMESTAMP_NTZ, note STRING"
    readings_df = small_table(
        spark, [(1, START, "a"), (None, START, "b"), (1, None, "c")], schema
    )
    weather_rows = [
        (1, START, "x"),
        (1, START, "y"),
        (None, START, "z"),
        (1, None, "z"),
    ]
    weather_df = small_table(spark, weather_rows, schema)
    joined = enrich.join_on_timestamp(readings_df, weather_df, "ts", "_weather")
    pairs = joined.select("note", "note_weather").collect()
    assert sorted(pairs) == [("a", "x"), ("a", "y"), ("b", None), ("c", None)]


def test_bank_holidays_include_substitute_days_and_overrides(spark):
    overrides = {date(2022, 5, 30): None, date(2022, 6, 2): "Moved"}
    days = [
        f"{day:%m-%d}" for day, _ in bank_holidays(spark, [2022], overrides).collect()
    ]
    assert days == [
        "01-01",
        "01-03",
        "04-15",
        "04-18",
        "05-02",
        "06-02",
        "08-29",
        "12-25",
        "12-26",
        "12-27",
    ]


def test_days_to_holiday_is_null_for_empty_calendar(spark):
    probe_df = small_table(spark, [(1, 1, START)], PROBE_SCHEMA)
    result = with_days_to_holiday(probe_df, bank_holidays(spark, []))
    assert result.first().days_to_holiday is None


@pytest.mark.parametrize(
    "nested", ["array({})", "struct(array({}))", "map(1, struct({}))"]
)
def test_nested_columns_count_towards_broadcast_threshold(spark, nested):
    def is_broadcast(text_bytes: int) -> bool:
        value_expr = nested.format(f"repeat('x', {text_bytes})")
        lookup_df = spark.range(10).selectExpr(
            "id", f"if(id > 0, {value_expr}, NULL) AS value"
        )
        with session_settings(spark, {BROADCAST_BYTES.name: "5000"}):
            return "SortMergeJoin" not in physical_plan(
                join_lookup(spark.range(100), lookup_df, ["id"])
            )

    assert is_broadcast(10) and not is_broadcast(1000)
