"""Test windows, running aggregates and quantiles against brute force on series split into blocks."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, lit, when
from pyspark.sql.types import IntegerType

from loadcast.operators import windows
from loadcast.operators.blocks import BLOCK_COL, OVERLAP_COL, BlockPartitioner
from loadcast.operators.elapsed import with_elapsed_lags, with_elapsed_means
from loadcast.operators.grid import GAP_CHUNK_SIZE, resample_half_hourly
from loadcast.operators.quantiles import Quantile, column_medians, exact_quantiles
from loadcast.operators.running import (
    RunningFrame,
    running_max,
    running_sum,
    with_running_aggregates,
)
from loadcast.operators.search import SortedList
from loadcast.operators.selection import first_rows, last_rows
from loadcast.operators.timeline import Timeline
from loadcast.session import session_settings, small_table
from tests.support import assert_same_rows, physical_plan, records, rows_per_task

START = datetime(2024, 3, 30)
SCHEMA = "meter STRING, ts TIMESTAMP_NTZ, id BIGINT, mw DOUBLE"
METERS = Timeline(("meter",), "ts", ("id",))
ONE_SERIES = Timeline((), "ts", ("id",))


def make_rows() -> list[tuple]:
    """Generate a long series, a single-timestamp series, a null-key series and two short ones."""
    rng = random.Random(3)
    sizes = {'hot "é"': 420, "crowded": 300, None: 200, "short": 9, "lone": 1}
    meters = [meter for meter, size in sizes.items() for _ in range(size)]
    rng.shuffle(meters)
    return [
        (
            meter,
            START
            + timedelta(
                microseconds=0 if meter == "crowded" else rng.randrange(10**12)
            ),
            row_id,
            rng.choices(
                [rng.uniform(-50, 900), 0.1, 0.0, None, 1e15], [40, 10, 3, 6, 0.2]
            )[0],
        )
        for row_id, meter in enumerate(meters)
    ]


ROWS = make_rows()


def group_by_series(timeline: Timeline) -> list[list[tuple]]:
    def series_key(row):
        return str(row[0]) if timeline.keys else ""

    sorted_rows = sorted(ROWS, key=lambda row: (series_key(row), row[1], row[2]))
    return [list(series) for _, series in groupby(sorted_rows, series_key)]


def non_null_values(rows) -> list[float]:
    return [mw for *_, mw in rows if mw is not None]


@pytest.fixture
def table(either):
    return small_table(either, ROWS, SCHEMA).repartition(5)


@pytest.mark.parametrize("timeline", [METERS, ONE_SERIES])
def test_row_features_match_brute_force(table, timeline):
    frame = windows.RollingFrame("mw", 31)
    prior_frame = windows.RollingFrame("mw", 24, current=False)
    features = {
        "lag": windows.lag("mw", 30),
        "mean": frame.mean(),
        "count": frame.count(),
        "earlier_mean": prior_frame.mean(),
        "earlier_std": prior_frame.std(),
    }
    expected = []
    for series in group_by_series(timeline):
        for i, row in enumerate(series):
            values = non_null_values(series[max(i - 30, 0) : i + 1])
            prior_values = non_null_values(series[max(i - 24, 0) : i])
            expected.append(
                {
                    "id": row[2],
                    "lag": series[i - 30][3] if i >= 30 else None,
                    "mean": statistics.fmean(values) if values else None,
                    "count": len(values),
                    "earlier_mean": (
                        statistics.fmean(prior_values) if prior_values else None
                    ),
                    "earlier_std": (
                        statistics.stdev(prior_values)
                        if len(prior_values) > 1
                        else None
                    ),
                }
            )
    result_df = windows.with_row_features(table, timeline, features)
    assert result_df.columns == [*table.columns, *features]
    assert_same_rows(result_df.select("id", *features), expected)


def test_combined_row_features_use_one_shuffle_and_one_sort(strained):
    features = {"a": windows.lag("mw", 1), "b": windows.anomaly_score("mw", 48)}
    df = small_table(strained, ROWS, SCHEMA)
    plan = physical_plan(windows.with_row_features(df, METERS, features))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("timeline", [METERS, ONE_SERIES])
def test_running_aggregates_match_brute_force(table, timeline):
    aggregates = {
        "peak": running_max(col("mw")),
        "to_come": running_sum(col("mw"), RunningFrame.AHEAD),
        "rows": running_sum(lit(1), RunningFrame.WHOLE),
        "last_spike": running_max(when(col("mw") > 1e9, col("ts"))),
    }
    expected = [
        {
            "id": row[2],
            "peak": max(non_null_values(series[: i + 1]), default=None),
            "to_come": (
                sum(non_null_values(series[i + 1 :]))
                if non_null_values(series[i + 1 :])
                else None
            ),
            "rows": len(series),
            "last_spike": max(
                (r[1] for r in series[: i + 1] if r[3] == 1e15), default=None
            ),
        }
        for series in group_by_series(timeline)
        for i, row in enumerate(series)
    ]
    assert_same_rows(
        with_running_aggregates(table, timeline, aggregates).select("id", *aggregates),
        expected,
    )


def test_skewed_series_with_identical_timestamps_is_partitioned_evenly(spark):
    num_rows = 3_000_000
    skewed_df = spark.range(num_rows).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("meter"),
        lit(START).alias("ts"),
        "id",
    )
    partitioned_df = BlockPartitioner.plan(skewed_df, METERS, lookback=168).spread(
        skewed_df
    )
    assert max(rows_per_task(partitioned_df.filter("meter = -1"))) < num_rows / 10
    assert partitioned_df.filter(OVERLAP_COL).count() < num_rows / 20
    split_df = (
        partitioned_df.groupBy("meter")
        .agg(count_distinct(BLOCK_COL).alias("blocks"))
        .filter("blocks > 1")
    )
    assert [row.meter for row in split_df.collect()] == [-1]


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 37])
def test_binary_search_counts_items_less_than_or_equal_to_value(spark, length):
    items = [index // 2 * 3 for index in range(length)]
    values_df = spark.range(-2, 60).select(col("id").cast("int"))
    sorted_list = SortedList([str(item) for item in items], IntegerType())
    result_df = sorted_list.with_place(values_df, col("id"), "place")
    assert dict(result_df.collect()) == {
        x: sum(item <= x for item in items) for x in range(-2, 60)
    }


def test_exact_quantiles_match_numpy(table):
    probabilities = (0, 0.25, 0.5, 0.9, 1)
    quantiles = {
        f"q{index}": Quantile("mw", p) for index, p in enumerate(probabilities)
    }
    quantiles |= {"close": Quantile("narrow", 0.5), "nothing": Quantile("empty", 0.5)}
    input_df = table.withColumns(
        {"narrow": 1000 + col("id") * 1e-4, "empty": lit(None)}
    )
    expected = [
        {
            "meter": series[0][0],
            "rows": len(series),
            **dict(
                zip(
                    quantiles,
                    np.quantile(non_null_values(series), probabilities).tolist(),
                )
            ),
            "close": statistics.median(1000 + row[2] * 1e-4 for row in series),
            "nothing": None,
        }
        for series in group_by_series(METERS)
        if series[0][0] is not None
    ]
    assert_same_rows(
        exact_quantiles(input_df, ["meter"], quantiles, size_as="rows"), expected
    )


def test_column_medians_over_entire_table(table):
    assert column_medians(table, ["mw", "id"]) == pytest.approx(
        {"mw": statistics.median(non_null_values(ROWS)), "id": (len(ROWS) - 1) / 2}
    )
    assert column_medians(table.limit(0), ["mw"]) == {"mw": None}


def test_first_and_last_rows_are_unchanged_above_window_group_limit_threshold(strained):
    df = small_table(strained, ROWS, SCHEMA)
    for select_rows in (first_rows, last_rows):
        assert "WindowGroupLimit" in physical_plan(select_rows(df, METERS, 12))
        expected = records(select_rows(df, METERS, 12))
        with session_settings(
            strained, {"spark.sql.optimizer.windowGroupLimitThreshold": "5"}
        ):
            assert_same_rows(select_rows(df, METERS, 12), expected)


def test_elapsed_features_handle_gaps_and_keep_precision_after_spike(either):
    mw_by_hour = {0: 1e18, 1: 2.0, 24: 4.0, 25: None, 49: 8.0}
    df = small_table(
        either,
        [(START + timedelta(hours=hour), mw) for hour, mw in mw_by_hour.items()],
        "ts TIMESTAMP_NTZ, mw DOUBLE",
    )
    lagged_df = with_elapsed_lags(df, Timeline(), "mw", [1, 24])
    result_df = with_elapsed_means(lagged_df, Timeline(), "mw", [1, 2]).orderBy("ts")
    assert result_df.select("lag_1h", "lag_24h", "mean_24h", "count_48h").collect() == [
        (None, None, 1e18, 1),
        (1e18, None, 5e17, 2),
        (None, 1e18, 3, 3),
        (4, 2, 4, 3),
        (None, None, 8, 2),
    ]


def test_resampling_fills_gap_spanning_multiple_chunks(spark):
    num_slots = 2 * GAP_CHUNK_SIZE + 1
    endpoints = [
        (START, 5.0),
        (START + num_slots * timedelta(minutes=30, microseconds=1), 7.0),
    ]
    grid_df = resample_half_hourly(
        small_table(spark, endpoints, "ts TIMESTAMP_NTZ, mw DOUBLE"), Timeline(), "mw"
    )
    totals_df = grid_df.selectExpr(
        "count(*)", "count(DISTINCT slot_start)", "count_if(is_filled)", "sum(mw)"
    )
    assert totals_df.first() == (
        num_slots + 1,
        num_slots + 1,
        num_slots - 1,
        5 * num_slots + 7,
    )
