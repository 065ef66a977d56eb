"""Tests for the operators that avoid shuffling the wide feature table."""

from __future__ import annotations

import pytest

from loadcast.operators import enrich
from loadcast.operators.quantiles import Quantile, clustered_quantiles, exact_quantiles
from loadcast.operators.selection import deduplicate_rows
from loadcast.session import checkpointed, small_table
from loadcast.sources.tables import Tables
from tests.support import assert_same_rows, physical_plan

QUANTILES = {
    "low": Quantile("x", 0.25),
    "middle": Quantile("x", 0.5),
    "none": Quantile("y", 0.5),
}


def make_series_with_nulls(spark, num_partitions: int):
    df = spark.range(600, numPartitions=num_partitions)
    value_expr = "if(id % 7 = 0, NULL, hash(id) / 9) AS x"
    return checkpointed(
        df.selectExpr("int(log2(id)) AS series", value_expr, "double(NULL) AS y")
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_clustered_quantiles_are_exact_for_contiguous_split_and_long_series(
    either, partitions
):
    args = (make_series_with_nulls(either, partitions), ["series"], QUANTILES, "size")
    assert_same_rows(clustered_quantiles(*args), exact_quantiles(*args))


def test_contiguous_series_is_aggregated_within_partition_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    args = (make_series_with_nulls(session, 1), ["series"], QUANTILES)
    result_df = clustered_quantiles(*args)
    assert "collect_list" not in physical_plan(result_df)
    assert_same_rows(result_df, exact_quantiles(*args))


def test_deduplicate_rows_removes_only_exact_duplicates(either):
    rows = [(0, 1), (1, 1), (1, 1), (1, 2), (2, None), (None, 3), (None, 3), (None, 4)]
    df = small_table(either, rows, "id BIGINT, value INT")
    assert_same_rows(deduplicate_rows(df, "id"), df.distinct())


@pytest.mark.parametrize("measure", ["intensity", "temperature"])
def test_joining_carbon_last_preserves_rows_and_columns(spark, awkward_dir, measure):
    tables = Tables(spark, awkward_dir)
    readings_df = tables.rows("demand_readings")
    weather_df = tables.rows("weather_obs")
    carbon_df = tables.rows("carbon_intervals").withColumnRenamed(
        "carbon_intensity_actual", measure
    )
    expected_df = enrich.with_weather(
        enrich.with_carbon(readings_df, carbon_df), weather_df
    )
    assert_same_rows(
        enrich.with_carbon_and_weather(readings_df, carbon_df, weather_df), expected_df
    )
