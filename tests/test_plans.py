"""Tests for the physical plan properties that determine job cost on large tables."""

from __future__ import annotations

import re

import pytest

from loadcast import catalog
from loadcast.session import session_settings
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job: physical_plan(catalog.discover_jobs()[job](spark, sample_dir))


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        ("calendar_features", "reading_id ts", "IsNotNull(ts)"),
        ("demand_lags", "reading_id series_id ts nd", "IsNotNull(ts)"),
        (
            "fill_half_hour_grid",
            "reading_id series_id ts nd loaded_at",
            "IsNotNull(ts)",
        ),
        (
            "lake_freshness",
            "object_path modified_at",
            "StringStartsWith(object_path,raw/)",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(plan_of, job, columns, pushed):
    ((filters, schema),) = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(job)
    )
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert pushed in filters


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("normalize_demand_uploads", 0),
        ("weather_features", 1),
        ("attach_city_means", 1),
        ("demand_rolling_stats", 2),
    ],
)
def test_number_of_shuffles(plan_of, job, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(job))) == shuffles


def test_pages_are_parsed_once_and_only_for_successful_responses(plan_of):
    plan = plan_of("reconcile_demand_balancing")
    assert plan.count("from_json(") == 1
    assert "EqualTo(feed,balancing)" in plan and "EqualTo(http_status,200)" in plan
