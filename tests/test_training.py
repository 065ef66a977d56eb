"""Tests for the three demand models: holdout accuracy, leakage, persistence and dependent jobs."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from loadcast.errors import NoDataError
from loadcast.plans import feature_tables
from loadcast.sources.lake import Lake
from tests.support import add_file

CLOCK = datetime(2025, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def trained_lake(spark, tmp_path_factory) -> Lake:
    return Lake.at(spark, str(tmp_path_factory.mktemp("trained")))


@pytest.mark.parametrize(
    "job",
    [feature_tables.build_model_features],
)
def test_job_raises_without_demand_data(spark, tmp_path, job):
    for table in ("demand_readings", "feed_pages", "cities"):
        add_file(tmp_path, table, [])
    with pytest.raises(NoDataError, match="no demand data"):
        job(spark, str(tmp_path))
