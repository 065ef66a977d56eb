"""Test least squares regression, and the jobs built on it, against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from loadcast.models.least_squares import fit_least_squares
from loadcast.plans import forecasting
from tests.awkward_tables import awkward_rows
from tests.support import add_file


@pytest.fixture(scope="module")
def noise() -> pd.DataFrame:
    pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(300, 3)), columns=["a", "b", "nd"]
    )
    return pdf.assign(part=pdf.index % 3, copies=pdf.index % 4 + 1)


def test_constant_collinear_and_large_offset_features_get_minimum_norm_weights(
    spark, noise
):
    a, b = noise.a, noise.b
    pdf = noise.assign(twice=2 * a, flat=0.1, far=1e6 + b, nd=5 * a - b + 7)
    model = fit_least_squares(
        spark.createDataFrame(pdf), ["a", "twice", "flat", "far"], "nd"
    )
    assert model.weights == pytest.approx(
        {"a": 1, "twice": 2, "flat": 0, "far": -1}, abs=1e-8
    )
    assert model.intercept == pytest.approx(1e6 + 7)


def test_what_if_predictions_are_null_without_training_data(spark, tmp_path):
    for table in ("demand_readings", "scenarios"):
        add_file(tmp_path, table, awkward_rows()[table][:6])
    add_file(tmp_path, "weather_obs", [])
    predictions = forecasting.weather_what_if(spark, str(tmp_path)).collect()
    assert [row.predicted_demand for row in predictions] == [None] * 6
