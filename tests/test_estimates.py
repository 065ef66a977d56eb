"""Jobs whose result is only bounded: sketches and the random split."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from loadcast.functions.weather import RAW_MEASURES
from loadcast.plans import cleaning, features
from tests import brute_force


def assert_within_one_percent(
    estimate: float, values: pd.Series, fraction: float
) -> None:
    ranked = np.sort(values.dropna())
    lowest = max(math.floor((fraction - 0.01) * len(ranked)), 1)
    highest = min(math.ceil((fraction + 0.01) * len(ranked)) + 1, len(ranked))
    assert ranked[lowest - 1] <= estimate <= ranked[highest - 1]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approximate_quartiles(inputs, tables):
    session, folder = inputs[tables]
    found = (
        features.approx_demand_quartiles(session, folder)
        .toPandas()
        .set_index("series_id")
    )
    readings = brute_force.table(folder, "demand_readings").dropna(subset="nd")
    demand = readings.groupby("series_id").nd
    assert found.value_count.to_dict() == demand.size().to_dict()
    for series_id, values in demand:
        for percent in (25, 50, 75):
            assert_within_one_percent(
                found.at[series_id, f"q{percent}"], values, percent / 100
            )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approximate_medians_fill_the_gaps_and_nothing_else(inputs, tables):
    session, folder = inputs[tables]
    before = brute_force.table(folder, "weather_obs").set_index("obs_id").sort_index()
    after = (
        cleaning.approx_median_fill(session, folder)
        .toPandas()
        .set_index("obs_id")
        .sort_index()
    )
    measures = list(RAW_MEASURES)
    gaps = before[measures].isna()
    assert after[measures].mask(gaps).equals(before[measures])
    assert (after.filled_count == (gaps & after[measures].notna()).sum(axis=1)).all()
    for _, city in before.groupby("city_id"):
        for measure in measures:
            fills = after.loc[city.index[city[measure].isna()], measure].unique()
            if city[measure].isna().all():
                assert np.isnan(fills).all()
            elif len(fills):
                assert_within_one_percent(fills.item(), city[measure], 0.5)
