"""Test the output file count for each daily partition in the raw zone."""

from __future__ import annotations

from datetime import datetime

from loadcast.session import small_table
from loadcast.sources.raw_zone import _files_per_day


def test_daily_partition_file_counts_are_derived_from_timestamps(strained):
    timestamps = [
        *(datetime(2024, 3, 31, hour, 30) for hour in range(24)),
        datetime(2024, 4, 1),
        None,
    ]
    df = small_table(strained, [(ts,) for ts in timestamps], "ts TIMESTAMP_NTZ")
    assert _files_per_day(df, "ts") == {
        "year=2024/month=03/day=31": 2,
        "year=2024/month=04/day=01": 1,
        "year={0}/month={0}/day={0}".format("__HIVE_DEFAULT_PARTITION__"): 1,
    }
