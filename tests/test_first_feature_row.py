"""Test reading the earliest feature row, which the deployment check publishes."""

from __future__ import annotations

from loadcast.plans.operations import _read_earliest_row
from loadcast.sources.snapshots import Snapshot
from tests.support import physical_plan


def test_read_earliest_row_filters_by_file_name(spark, tmp_path):
    df = spark.range(40, numPartitions=4).selectExpr(
        "id % 5 ts", "-id reading_id", "id obs_id"
    )
    earliest_df = _read_earliest_row(Snapshot.write(df, str(tmp_path / "rows")).read())
    assert "file_name" in physical_plan(earliest_df)
    assert earliest_df.collect() == [(0, -35, 35)]
    assert _read_earliest_row(
        Snapshot.write(df.limit(0), str(tmp_path / "none")).read()
    ).isEmpty()
