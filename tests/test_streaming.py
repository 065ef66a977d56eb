"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import json
import math
import os
import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from loadcast import catalog
from loadcast.settings import MAX_TABLE_PARTS, STREAM_BATCH_BYTES
from loadcast.sources.tables import ROW_IDS, deduplicate_stream
from loadcast.streaming import forecasts, intake, publishing
from tests import brute_force
from tests.awkward_tables import awkward_rows
from tests.support import (
    add_file,
    assert_same_rows,
    records,
    submit_concurrently,
    run_sql,
)

CLOCK = datetime(2025, 1, 2)

STREAMED_TABLES = {
    "stream_ingest_feeds": ["feed_pages"],
    "stream_validate_records": ["stream_records"],
    "stream_half_hour_windows": ["stream_records"],
    "stream_demand_features": ["demand_readings"],
    "stream_weather_join": ["demand_readings", "weather_obs"],
    "stream_dashboard_metrics": ["prediction_log"],
    "stream_provisional_demand": ["demand_readings", "stream_records"],
}


def split_into_batches(table: str) -> list[list[dict]]:
    """Split a table into three batches: middle rows, later rows, then late and redelivered rows."""
    rows = sorted(awkward_rows()[table], key=lambda row: row.get("ts") or datetime.max)
    on_time = [row for index, row in enumerate(rows) if index % 29]
    midpoint = len(on_time) // 2
    redelivered = rows[::11] if table in ROW_IDS else []
    batches = [
        on_time[20:midpoint],
        on_time[midpoint:],
        on_time[:20] + rows[::29] + redelivered,
    ]
    return batches[::-1] if table == "weather_obs" else batches


def telemetry(*hours: int) -> list[dict]:
    return [
        {
            "record_id": hour,
            "event_time": f"2024-06-01T{hour:02}:00Z",
            "demand": 10.0 * hour,
        }
        for hour in hours
    ]


def delete_last_commit(lake_root: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(lake_root, "checkpoints").rglob("commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set(MAX_TABLE_PARTS.name, "2")

    def run_with_restarts(job: str, data_dir: Path):
        add_file(data_dir, "meters", awkward_rows()["meters"])
        for batch_index in range(3):
            for table in STREAMED_TABLES[job]:
                add_file(data_dir, table, split_into_batches(table)[batch_index])
            result = catalog.discover_jobs()[job](
                session, str(data_dir), f"{data_dir}/lake"
            ).toArrow()
            delete_last_commit(f"{data_dir}/lake")
        return result, data_dir

    data_dirs = {job: tmp_path_factory.mktemp(job) for job in STREAMED_TABLES}
    yield from submit_concurrently(
        {job: partial(run_with_restarts, job, path) for job, path in data_dirs.items()}
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_with_late_rows_and_replays(interrupted, job):
    actual, data_dir = interrupted[job].result()
    assert_same_rows(actual, run_sql(catalog.load_reference_queries()[job], data_dir))


@pytest.mark.parametrize(
    "job", [*STREAMED_TABLES, "publish_raw_stream", "publish_feature_stream"]
)
def test_empty_stream_returns_no_rows(spark, tmp_path, job):
    for table in awkward_rows():
        add_file(tmp_path, table, [])
    assert catalog.discover_jobs()[job](spark, str(tmp_path)).isEmpty()


def test_backlog_is_processed_in_bounded_batches_and_routed(
    spark, awkward_dir, lake_root
):
    session = spark.newSession()
    session.conf.set(STREAM_BATCH_BYTES.name, "1")
    validated_df = intake.stream_validate_records(session, awkward_dir, lake_root)
    assert len(list(Path(lake_root).glob("checkpoints/*/commits/[0-9]*"))) == 2
    for route, condition in (
        ("clean", "verdict = 'ok'"),
        ("quarantine", "verdict <> 'ok'"),
    ):
        routed_df = spark.read.parquet(f"{lake_root}/streams/validated/route={route}")
        assert_same_rows(
            routed_df.select(validated_df.columns), validated_df.where(condition)
        )


def test_file_with_old_modification_time_is_still_ingested(spark, tmp_path, lake_root):
    for hour in (1, 2, 3):
        add_file(tmp_path, "stream_records", telemetry(hour))
        if hour == 3:
            os.utime(tmp_path / "stream_records.parquet/part-2.parquet", (1e9, 1e9))
        published_df = publishing.publish_raw_stream(spark, str(tmp_path), lake_root)
    assert published_df.count() == 3


def test_telemetry_round_trips_exactly_once_per_delivery(spark, tmp_path, lake_root):
    sent_rows = []
    for batch in split_into_batches("stream_records"):
        add_file(tmp_path, "stream_records", batch)
        sent_rows += batch
        published_df = publishing.publish_raw_stream(spark, str(tmp_path), lake_root)
        delete_last_commit(lake_root)

    columns = ["record_id", *publishing.TELEMETRY_FIELDS.values()]
    expected = [
        {c: None if row[c] is math.nan else row[c] for c in columns}
        for row in sent_rows
    ]
    assert_same_rows(published_df.select(columns), expected)
    for row in records(published_df):
        message = json.loads(row["message"])
        assert message == {
            field: row[c] for field, c in publishing.TELEMETRY_FIELDS.items()
        }
        assert row["partition_key"] == "test"
        assert row["null_members"] == list(message.values()).count(None)


def test_late_readings_update_and_retract_predictions(spark, tmp_path, lake_root):
    data_dir, predict = str(tmp_path), None
    for batch in split_into_batches("demand_readings"):
        add_file(tmp_path, "demand_readings", batch)
        predict = predict or brute_force.fit_least_squares(
            brute_force.training_examples(data_dir)
        )
        published_df = forecasts.stream_predictions(spark, data_dir, lake_root)
        delete_last_commit(lake_root)
    assert_same_rows(published_df, brute_force.stream_predictions(data_dir, predict))

    # A late null reading makes the next reading's lag null, which retracts its prediction.
    prediction = records(published_df.where("series_id = 2"))[0]
    null_reading = {"reading_id": -99, "series_id": 2, "ts": prediction["ts"]}
    add_file(tmp_path, "demand_readings", [null_reading])
    corrected_df = forecasts.stream_predictions(spark, data_dir, lake_root)
    assert corrected_df.where(f"reading_id = {prediction['reading_id']}").isEmpty()
    assert_same_rows(corrected_df, brute_force.stream_predictions(data_dir, predict))


def test_stream_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "output")
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "nullif(least(id, 100), 0) AS id"
    )
    df.write.parquet(landing_dir)
    deduplicated_df = deduplicate_stream(
        spark.readStream.schema(df.schema).parquet(landing_dir), "id"
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True)
    query = writer.start(output_dir, checkpointLocation=str(tmp_path / "progress"))
    query.awaitTermination()

    output_ids = [row.id for row in spark.read.parquet(output_dir).sort("id").collect()]
    assert output_ids == [None, *range(1, 101)]
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] <= 3
