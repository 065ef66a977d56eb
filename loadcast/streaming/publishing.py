"""Publish telemetry and feature rows as keyed JSON messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from loadcast.functions import calendar
from loadcast.functions.messages import decode_messages, encode_messages, null_members
from loadcast.functions.times import utc_now
from loadcast.operators import features
from loadcast.operators.impute import fill_with_medians
from loadcast.operators.timeline import READINGS
from loadcast.operators.windows import with_row_features
from loadcast.plans.feature_tables import save_features
from loadcast.session import checkpointed
from loadcast.sources.lake import Lake
from loadcast.sources.runs import Run
from loadcast.sources.snapshots import Snapshot
from loadcast.sources.tables import Tables
from loadcast.streaming.runner import FileStream, drain_streams, run_streams

# Partition keys for the raw and processed streams.
TELEMETRY_KEY = "test"
FEATURES_KEY = "features"

# Telemetry message fields mapped to their source columns, followed by the message schema.
TELEMETRY_FIELDS = {
    "timestamp": "event_time",
    "test_data": "test_data",
    "temperature": "temperature",
    "demand": "demand",
    "source": "source_name",
}
TELEMETRY_MESSAGE_SCHEMA = "timestamp STRING, test_data STRING, temperature DOUBLE, demand DOUBLE, source STRING"


def encode_telemetry(records: DataFrame) -> DataFrame:
    """Encode telemetry records as messages, keeping ``record_id`` as a separate column."""
    key = lit(TELEMETRY_KEY)
    return encode_messages(records, key, members=TELEMETRY_FIELDS, beside=["record_id"])


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """Decode messages from :func:`encode_telemetry`, adding their fields as columns."""
    return decode_messages(messages, TELEMETRY_MESSAGE_SCHEMA).withColumnsRenamed(
        TELEMETRY_FIELDS
    )


def send_telemetry(
    records: DataFrame, lake: Lake, *, complete: bool = False
) -> FileStream:
    """Append streaming telemetry to the raw stream; if ``complete``, stop at the end of input."""
    messages = encode_telemetry(records)
    raw = FileStream(lake, "raw", messages.schema)
    run = drain_streams if complete else run_streams
    run(lake, raw=raw.writer(messages))
    return raw


def send_features(snapshot: Snapshot, lake: Lake) -> FileStream:
    """Publish a snapshot's rows to the processed stream, in a subfolder named after it."""
    messages = encode_messages(snapshot.stream(), lit(FEATURES_KEY))
    name = f"processed/{snapshot.path.rpartition('/')[2]}"
    processed = FileStream(lake, name, messages.schema)
    drain_streams(lake, **{name: processed.writer(messages)})
    return processed


def publish_raw_stream(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish live telemetry to the raw stream; return the messages with their decoded fields."""
    records = Tables(spark, data_dir).stream("stream_records")
    raw = send_telemetry(records, Lake.at(spark, lake_root))
    return decode_telemetry(raw.read()).withColumn(
        "null_members", null_members(col("message"))
    )


def publish_feature_stream(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Build and save compact feature rows, then publish them to the processed stream.

    An interrupted run resumes publishing its existing snapshot instead of building a new one.
    """
    lake = Lake.at(spark, lake_root)
    run = Run(lake, "publish_feature_stream", clock or utc_now())

    def build_snapshot() -> str:
        features_df = _compact_features(Tables(spark, data_dir))
        return save_features(features_df, lake, "stream_features", run.clock).path

    processed = send_features(
        Snapshot.open(spark, run.step("features", build_snapshot)), lake
    )
    run.finish()
    message_schema = """
        reading_id BIGINT, series_id BIGINT, datetime STRING, hour_sin DOUBLE, hour_cos DOUBLE,
        is_weekend INT, demand_current DOUBLE, demand_lag_1h DOUBLE"""
    decoded = decode_messages(processed.read(), message_schema)
    id_cols = ["reading_id", "series_id"]
    return decoded.select(
        *id_cols, *(name for name in decoded.columns if name not in id_cols)
    )


def _compact_features(tables: Tables) -> DataFrame:
    readings = tables.timed_readings("nd").withColumnRenamed("nd", "demand_current")
    lag_features = features.lags("demand_current", "demand", [1])
    demand_cols = ["demand_current", *lag_features]
    lagged = checkpointed(with_row_features(readings, READINGS, lag_features))
    ts = col("ts")
    time_features = {
        **calendar.cyclical_encodings(hour=hour(ts)),
        "is_weekend": calendar.weekend_flag(ts),
    }
    features_df = fill_with_medians(lagged, READINGS.keys, demand_cols).withColumns(
        time_features
    )
    return features_df.select(
        "reading_id", "series_id", ts.alias("datetime"), *time_features, *demand_cols
    )
