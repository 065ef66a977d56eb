"""Streaming features and predictions.

Each series' history is stored in a feature table rather than in streaming state. Memory use
therefore depends only on batch size, and a late reading can still correct subsequent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from loadcast.functions.messages import decode_messages, encode_messages
from loadcast.functions.times import utc_now
from loadcast.models import examples
from loadcast.models.examples import LAG_FEATURES, TARGET
from loadcast.models.least_squares import PREDICTION_COL
from loadcast.models.moments import measure
from loadcast.models.registry import ModelRegistry
from loadcast.models.training import graded, linear_model
from loadcast.operators import features, windows
from loadcast.operators.timeline import READINGS, Timeline
from loadcast.session import checkpointed
from loadcast.sources.feature_store import NEW, REFRESH_STATE, FeatureStore
from loadcast.sources.keyed_table import KeyedTable
from loadcast.sources.lake import Lake
from loadcast.sources.tables import Tables
from loadcast.streaming.runner import run_streams

_READING_COLUMNS = ("reading_id", "series_id", "ts")


def stream_demand_features(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally update lag and rolling features, writing new and corrected rows each batch."""
    lake = Lake.at(spark, lake_root)
    row_features = {
        **features.lags("nd", "demand"),
        **features.rolling_means("nd", "demand"),
        "demand_rate_1h": windows.lag_difference("nd"),
    }
    store = FeatureStore(lake, "live_demand", READINGS, row_features)
    readings = (
        Tables(spark, data_dir)
        .stream("demand_readings")
        .select(*_READING_COLUMNS, "nd")
    )
    run_streams(lake, demand_features=readings.writeStream.foreachBatch(store.refresh))
    return store.table.read().select(*_READING_COLUMNS, *row_features)


def stream_predictions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Score incoming readings with a saved lag model, and publish predictions and corrections.

    The model is fitted once, when the stream is first set up. If a late reading makes one of a
    row's lag features null, a message with a null prediction retracts the earlier prediction.
    """
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    registry = ModelRegistry.of(lake, "prediction_stream")
    if registry.latest_best_path() is None:
        train_df = checkpointed(examples.lag_examples(tables.timed_readings("nd")))
        fitted_model = linear_model(
            measure(train_df, [*LAG_FEATURES, TARGET]), LAG_FEATURES
        )
        registry.save_best(graded(fitted_model, train_df), utc_now())
    model = registry.load()

    store = FeatureStore(lake, "live_lags", READINGS, examples.SHORT_LAGS)
    sink = message_sink(lake, "predictions", READINGS)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.score(
            examples.with_time_of_day(store.refresh(batch_df, batch_id))
        )
        updates = scored.filter(isnotnull(PREDICTION_COL) | (col(REFRESH_STATE) != NEW))
        publish_messages(
            updates.select(*_READING_COLUMNS, TARGET, PREDICTION_COL), sink, batch_id
        )

    readings = tables.stream("demand_readings").select(
        *_READING_COLUMNS, col("nd").alias(TARGET)
    )
    run_streams(lake, predictions=readings.writeStream.foreachBatch(score_batch))
    latest = decode_messages(sink.read(), f"{TARGET} DOUBLE, {PREDICTION_COL} DOUBLE")
    return latest.dropna(subset=PREDICTION_COL).select(
        *_READING_COLUMNS, TARGET, PREDICTION_COL
    )


def message_sink(lake: Lake, name: str, timeline: Timeline) -> KeyedTable:
    """Return a message sink in which a later message supersedes an earlier one for the same row."""
    return KeyedTable(
        lake.spark, lake.path("streams", name), timeline.columns, timeline.time
    )


def publish_messages(batch_df: DataFrame, sink: KeyedTable, batch_id: int) -> None:
    """Upsert a batch into ``sink`` as messages, using the series as the partition key."""
    partition_key = col(sink.key[0]).cast("string")
    sink.upsert(encode_messages(batch_df, partition_key, beside=sink.key), batch_id)
