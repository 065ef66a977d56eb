"""End-to-end telemetry pipeline across the raw, processed and predictions streams.

Models are trained on half-hourly history, so telemetry is aggregated by half hour before scoring.
All pipeline state is stored in tables, so memory use depends only on batch size.
"""

from __future__ import annotations

from datetime import timedelta
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, now, when

from loadcast.functions.messages import decode_messages
from loadcast.functions.times import floor_minutes, utc_now
from loadcast.functions.values import replace_nan_with_null
from loadcast.models import examples
from loadcast.models.examples import TARGET
from loadcast.models.least_squares import PREDICTION_COL
from loadcast.models.model import Model
from loadcast.models.registry import ModelRegistry
from loadcast.models.training import robust_linear_model
from loadcast.operators import enrich, features
from loadcast.operators.impute import UNKNOWN
from loadcast.operators.lookup import join_lookup
from loadcast.operators.selection import latest_per_key
from loadcast.operators.timeline import Timeline
from loadcast.plans.feature_tables import load_model_history
from loadcast.session import staged, staging
from loadcast.sources import files
from loadcast.sources.feature_store import FeatureStore
from loadcast.sources.keyed_table import VERSION
from loadcast.sources.lake import Lake
from loadcast.sources.tables import Tables, stream_options
from loadcast.streaming.forecasts import message_sink, publish_messages
from loadcast.streaming.intake import with_event_time
from loadcast.streaming.publishing import decode_telemetry, encode_telemetry
from loadcast.streaming.runner import FileStream, run_streams

HALF_HOURS = Timeline(("source_name",), "ts")

# How long the raw stream tracks the files it has processed (Spark's maxFileAge).
MAX_FILE_AGE = timedelta(days=7)


def stream_live_chain(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run telemetry through the raw, processed and predictions streams; return the predictions.

    The result has one row per sender and half hour with demand data: ``target`` is the mean demand
    and ``record_id`` the highest record ID. Each sender's first row has a null prediction. Climate
    features come from the sender's city in ``meters``. Records with an unparseable timestamp go to
    ``quarantine/telemetry``.

    Each batch is scored with the lake's latest best model, so retraining takes effect without a
    restart. Until one exists, the job uses a fallback model that no other job loads.
    """
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    registry = ModelRegistry.of(lake)
    fallback_registry = ModelRegistry.of(lake, "live_starter")
    if not (registry.latest_best_path() or fallback_registry.latest_best_path()):
        fallback_registry.save_best(_fit_initial_model(tables), utc_now())
    load_model = lru_cache(maxsize=1)(registry.load)
    climate = _sender_climate_features(tables)

    messages = encode_telemetry(
        tables.stream("stream_records", file_memory=MAX_FILE_AGE)
    )
    raw = FileStream(lake, "raw", messages.schema)
    parsed = with_event_time(
        decode_telemetry(raw.follow().union(_read_backdated_messages(tables, raw)))
    )
    invalid_ts_df = parsed.filter("ts IS NULL").select(messages.columns)
    quarantine = FileStream(lake, "telemetry", messages.schema, zone="quarantine")
    valid_df = parsed.dropna(subset=["ts", "demand"]).fillna({"source_name": UNKNOWN})
    slot_start = floor_minutes(col("ts")).alias("ts")
    records = valid_df.select(
        "source_name", slot_start, "record_id", col("demand").alias(TARGET)
    )

    records_table = lake.table("live_records", (*HALF_HOURS.columns, "record_id"), "ts")
    store = FeatureStore(lake, "live_half_hours", HALF_HOURS, examples.PAST_DEMAND)
    sink = message_sink(lake, "live_predictions", HALF_HOURS)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.upsert(batch_df.distinct(), batch_id)
        affected_rows = records_table.matching(
            records_table.changes(batch_id).select(*HALF_HOURS.columns)
        )
        means = affected_rows.groupBy(*HALF_HOURS.columns).agg(
            F.max("record_id").alias("record_id"), avg(TARGET).alias(TARGET)
        )
        store.refresh(means, batch_id)

    def score_batch(changes: DataFrame, batch_id: int) -> None:
        model = load_model(
            registry.latest_best_path() or fallback_registry.latest_best_path()
        )
        latest = latest_per_key(changes, HALF_HOURS.columns, [VERSION])
        enriched = join_lookup(latest, climate, HALF_HOURS.keys)
        features_df = features.with_calendar(
            enriched, tables.holidays(), examples.CALENDAR_FEATURES
        )
        scored = model.score(examples.with_short_history_filled(features_df)).select(
            *records.columns,
            when(isnotnull("target_lag_1h"), col(PREDICTION_COL)).alias(PREDICTION_COL),
            lit(model.name).alias("model_name"),
            lit(model.version).alias("model_version"),
        )
        publish_messages(scored, sink, batch_id)

    null_double = lit(None).cast("double")
    feature_schema = records.withColumns(
        dict.fromkeys(store.features, null_double)
    ).schema
    run_streams(
        lake,
        raw=raw.writer(messages),
        live_quarantine=quarantine.writer(invalid_ts_df),
        live_features=records.writeStream.foreachBatch(aggregate_batch),
        live_predictions=store.table.follow(feature_schema).writeStream.foreachBatch(
            score_batch
        ),
    )
    message_schema = f"""record_id BIGINT, {TARGET} DOUBLE, {PREDICTION_COL} DOUBLE, model_name STRING,
        model_version INT"""
    return decode_messages(sink.read(), message_schema).drop("partition_key", "message")


def _fit_initial_model(tables: Tables) -> Model:
    """Fit a linear model on all features, using half-hourly means of the historical data."""
    with staging(tables.spark) as stage:
        half_hourly = examples.training_examples(
            load_model_history(tables).by_half_hour()
        )
        train_df = stage(
            examples.with_short_history_filled(
                half_hourly.dropna(subset="target_lag_1h")
            )
        )
        return robust_linear_model(
            train_df, examples.FEATURES, first_guess="target_lag_1h"
        )


def _sender_climate_features(tables: Tables) -> DataFrame:
    history = load_model_history(tables, demand_required=False)
    climate = enrich.city_weather_and_carbon_means(history.weather, history.carbon)
    sender_climate = join_lookup(tables.senders(), climate, enrich.CITY_KEYS, "inner")
    return staged(sender_climate.select("source_name", *examples.CLIMATE_FEATURES))


def _read_backdated_messages(tables: Tables, raw: FileStream) -> DataFrame:
    """Stream messages from files with a modification time older than ``MAX_FILE_AGE``.

    The raw stream skips files that are already this old on arrival. On each pipeline restart, any
    of their records that have not been ingested yet are appended to this backfill stream.
    """
    spark = tables.spark
    path = raw.lake.path("streams", "raw_backdated")
    files.make_folder(spark, path)
    if raw.exists():
        exceeds_max_age = col("_metadata.file_modification_time") < now() - lit(
            MAX_FILE_AGE
        )
        ingested_ids = (
            raw.read()
            .union(spark.read.schema(raw.schema).parquet(path))
            .select("record_id")
        )
        old_records = replace_nan_with_null(
            tables.stored("stream_records").filter(exceeds_max_age)
        )
        encode_telemetry(
            old_records.join(ingested_ids, "record_id", "left_anti")
        ).write.parquet(path, "append")
    return spark.readStream.load(path, "parquet", raw.schema, **stream_options(spark))
