"""Jobs that build complete feature tables from the raw zone."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, when

from loadcast.errors import NoDataError
from loadcast.functions.energy import INTENSITIES
from loadcast.functions.times import utc_now
from loadcast.functions.weather import RAW_MEASURES
from loadcast.operators import features, windows
from loadcast.operators.running import with_row_numbers
from loadcast.operators.timeline import READINGS
from loadcast.plans.ingest import fill_raw_zone
from loadcast.plans.storage import SECOND_LOAD, load_batches
from loadcast.session import Stage, small_table, staging
from loadcast.sources.feature_store import FeatureStore
from loadcast.sources.history import LakeTables
from loadcast.sources.lake import Lake
from loadcast.sources.snapshots import Snapshot
from loadcast.sources.tables import Tables

log = logging.getLogger(__name__)

PIPELINE_VERSION = "2.0"

# Subset of the wide table returned by the feature job. The snapshot contains every column.
MAIN_FEATURES = (
    "is_holiday",
    "temperature",
    "hdd",
    "temperature_lag_1h",
    "carbon_intensity_actual",
    "demand_current",
    "demand_lag_24h",
    "demand_ma_168h",
)
MAIN_COLUMNS = (
    "reading_id",
    "obs_id",
    "series_id",
    "ts",
    *MAIN_FEATURES,
    "weather_description",
)


def load_model_history(
    tables: Tables, *, demand_required: bool = True
) -> features.FeatureSources:
    """Load the raw-zone inputs for the model features. Weather and carbon data are optional."""
    if demand_required and not tables.has_demand():
        raise NoDataError(f"there is no demand data in {tables.folder}")
    return features.FeatureSources(
        tables.rows(
            "demand_readings", "series_id", "city_id", "ts", "nd", optional=True
        ),
        tables.rows("weather_obs", "city_id", *RAW_MEASURES, optional=True),
        tables.rows("carbon_intervals", "city_id", *INTENSITIES, optional=True),
        tables.holidays(),
    )


def wide_features(tables: Tables, stage: Stage) -> DataFrame:
    """Build the wide feature table from the raw zone. It is empty if there is no demand data."""
    sources = features.FeatureSources(
        tables.rows("demand_readings", optional=True, ids_first=True),
        tables.rows("weather_obs", optional=True).withColumnRenamed(
            "page_id", "obs_page_id"
        ),
        tables.rows("carbon_intervals", "city_id", *INTENSITIES, optional=True),
        tables.holidays(),
    )
    return features.build_full_features(sources, stage)


def save_features(
    df: DataFrame, lake: Lake, name: str, clock: datetime | None
) -> Snapshot:
    """Publish a timestamped snapshot, recording the pipeline version, table size and run time."""
    metadata = {"pipeline_version": PIPELINE_VERSION, "feature_count": len(df.columns)}
    return lake.processed(name).publish(df, clock or utc_now(), **metadata)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Build the wide feature table, impute missing values, save it and return its main columns.

    Records ingested into the lake are included. After ``fill_raw_zone``, the lake contains all
    required inputs and can be passed as ``data_dir``. If there is no demand data, nothing is
    written and the result is empty.
    """
    return _load_saved_features(
        LakeTables.of(spark, data_dir, lake_root), clock
    ).select(*MAIN_COLUMNS)


def ingest_to_features(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Ingest history and feeds into a raw zone, then build the feature table from that zone only.

    The result includes a row number per series and the source reading or page of each row.
    """
    lake = Lake.at(spark, lake_root)
    fill_raw_zone(spark, data_dir, lake.root)
    features_df = _load_saved_features(LakeTables(spark, lake.root, lake), clock)
    return with_row_numbers(
        features_df, features.build_timeline(features_df), "row_no"
    ).select(
        "series_id",
        "row_no",
        "ts",
        when(isnull("page_id"), "lake").otherwise("feed").alias("origin"),
        coalesce("page_id", "reading_id").alias("source_id"),
        *MAIN_FEATURES,
    )


def _load_saved_features(tables: LakeTables, clock: datetime | None) -> DataFrame:
    with staging(tables.spark) as stage:
        features_df = wide_features(tables, stage)
        if tables.has_demand():
            return save_features(features_df, tables.lake, "features", clock).read()
    log.warning(
        "there is no demand data in %s, so no features were saved", tables.folder
    )
    return small_table(tables.spark, [], features_df.schema)


def build_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the narrower feature table used by the forecasting job and return its main columns."""
    return features.model_features(load_model_history(Tables(spark, data_dir))).select(
        "reading_id",
        "series_id",
        "ts",
        "target",
        "target_lag_1h",
        "target_lag_24h",
        "target_lag_168h",
        "target_ma_24h",
        "target_ma_168h",
        "target_to_daily_avg",
        "is_holiday",
        "temperature",
        "hdd",
        "cdd",
        *INTENSITIES,
    )


def build_aligned_features(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Join current readings to time-aligned weather and carbon data, and save the result."""
    tables = Tables(spark, data_dir)
    interval_cols = ("city_id", "datetime_from", "datetime_to", "fetched_at")
    # Selecting the latest reading or interval also deduplicates, saving one shuffle per table.
    sources = features.FeatureSources(
        tables.with_copies(
            "demand_readings", "series_id", "city_id", "ts", "nd", "loaded_at"
        ),
        tables.rows("weather_obs", "city_id", "ts", "temperature_c", optional=True),
        tables.with_copies(
            "carbon_intervals", *interval_cols, *INTENSITIES, optional=True
        ),
        tables.holidays(),
    )
    lake = Lake.at(spark, lake_root)
    return save_features(
        features.aligned_features(sources), lake, "aligned_features", clock
    ).read()


def refresh_features_incrementally(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    second_load: datetime = SECOND_LOAD,
) -> DataFrame:
    """Store lag features for the initial load, then merge later loads without a full rebuild."""
    row_features = {
        **features.lags("nd", "demand", (1, features.WEEK_ROWS)),
        "demand_ma_24h": windows.RollingFrame("nd", features.DAY_ROWS).mean(),
    }
    store = FeatureStore(
        Lake.at(spark, lake_root), "demand_lags", READINGS, row_features
    )
    readings = Tables(spark, data_dir).with_copies("demand_readings")
    initial_batch, incremental_batch = (
        batch.select("reading_id", "series_id", "ts", "nd")
        for batch in load_batches(readings, second_load)
    )
    if store.table.version() < 0:
        store.refresh(initial_batch)
    store.refresh(incremental_batch)
    return store.read(since=1).drop("nd")
