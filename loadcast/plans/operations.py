"""Jobs that check the health of a deployment."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcast.errors import LoadcastError
from loadcast.functions.times import utc_now
from loadcast.operators import listings
from loadcast.plans.feature_tables import save_features, wide_features
from loadcast.session import small_table, staging
from loadcast.sources import files
from loadcast.sources.history import LakeTables
from loadcast.sources.lake import ZONES, Lake
from loadcast.sources.listing import list_objects
from loadcast.sources.snapshots import STAMP_FORMAT, Snapshot, next_available_name
from loadcast.sources.tables import SCHEMAS, Tables
from loadcast.streaming.publishing import send_features, send_telemetry

log = logging.getLogger(__name__)


def lake_inventory(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Report the object count, size and sample paths for each lake zone.

    If ``lake_root`` is set, its files are listed instead of reading the ``lake_objects`` table.
    """
    if lake_root:
        return listings.zone_inventory(Lake.at(spark, lake_root).objects(), ZONES)
    return listings.zone_inventory(
        Tables(spark, data_dir).stored("lake_objects"), ZONES
    )


def lake_freshness(
    spark: SparkSession, data_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Report whether each site's raw datasets were written to in the last seven days."""
    objects = Tables(spark, data_dir).stored("lake_objects")
    return listings.dataset_freshness(objects, clock or utc_now())


def year_end_freshness(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Run ``lake_freshness`` as of the end of ``year``, for that year's records."""
    return lake_freshness(spark, data_dir, datetime(year + 1, 1, 1))


def audit_raw_zone(
    spark: SparkSession, data_dir: str, clock: datetime | None = None
) -> DataFrame:
    """Report the size and freshness of each raw-zone date partition in the lake at ``data_dir``.

    Only the file listing is read, and the lake is not modified.
    """
    objects = list_objects(spark, Lake.at(spark, data_dir).path("raw"))
    return listings.partition_freshness(objects, clock or utc_now())


def latest_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the saved best model that each site's scoring job should load."""
    return listings.latest_best_models(Tables(spark, data_dir).stored("lake_objects"))


def verify_deployment(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Smoke-test raw data freshness, feature generation, stream writes and the end-to-end flow.

    Each check returns an item count and passes if it is positive. A check that raises is logged
    and counts as 0. Probes and the JSON report are written to a per-run directory in the lake.
    Raw objects come from the ``lake_objects`` table, or from listing the lake if it is missing.
    """
    tables, clock = LakeTables.of(spark, data_dir, lake_root), clock or utc_now()
    root = tables.lake.path("verification")
    sandbox = Lake(
        spark,
        f"{root}/{next_available_name(spark, root, clock.strftime(STAMP_FORMAT))}",
    )

    with staging(spark) as stage:
        get_features = cache(lambda: wide_features(tables, stage))
        counts = {
            "data_ingestion": _run_check(
                lambda: _count_recent_raw_objects(tables, clock)
            ),
            "feature_engineering": _run_check(lambda: get_features().count()),
            "streaming": _run_check(lambda: _send_probe(sandbox, clock)),
            "end_to_end": _run_check(
                lambda: _save_and_publish(get_features(), sandbox, clock)
            ),
        }
    status = "READY" if all(counts.values()) else "PARTIAL"
    report = {
        "timestamp": clock.isoformat(),
        "checks": {
            name: {"item_count": n, "passed": n > 0} for name, n in counts.items()
        },
        "overall_status": status,
    }
    files.write_json(spark, sandbox.path("deployment_report.json"), report)
    return small_table(
        spark,
        [(name, count, count > 0, status) for name, count in counts.items()],
        "check_name STRING, item_count BIGINT, passed BOOLEAN, overall_status STRING",
    )


def year_end_verification(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, year: int = 2024
) -> DataFrame:
    """Run ``verify_deployment`` as of the end of ``year``, for that year's records."""
    return verify_deployment(spark, data_dir, lake_root, datetime(year + 1, 1, 1))


def _run_check(check: Callable[[], int]) -> int:
    try:
        return check()
    except Exception:
        log.exception("a deployment check failed")
        return 0


def _count_recent_raw_objects(tables: LakeTables, clock: datetime) -> int:
    objects = (
        tables.stored("lake_objects")
        if tables.has("lake_objects")
        else tables.lake.objects()
    )
    return objects.filter(listings.in_zone("raw") & listings.is_recent(clock)).count()


def _send_probe(sandbox: Lake, clock: datetime) -> int:
    record = (0, "deployment_check", clock.isoformat(), "probe", None, None, clock)
    probe = small_table(sandbox.spark, [record], SCHEMAS["stream_records"])
    records = Snapshot.write(probe, sandbox.path("probe")).stream()
    return send_telemetry(records, sandbox, complete=True).read().count()


def _save_and_publish(features_df: DataFrame, sandbox: Lake, clock: datetime) -> int:
    snapshot = save_features(features_df, sandbox, "features", clock)
    sink = send_features(
        Snapshot.write(_read_earliest_row(snapshot.read()), sandbox.path("first_row")),
        sandbox,
    )
    if snapshot.record_count and sink.read().isEmpty():
        raise LoadcastError("the feature row did not reach the processed stream")
    return snapshot.record_count


def _read_earliest_row(features_df: DataFrame) -> DataFrame:
    """Return the earliest stored feature row, reading all columns only from its own file."""
    sort_cols = ("ts", "reading_id", "obs_id")
    file_name = col("_metadata.file_name")
    first_row = features_df.select(file_name, *sort_cols).orderBy(*sort_cols).first()
    file_rows = (
        features_df.filter(file_name == first_row.file_name)
        if first_row
        else features_df
    )
    return file_rows.orderBy(*sort_cols).limit(1)
