"""Tests for the feature table snapshot, deployment checks and the CLI."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from loadcast import catalog, cli
from loadcast.operators.features import model_features
from loadcast.plans import feature_tables, operations
from loadcast.sources.lake import Lake
from loadcast.sources.tables import Tables
from tests.awkward_tables import awkward_rows
from tests.support import add_file, run_sql

CLOCK = datetime(2025, 1, 2, 3, 4, 5)

FEATURE_FAMILIES = (
    "calendar_features",
    "calendar_flags",
    "weather_features",
    "weather_lags",
    "carbon_features",
    "demand_lags",
    "demand_rolling_stats",
    "demand_quartile_flags",
)


def test_snapshot_contains_all_feature_families_with_nulls_filled(
    spark, awkward_dir, lake_root
):
    feature_tables.build_feature_table(spark, awkward_dir, lake_root, CLOCK)
    snapshot = Lake.at(spark, lake_root).processed("features").latest()
    pdf = snapshot.read().toPandas()
    manifest_keys = (
        "pipeline_version",
        "record_count",
        "feature_count",
        "processing_date",
    )
    assert snapshot.path.endswith("features_20250102_030405")
    assert [snapshot.manifest[key] for key in manifest_keys] == [
        "2.0",
        *pdf.shape,
        CLOCK.isoformat(),
    ]

    families = (
        run_sql(catalog.load_reference_queries()[job], awkward_dir)
        for job in FEATURE_FAMILIES
    )
    columns = {name for family in families for name in family.column_names}
    feature_cols = [
        name for name in columns if not name.endswith(("_id", "datetime_from"))
    ]
    null_flags = pdf[feature_cols].isna().groupby(pdf.series_id)
    assert null_flags.any().equals(
        null_flags.all()
    ), "a feature is null only where its whole series is"
    assert pdf.obs_id.isna().any() and pdf.city_id.isna().any()


def test_model_features_include_columns_omitted_from_job_output(spark, awkward_dir):
    columns = model_features(
        feature_tables.load_model_history(Tables(spark, awkward_dir))
    ).columns
    assert {
        "humidity",
        "wind_speed",
        "day_of_year",
        "month_cos",
        "is_peak_evening",
    } <= set(columns)


def test_features_are_built_without_weather_and_carbon(spark, tmp_path):
    add_file(tmp_path, "demand_readings", awkward_rows()["demand_readings"][:30])
    df = feature_tables.build_feature_table(spark, str(tmp_path))
    distinct_df = df.select(
        "temperature", "carbon_intensity_actual", "weather_description"
    ).distinct()
    assert distinct_df.collect() == [(None, None, "unknown")]


def test_no_snapshot_is_written_without_demand_data(spark, tmp_path, lake_root):
    assert feature_tables.build_feature_table(spark, str(tmp_path), lake_root).isEmpty()
    assert not Path(lake_root).exists()


def test_failed_deployment_check_does_not_stop_other_checks(spark, tmp_path, lake_root):
    add_file(tmp_path, "demand_readings", awkward_rows()["demand_readings"][:30])
    checks = operations.verify_deployment(
        spark, str(tmp_path), lake_root, CLOCK
    ).collect()
    assert [check.check_name for check in checks if not check.passed] == [
        "data_ingestion"
    ]

    run_dir = Path(lake_root, "verification/20250102_030405")
    assert (
        json.loads((run_dir / "deployment_report.json").read_text())["overall_status"]
        == "PARTIAL"
    )
    for stream, key in (("raw", "test"), ("processed/first_row", "features")):
        (message,) = spark.read.parquet(f"{run_dir}/streams/{stream}").collect()
        assert message.partition_key == key


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command in ([], *([job] for job in catalog.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0 and "usage: loadcast" in capsys.readouterr().out
