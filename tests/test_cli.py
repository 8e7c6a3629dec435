"""Tests for the CLI and the shared directory used by jobs."""

import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import append_input_file
from tickloom.cli import JOBS, main
from tickloom.plans.registry import DeploymentError
from tickloom.session import CHECKPOINT_SETTING, resolve_output_dir, get_shared_dir
from tickloom.sources.tables import PartitionedTable, SnapshotTable


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_report_is_written_under_job_name(spark, odd_dir, tmp_path):
    main(
        [
            "yearly_riskiest_symbols",
            "--data-dir",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--top",
            "1",
        ]
    )
    report = SnapshotTable(spark, str(tmp_path), "yearly_riskiest_symbols").read()
    assert sorted(report.select("bar_year", "risk_rank").collect()) == [
        (2023, 1),
        (2024, 1),
    ]


def test_prints_rows_when_output_dir_is_omitted(spark, odd_dir, capsys):
    main(["describe_model_configs", "--data-dir", odd_dir])
    assert "WAVE" in capsys.readouterr().out


def test_streaming_job_accepts_files_per_batch(spark, odd_dir, tmp_path):
    main(
        [
            "stream_forecast_errors",
            "--data-dir",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert (
        PartitionedTable(spark, str(tmp_path), "weekly_forecast_errors", "month_start")
        .read()
        .count()
        == 2
    )


def test_drift_report_uses_catalog_input_saved_baseline_and_custom_policy(
    spark, tmp_path
):
    def make_bars(bar_time, prices):
        return [
            dict(bar_id=1, symbol="A", bar_time=bar_time, close_price=float(price))
            for price in prices
        ]

    append_input_file(
        tmp_path / "old", "price_bars", make_bars(datetime(2023, 1, 1), range(8))
    )
    append_input_file(
        tmp_path / "new", "price_bars", make_bars(datetime(2024, 1, 1), [0, 1, 2, 7])
    )
    spark.sql(f"CREATE SCHEMA market LOCATION '{tmp_path}/catalog'")
    spark.catalog.createTable("market.price_bars", f"{tmp_path}/new/price_bars.parquet")
    main(
        [
            "baseline_quantile_edges",
            "--data-dir",
            f"{tmp_path}/old",
            "--output-dir",
            str(tmp_path),
            "--buckets",
            "2",
        ]
    )
    drift_args = [
        "price_drift_report",
        "--data-dir",
        "catalog:market",
        "--baseline-dir",
        str(tmp_path),
        "--features",
        "close_price",
    ]
    main(
        [
            *drift_args,
            "--output-dir",
            str(tmp_path),
            "--buckets",
            "2",
            "--critical",
            "0.3",
        ]
    )
    (row,) = SnapshotTable(spark, str(tmp_path), "price_drift_report").read().collect()
    assert (row.n_baseline, row.psi, row.status) == (
        8,
        pytest.approx(math.log(3) / 4),
        "warning",
    )
    with pytest.raises(ValueError, match="10 buckets"):
        main(drift_args)


def test_strict_validation_raises_deployment_error(spark, odd_dir):
    with pytest.raises(DeploymentError):
        main(["validate_deployed_models", "--data-dir", odd_dir, "--strict"])


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    assert resolve_output_dir(spark, None).startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)
