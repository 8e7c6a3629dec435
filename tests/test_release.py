"""Tests for alias-based serving after promotions and rollbacks, and for deployed model monitoring."""

from datetime import datetime

import pyarrow.compute as pc
import pytest

from tests.support import (
    append_input_file,
    assert_same_rows,
    read_input_table,
    index_by_key,
    to_records,
    run_sql,
    runs,
)
from tests.test_forecasts import FLOAT32_TOLERANCE, expected_responses
from tests.test_workflow import config
from tickloom.functions.drift import DriftPolicy
from tickloom.plans import monitoring, monitoring_sql, release, release_sql
from tickloom.plans.forecasts import forecast_error_metrics, serve_prediction_requests
from tickloom.sources.inputs import Overlay
from tickloom.sources.tables import SnapshotTable

BASE_TIMESTAMP = datetime(2024, 1, 1)


def make_constant_run(
    run_id: int, version: int | None, symbol: str = "A", **overrides
) -> dict:
    """Build a READY model run whose network always predicts its ``run_id``."""
    run = dict(
        run_id=run_id,
        symbol=symbol,
        version=version,
        status="READY",
        logged_at=BASE_TIMESTAMP,
        data_version=0,
    )
    return (
        run
        | dict(
            sequence_length=2, units=1, weights=[0.0] * 25 + [float(run_id)], params=[]
        )
        | overrides
    )


@runs(release.release_and_serve_models)
def test_release_serves_aliased_models_after_promotion_and_rollback(run, tmp_path):
    versions = index_by_key(
        run_sql(release_sql.PROMOTE_MODEL_CANDIDATES, run.data_dir), "run_id"
    )
    promoted = {
        run_id: dict(version=row["version"], status="READY")
        for run_id, row in versions.items()
        if row["version"]
    }
    registered = [
        row | promoted.get(row["run_id"], {})
        for row in to_records(read_input_table(run.data_dir, "model_runs"))
    ]
    append_input_file(tmp_path / "promoted", "model_runs", registered)
    append_input_file(
        tmp_path / "promoted",
        "series_configs",
        read_input_table(run.data_dir, "series_configs"),
    )
    aliases = index_by_key(
        run_sql(release_sql.ROLLBACK_MODEL_ALIASES, tmp_path / "promoted"), "symbol"
    )
    serving_run_ids = {symbol: alias["to_run_id"] for symbol, alias in aliases.items()}
    append_input_file(
        tmp_path,
        "model_runs",
        [row for row in registered if row["run_id"] in serving_run_ids.values()],
    )
    append_input_file(
        tmp_path, "predict_requests", read_input_table(run.data_dir, "predict_requests")
    )
    expected = [
        row
        | {"run_id": None if row["reject_reason"] else serving_run_ids[row["symbol"]]}
        for row in expected_responses(tmp_path)
    ]
    assert promoted
    assert_same_rows(run.rows, expected, FLOAT32_TOLERANCE)


def test_subsequent_health_check_reads_catalog_table_without_baseline_bars(
    spark, odd_dir, tmp_path
):
    monitoring.monitor_deployed_models(spark, odd_dir, output_dir=str(tmp_path))
    append_input_file(
        tmp_path,
        "price_bars",
        read_input_table(odd_dir, "price_bars").filter(
            pc.field("bar_time") >= datetime(2024, 2, 1)
        ),
    )
    spark.catalog.createTable("recent_bars", f"{tmp_path}/price_bars.parquet")
    recent_inputs = Overlay(odd_dir, {"price_bars": "recent_bars"})
    policy = DriftPolicy(warning=0, critical=1e9)
    report_df = monitoring.monitor_deployed_models(
        spark, recent_inputs, policy=policy, output_dir=str(tmp_path)
    )
    status_expr = "if(psi IS NULL, 'no_data', 'warning') AS drift_status"
    assert_same_rows(
        report_df,
        run_sql(
            f"SELECT * REPLACE ({status_expr}) FROM ({monitoring_sql.MONITOR_DEPLOYED_MODELS})",
            odd_dir,
        ),
    )
    assert (
        SnapshotTable(spark, str(tmp_path), "model_health").read().count()
        == report_df.count()
    )
