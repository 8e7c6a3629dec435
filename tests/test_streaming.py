"""Verify that streaming results are unaffected by batch boundaries, input order, duplicates or restarts."""

from datetime import datetime
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.support import (
    DEFAULT_SCENARIO,
    append_input_file,
    assert_same_rows,
    read_input_table,
    index_by_key,
    to_records,
    run_sql,
    runs,
)
from tests.test_against_sql import JOB_SQL
from tests.test_forecasts import (
    FLOAT32_TOLERANCE,
    expected_next_bar_forecasts,
    expected_streamed_predictions,
)
from tests.test_release import make_constant_run
from tests.test_workflow import make_price_bars
from tickloom.sources.schemas import INPUT_SCHEMAS
from tickloom.sources.tables import AppendTable
from tickloom.streaming import endpoints, market, monitors
from tickloom.streaming.runner import Pace, run_stream

STREAMED_TABLE = {
    endpoints.stream_predictions: "predict_requests",
    endpoints.stream_answers: "agent_questions",
    market.stream_price_drift: "price_bars",
    market.stream_series_risk: "price_bars",
    market.stream_next_bar_forecasts: "price_bars",
    monitors.stream_forecast_errors: "forecast_log",
    monitors.stream_guardrail_counts: "agent_questions",
}
REFERENCE_IMPLEMENTATIONS = {
    endpoints.stream_predictions: expected_streamed_predictions,
    market.stream_next_bar_forecasts: expected_next_bar_forecasts,
}


def make_micro_batches(job, table: pa.Table) -> list[pa.Table]:
    """Randomly split the rows into three batches, duplicating some rows of the second in the third."""
    batches = [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(table)), 3
        )
    ]
    batches[2] = pa.concat_tables([batches[2], batches[1].slice(0, 8)])
    if job is market.stream_price_drift:
        in_baseline = pc.field("bar_time") < datetime(2024, 1, 1)
        batches = [batch.filter(~in_baseline) for batch in batches]
        batches[0] = pa.concat_tables([batches[0], table.filter(in_baseline)])
    return batches


def interrupted(job):
    """Wrap a job to simulate a restart after its second batch is written but before the checkpoint commit."""

    @wraps(job)
    def stop_and_resume(spark, source_dir, output_dir):
        data_dir = f"{output_dir}/input"
        streamed_table = STREAMED_TABLE[job]
        for name in INPUT_SCHEMAS.keys() - {streamed_table}:
            append_input_file(data_dir, name, read_input_table(source_dir, name))
        *initial_batches, final_batch = make_micro_batches(
            job, read_input_table(source_dir, streamed_table)
        )
        for batch in initial_batches:
            append_input_file(data_dir, streamed_table, batch)
        job(spark, data_dir, pace=Pace(files_per_batch=1), output_dir=output_dir)

        (commit_file,) = Path(output_dir).glob("*/_checkpoint/commits/1")
        commit_file.unlink()
        commit_file.with_name(".1.crc").unlink()
        append_input_file(data_dir, streamed_table, final_batch)
        return job(spark, data_dir, pace=Pace(files_per_batch=1), output_dir=output_dir)

    return stop_and_resume


@runs(*map(interrupted, STREAMED_TABLE), on=[DEFAULT_SCENARIO])
def test_stream_recovers_from_failure_between_write_and_checkpoint(run):
    job = run.job.__wrapped__
    input_dir = f"{run.output_dir}/input"
    if job in REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(
            run.rows, REFERENCE_IMPLEMENTATIONS[job](input_dir), FLOAT32_TOLERANCE
        )
    else:
        assert_same_rows(run.rows, run_sql(JOB_SQL[job], input_dir))


def test_new_model_takes_effect_in_next_micro_batch(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "input"
    timestamp = datetime(2024, 1, 1)

    def release_model(version):
        weights = [0.0] * 25 + [float(version)]
        run = dict(
            run_id=version,
            symbol="A",
            version=version,
            status="READY",
            logged_at=timestamp,
            data_version=0,
        )
        append_input_file(
            data_dir,
            "model_runs",
            [run | dict(sequence_length=2, units=1, weights=weights, params=[])],
        )

    def run_with_release(stream, write_batch, output, pace):
        def write_then_release(batch_df, label):
            write_batch(batch_df, label)
            if label == "batch-0":
                release_model(2)

        return run_stream(stream, write_then_release, output, pace)

    release_model(1)
    for request_id in (1, 2):
        request = dict(
            request_id=request_id,
            symbol="A",
            received_at=timestamp,
            body='{"sequences": [[0.1, 0.2]]}',
        )
        append_input_file(
            data_dir,
            "predict_requests",
            [request, request | dict(request_id=-request_id, body="{")],
        )
    monkeypatch.setattr(endpoints, "run_stream", run_with_release)

    predictions_df = endpoints.stream_predictions(
        spark, str(data_dir), pace=Pace(1), output_dir=str(tmp_path)
    )
    assert sorted(predictions_df.select("version", "prediction").collect()) == [
        (1, 1.0),
        (2, 2.0),
    ]
    quarantined = index_by_key(
        AppendTable(spark, str(tmp_path), "streamed_rejected_requests").read(),
        "request_id",
    )
    assert {key: row["reject_reason"] for key, row in quarantined.items()} == {
        -1: "malformed",
        -2: "malformed",
    }


def test_forecasts_reflect_registry_updates_when_stream_resumes(spark, tmp_path):
    data_dir = str(tmp_path / "input")
    weights = np.sin(np.arange(26)).tolist()

    def resume_and_verify() -> dict[str, int]:
        rows = to_records(
            market.stream_next_bar_forecasts(spark, data_dir, output_dir=str(tmp_path))
        )
        assert_same_rows(rows, expected_next_bar_forecasts(data_dir), FLOAT32_TOLERANCE)
        return {row["symbol"]: row["version"] for row in rows}

    def release_models(*models: tuple) -> None:
        overrides = (
            dict(sequence_length=length, weights=weights if loadable else None)
            for *_, length, loadable in models
        )
        model_runs = [
            make_constant_run(version * 100 + ord(symbol), version, symbol)
            for symbol, version, *_ in models
        ]
        append_input_file(
            data_dir,
            "model_runs",
            [run | override for run, override in zip(model_runs, overrides)],
        )

    append_input_file(
        data_dir,
        "price_bars",
        [
            bar
            for symbol in "ABCD"
            for bar in make_price_bars(symbol, np.cos(np.arange(300)).tolist(), 1)
        ],
    )
    release_models(("A", 1, 3, True), ("B", 1, 3, True), ("C", 1, 3, True))
    assert resume_and_verify() == {"A": 1, "B": 1, "C": 1}
    # A gets a longer window and a late bar, B no new bar, C a model that fails to load, and D its first model.
    release_models(
        ("A", 2, 200, True), ("B", 2, 3, True), ("C", 2, 3, False), ("D", 1, 200, True)
    )
    append_input_file(
        data_dir,
        "price_bars",
        make_price_bars("A", [5.0])
        + make_price_bars("C", [5.0], 301)
        + make_price_bars("D", [5.0], 301),
    )
    assert resume_and_verify() == {"A": 2, "B": 2, "D": 1}
    release_models(("C", 3, 301, True), ("D", 2, 302, True))
    assert resume_and_verify() == {"A": 2, "B": 2, "C": 3}


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    Path(tmp_path, "forecast_log.parquet").mkdir()
    errors_df = monitors.stream_forecast_errors(spark, str(tmp_path))
    assert errors_df.isEmpty() and "rmse" in errors_df.columns
