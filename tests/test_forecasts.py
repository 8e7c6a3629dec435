"""Verify that inference jobs match a sequential reference implementation."""

import json

import numpy as np

from tests import plain_models as plain
from tests.plain_models import column
from tests.support import (
    append_input_file,
    assert_same_rows,
    read_input_table,
    index_by_key,
    run_sql,
    runs,
    settings,
)
from tests.test_kernels import random_weights
from tickloom.operators.inference import forecast
from tickloom.plans import forecasts
from tickloom.plans.forecasts_sql import VALIDATE_PREDICTION_REQUESTS
from tickloom.plans.questions import read_golden_set
from tickloom.sources.tables import SnapshotTable
from tickloom.streaming.endpoints import stream_predictions
from tickloom.streaming.market import stream_next_bar_forecasts

FLOAT32_TOLERANCE = 1e-5


def expected_responses(data_dir) -> list[dict]:
    models = plain.serving_runs(data_dir)
    requests = {
        row["request_id"]: row
        for row in read_input_table(data_dir, "predict_requests").to_pylist()
    }
    responses = []
    for request_id, validation in index_by_key(
        run_sql(VALIDATE_PREDICTION_REQUESTS, data_dir), "request_id"
    ).items():
        symbol = requests[request_id]["symbol"]
        reason = validation["reject_reason"]
        response = dict(
            request_id=request_id,
            symbol=symbol,
            reject_reason=reason,
            version=None,
            predictions=None,
        )
        if reason is None:
            outputs = plain.recursive_outputs(
                models[symbol], json.loads(requests[request_id]["body"])["sequences"], 1
            )
            response.update(
                version=models[symbol]["version"], predictions=outputs.ravel().tolist()
            )
        responses.append(response)
    return responses


def expected_streamed_predictions(data_dir) -> list[dict]:
    return [
        dict(
            request_id=row["request_id"],
            sequence_no=i,
            symbol=row["symbol"],
            version=row["version"],
            prediction=p,
        )
        for row in expected_responses(data_dir)
        for i, p in enumerate(row["predictions"] or [], 1)
    ]


def expected_forecasts(data_dir, steps: int):
    series = plain.price_series(data_dir)
    for symbol, model in plain.serving_runs(data_dir).items():
        if len(series[symbol]) >= model["sequence_length"]:
            window = column(series[symbol], "scaled_target")[
                -model["sequence_length"] :
            ]
            (outputs,) = plain.recursive_outputs(model, [window], steps).tolist()
            yield model, column(series[symbol], "close_price"), outputs


def expected_next_bar_forecasts(data_dir) -> list[dict]:
    return [
        dict(
            symbol=model["symbol"],
            version=model["version"],
            n_prices=len(closes),
            last_close=closes[-1],
            forecast=plain.unscale_prices(scaled, closes),
        )
        for model, closes, (scaled,) in expected_forecasts(data_dir, 1)
    ]


@runs(forecasts.serve_prediction_requests)
def test_requests_are_served_or_quarantined(spark, run):
    expected = expected_responses(run.data_dir)
    assert_same_rows(run.rows, expected, FLOAT32_TOLERANCE)
    quarantined = index_by_key(
        SnapshotTable(spark, run.output_dir, "rejected_requests").read(), "request_id"
    )
    assert {
        request_id: row["reject_reason"] for request_id, row in quarantined.items()
    } == {
        row["request_id"]: row["reject_reason"]
        for row in expected
        if row["reject_reason"]
    }


@runs(stream_predictions)
def test_streamed_requests_get_one_prediction_per_sequence(run):
    assert_same_rows(
        run.rows, expected_streamed_predictions(run.data_dir), FLOAT32_TOLERANCE
    )


@runs(forecasts.predict_test_samples)
def test_predicts_test_samples_with_per_symbol_model(run):
    samples = plain.load_samples(run.data_dir)
    expected = []
    for symbol, model in plain.serving_runs(run.data_dir).items():
        for sample in plain.filter_samples(
            samples[symbol], "test", model["sequence_length"]
        ):
            output = plain.recursive_outputs(model, [sample["sequence"]], 1).item()
            price = plain.unscale_prices(
                output, column(samples[symbol], "target_unscaled")
            )
            expected.append(
                dict(
                    symbol=symbol,
                    sample_id=sample["sample_id"],
                    version=model["version"],
                    prediction=output,
                    predicted_price=None if np.isnan(price) else price,
                )
            )
    assert_same_rows(run.rows, expected, FLOAT32_TOLERANCE)


@runs(forecasts.predict_with_shared_model)
def test_shared_model_scores_all_symbols(run):
    models = read_input_table(run.data_dir, "model_runs").to_pylist()
    ready_models = [
        model
        for model in models
        if model["status"] == "READY" and model["sequence_length"] == 60
    ]
    model = max(
        filter(plain.loads, ready_models),
        key=lambda model: (model["logged_at"], model["run_id"]),
    )
    samples = [
        s
        for group in plain.load_samples(run.data_dir).values()
        for s in group
        if len(s["sequence"]) == 60
    ]
    outputs = plain.network_outputs(
        model["weights"], model["units"], column(samples, "sequence")
    )
    expected = [
        dict(
            symbol=s["symbol"],
            sample_id=s["sample_id"],
            dataset=s["dataset"],
            run_id=model["run_id"],
            prediction=p,
        )
        for s, p in zip(samples, outputs)
    ]
    assert_same_rows(run.rows, expected, FLOAT32_TOLERANCE)


@runs(forecasts.compare_model_versions)
def test_evaluates_every_ready_model_version(run):
    samples = plain.load_samples(run.data_dir)
    latest_runs = plain.latest_runs(run.data_dir)
    expected = [
        dict(
            run_id=model["run_id"],
            symbol=model["symbol"],
            version=model["version"],
            is_latest=latest_runs[model["symbol"]]["run_id"] == model["run_id"],
            **metrics,
        )
        for model in plain.ready_runs(run.data_dir)
        if plain.loads(model)
        and (metrics := plain.compute_test_metrics(model, samples[model["symbol"]]))
    ]
    assert_same_rows(run.rows, expected, FLOAT32_TOLERANCE)


@runs(forecasts.forecast_next_steps)
def test_multi_step_forecasts_are_recursive(run):
    expected = [
        dict(
            symbol=model["symbol"],
            step=step,
            version=model["version"],
            scaled_forecast=scaled,
            forecast=plain.unscale_prices(scaled, closes),
        )
        for model, closes, outputs in expected_forecasts(run.data_dir, 5)
        for step, scaled in enumerate(outputs, 1)
    ]
    assert_same_rows(run.rows, expected, FLOAT32_TOLERANCE)


@runs(stream_next_bar_forecasts)
def test_streamed_forecast_uses_latest_bars(run):
    assert_same_rows(
        run.rows, expected_next_bar_forecasts(run.data_dir), FLOAT32_TOLERANCE
    )


@runs(forecasts.backtest_forecast_horizons)
def test_backtest_compares_each_horizon_with_future_target(run):
    samples = plain.load_samples(run.data_dir)
    expected = []
    for symbol, model in plain.serving_runs(run.data_dir).items():
        test_samples = [
            sample for sample in samples[symbol] if sample["dataset"] == "test"
        ]
        origins = [
            i
            for i, sample in enumerate(test_samples)
            if len(sample["sequence"]) == model["sequence_length"]
        ]
        outputs = (
            plain.recursive_outputs(
                model, [test_samples[i]["sequence"] for i in origins], 5
            )
            if origins
            else []
        )
        for offset in range(5):
            future_targets = column(test_samples, "target")[offset:]
            pairs = [
                (future_targets[i], row[offset])
                for i, row in zip(origins, outputs)
                if i < len(future_targets)
            ]
            if pairs:
                errors = plain.error_metrics(*np.array(pairs).T)
                expected.append(
                    dict(
                        symbol=symbol,
                        horizon=offset + 1,
                        version=model["version"],
                        n_forecasts=len(pairs),
                        mae=errors["mae"],
                        rmse=errors["rmse"],
                    )
                )
    assert_same_rows(run.rows, expected, FLOAT32_TOLERANCE)


def test_windows_use_correct_model_across_tasks_and_arrow_batches(spark, tight_limits):
    rng = np.random.default_rng(4)
    models = {
        f"m{units}": dict(units=units, weights=random_weights(units).tolist())
        for units in range(1, 13)
    }
    names = ["m3"] * 600 + ["m1"] + [f"m{units}" for units in range(5, 13)] * 9
    windows = [
        (i, name, rng.random(models[name]["units"]).tolist())
        for i, name in enumerate(names)
    ]
    model_rows = [
        (name, model["units"], model["weights"]) for name, model in models.items()
    ]
    expected = [
        dict(
            no=i,
            name=name,
            forecasts=plain.recursive_outputs(models[name], [window], 2)[0].tolist(),
        )
        for i, name, window in windows
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        forecasts_df = forecast(
            spark.createDataFrame(
                windows, "no int, name string, sequence array<double>"
            ),
            spark.createDataFrame(
                model_rows, "name string, units int, weights array<float>"
            ),
            ["name"],
            steps=2,
        )
        assert_same_rows(forecasts_df, expected, FLOAT32_TOLERANCE)


def test_rejects_json_with_injected_end_marker(spark, odd_dir, tmp_path):
    # The injected suffixes are synthetic test data.
    suffixes = ["", ',{"_end":true}] junk', ',{"_end":"true"}]', ",{}] junk"]
    body = '{"sequences":[[1,2,3]]}'
    line = '{"question":"a","expected_keywords":[]}'
    append_input_file(tmp_path, "model_runs", read_input_table(odd_dir, "model_runs"))
    append_input_file(
        tmp_path,
        "predict_requests",
        [
            dict(request_id=i, symbol="WAVE", body=body + suffix)
            for i, suffix in enumerate(suffixes)
        ],
    )
    append_input_file(
        tmp_path,
        "golden_lines",
        [
            dict(line_id=i, symbol="WAVE", line_text=line + suffix)
            for i, suffix in enumerate(suffixes)
        ],
    )
    validated_rows = sorted(
        forecasts.validate_prediction_requests(spark, str(tmp_path)).collect()
    )
    assert [row.reject_reason for row in validated_rows] == [
        None,
        "malformed",
        "malformed",
        "malformed",
    ]
    assert [
        row.valid for row in sorted(read_golden_set(spark, str(tmp_path)).collect())
    ] == [True, False, False, False]
