"""Reference implementations of the LSTM and the model registry rules, used to verify the production code."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tests.support import read_input_table, run_sql
from tickloom.plans.prices_sql import PREPROCESS_PRICE_SERIES
from tickloom.plans.samples_sql import LOAD_SAMPLE_TABLES


def network_outputs(weights, units: int, windows) -> np.ndarray:
    """Run the two-layer LSTM forward pass on each window in double precision."""
    u = units
    sizes = [4 * u, 4 * u * u, 4 * u, 4 * u * u, 4 * u * u, 4 * u, u]
    w1, u1, b1, w2, u2, b2, dense_kernel, dense_bias = np.split(
        np.asarray(weights, float), np.cumsum(sizes)
    )

    def sigmoid(z):
        return (1 + np.tanh(z / 2)) / 2

    def lstm_layer(inputs, kernel, recurrent_kernel, bias):
        h = c = np.zeros((len(windows), u))
        for x in inputs:
            i, f, g, o = np.split(
                x @ kernel.reshape(-1, 4 * u)
                + h @ recurrent_kernel.reshape(u, 4 * u)
                + bias,
                4,
                axis=1,
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            yield h

    *_, last_hidden = lstm_layer(
        lstm_layer(np.asarray(windows, float).T[:, :, None], w1, u1, b1), w2, u2, b2
    )
    return last_hidden @ dense_kernel + dense_bias


def recursive_outputs(run: dict, windows, steps: int) -> np.ndarray:
    windows, outputs = np.asarray(windows, float), []
    for _ in range(steps):
        outputs.append(network_outputs(run["weights"], run["units"], windows))
        windows = np.column_stack([windows[:, 1:], outputs[-1]])
    return np.column_stack(outputs)


def loads(run: dict) -> bool:
    u = run["units"]
    weights = np.array(run["weights"] or [], float)
    return (
        min(u, run["sequence_length"]) > 0
        and len(weights) == 12 * u * u + 13 * u + 1
        and np.isfinite(weights).all()
    )


def ready_runs(data_dir) -> list[dict]:
    """Return the versioned runs with READY status, sorted by version and run ID."""
    runs = read_input_table(data_dir, "model_runs").to_pylist()
    ready = [
        run for run in runs if run["status"] == "READY" and run["version"] is not None
    ]
    return sorted(ready, key=lambda run: (run["version"], run["run_id"]))


def latest_runs(data_dir) -> dict[str, dict]:
    return {run["symbol"]: run for run in ready_runs(data_dir)}


def serving_runs(data_dir) -> dict[str, dict]:
    return {symbol: run for symbol, run in latest_runs(data_dir).items() if loads(run)}


def next_version(data_dir, symbol: str) -> int:
    runs = (
        read_input_table(data_dir, "model_runs")
        .select(["symbol", "version"])
        .to_pylist()
    )
    return 1 + max(
        (run["version"] or 0 for run in runs if run["symbol"] == symbol), default=0
    )


def query_by_symbol(sql: str, order_by: str, data_dir) -> dict[str, list[dict]]:
    rows_by_symbol = defaultdict(list)
    for row in run_sql(
        f"SELECT * FROM ({sql}) ORDER BY {order_by}", data_dir
    ).to_pylist():
        rows_by_symbol[row["symbol"]].append(row)
    return rows_by_symbol


def load_samples(data_dir) -> dict[str, list[dict]]:
    return query_by_symbol(LOAD_SAMPLE_TABLES, "bar_time, sample_id", data_dir)


def price_series(data_dir) -> dict[str, list[dict]]:
    return query_by_symbol(PREPROCESS_PRICE_SERIES, "seq_no", data_dir)


def filter_samples(
    samples: list[dict], dataset: str, sequence_length: int
) -> list[dict]:
    return [
        sample
        for sample in samples
        if sample["dataset"] == dataset and len(sample["sequence"]) == sequence_length
    ]


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], float)


def unscale_prices(scaled, prices: np.ndarray):
    return prices.min() + scaled * (np.ptp(prices) or 1)


def error_metrics(actual: np.ndarray, predicted: np.ndarray) -> dict:
    errors, nonzero = actual - predicted, actual != 0
    total_sum_of_squares = np.square(actual - actual.mean()).sum()
    return {
        "mae": float(np.abs(errors).mean()),
        "rmse": float(np.sqrt(np.square(errors).mean())),
        "mape": (
            float(100 * np.abs(errors[nonzero] / actual[nonzero]).mean())
            if nonzero.any()
            else None
        ),
        "r2": (
            float(1 - np.square(errors).sum() / total_sum_of_squares)
            if np.ptp(actual)
            else 0.0
        ),
    }


def compute_test_metrics(run: dict, samples: list[dict]) -> dict | None:
    """Compute a run's metrics on one symbol's test samples, in price units if unscaled labels are available."""
    test_set = filter_samples(samples, "test", run["sequence_length"])
    if not test_set:
        return None
    outputs = network_outputs(
        run["weights"], run["units"], column(test_set, "sequence")
    )
    if test_set[0]["target_unscaled"] is None:
        return {
            "unit": "scaled",
            "n_test": len(test_set),
            **error_metrics(column(test_set, "target"), outputs),
        }
    prices = unscale_prices(outputs, column(samples, "target_unscaled"))
    return {
        "unit": "price",
        "n_test": len(test_set),
        **error_metrics(column(test_set, "target_unscaled"), prices),
    }
