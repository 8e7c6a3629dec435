"""Tests for the LSTM forward pass and training gradients."""

import tracemalloc

import numpy as np
import pytest

from tests.plain_models import network_outputs, recursive_outputs
from tickloom.kernels.lstm import Network, _BufferPool, initial_weights, weight_count


def random_weights(units: int) -> np.ndarray:
    return np.random.default_rng(units).normal(0, 0.3, weight_count(units))


def test_standard_network_has_30651_weights():
    assert len(initial_weights(50, np.random.default_rng(0))) == 30_651


@pytest.mark.parametrize("units, length", [(1, 1), (4, 7), (50, 20)])
def test_predictions_match_reference_network(units, length):
    weights = random_weights(units)
    windows = np.random.default_rng(1).random((200, length), np.float32)
    predicted = Network(weights.astype(np.float32), units).predict(windows)
    np.testing.assert_allclose(
        predicted, network_outputs(weights, units, windows), atol=1e-5
    )


def test_extreme_inputs_saturate_gates():
    weights = random_weights(4)
    windows = np.array([[1e30, -1e30, 500.0, 0.0]], np.float32)
    predicted = Network(weights.astype(np.float32), 4).predict(windows)
    np.testing.assert_allclose(
        predicted, network_outputs(weights, 4, windows), atol=1e-5
    )


def test_recursive_forecast_matches_reference():
    weights = random_weights(3)
    windows = np.random.default_rng(1).random((5, 2))
    expected = recursive_outputs({"weights": weights, "units": 3}, windows, 4)
    np.testing.assert_allclose(Network(weights, 3).forecast(windows, 4), expected)


def test_gradient_matches_finite_differences():
    weights = random_weights(3)
    rng = np.random.default_rng(2)
    windows = rng.random((4, 5))
    targets = rng.random(4)

    def loss_and_gradient(params):
        return Network(params, 3).loss_and_gradient(
            windows, targets, 0.2, np.random.default_rng(7)
        )

    steps = 1e-6 * np.eye(len(weights))
    numeric_grad = [
        (loss_and_gradient(weights + h)[0] - loss_and_gradient(weights - h)[0]) / 2e-6
        for h in steps
    ]
    np.testing.assert_allclose(loss_and_gradient(weights)[1], numeric_grad, atol=1e-8)


def test_gradient_uses_less_than_twice_prediction_memory():
    def measure_peak_bytes(operation) -> int:
        network = Network(random_weights(50).astype(np.float32), 50)
        tracemalloc.start()
        try:
            operation(network)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    rng = np.random.default_rng(0)
    windows = rng.random((32, 60), np.float32)
    targets = rng.random(32, np.float32)
    predict_bytes = measure_peak_bytes(lambda network: network.predict(windows))
    assert (
        measure_peak_bytes(
            lambda network: network.loss_and_gradient(windows, targets, 0.2, rng)
        )
        < 2 * predict_bytes
    )


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_buffers_are_cache_line_aligned(dtype):
    pool = _BufferPool(dtype)
    arrays = [pool.take(f"array{n}", n, 3) for n in range(1, 200)]
    assert {array.ctypes.data % 64 for array in arrays} == {0}
