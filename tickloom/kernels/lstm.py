"""Forecasting model with two LSTM layers and a linear output, applied to batches of windows.

Weights are flattened into one vector in row-major order: each layer's input weights,
recurrent weights and bias, followed by the output weights and bias. A layer's columns are its
gates in the order input, forget, candidate, output.

Arrays use a (step, feature, window) layout so that each gate is contiguous within a step.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

# Windows times units per scoring batch: large enough to amortize call overhead, small enough to fit in cache.
_SCORING_CELLS = 4_096
# NumPy aligns arrays to 16 bytes only, so most of its wide loads and stores would straddle two cache lines.
_CACHE_LINE_BYTES = 64


def weight_count(units):
    """Return the length of the weight vector. ``units`` may be an integer or a Column."""
    return 12 * units * units + 13 * units + 1


def _split_weights(
    vector: np.ndarray, units: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ``vector`` into views of the two layer matrices and the output weights with their bias."""
    layer1, layer2, output = np.split(
        vector, [(units + 2) * 4 * units, len(vector) - units - 1]
    )
    return layer1.reshape(-1, 4 * units), layer2.reshape(-1, 4 * units), output


def initial_weights(units: int, rng: np.random.Generator) -> np.ndarray:
    """Initialize Glorot-uniform input weights, orthogonal recurrent weights and a forget bias of 1."""

    def sample_glorot_uniform(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(6 / (fan_in + fan_out))

    weights = np.zeros(weight_count(units), np.float32)
    layer1, layer2, output = _split_weights(weights, units)
    for matrix, n_inputs in ((layer1, 1), (layer2, units)):
        q, r = np.linalg.qr(rng.standard_normal((4 * units, units)))
        matrix[:n_inputs] = sample_glorot_uniform(n_inputs, 4 * units)
        matrix[n_inputs:-1] = (q * np.sign(np.diag(r))).T
        matrix[-1, units : 2 * units] = 1
    output[:-1] = sample_glorot_uniform(units, 1)[:, 0]
    return weights


class _BufferPool:
    """Named buffers reused across batches to avoid the page faults caused by new allocations."""

    def __init__(self, dtype: np.dtype) -> None:
        self._arrays = defaultdict(lambda: np.empty(0, dtype))

    def take(self, name: str, *shape: int) -> np.ndarray:
        """Return a cache-line-aligned buffer of the given shape. Its contents are undefined."""
        size = math.prod(shape)
        if len(self._arrays[name]) < size:
            padded = np.empty_like(self._arrays[name], shape=size + _CACHE_LINE_BYTES)
            self._arrays[name] = padded[
                -padded.ctypes.data % _CACHE_LINE_BYTES // padded.itemsize :
            ]
        return self._arrays[name][:size].reshape(shape)


class _Layer:
    """A single LSTM layer. The backward pass uses the shared ``scratch`` pool, one layer at a time."""

    def __init__(self, matrix: np.ndarray, scratch: _BufferPool) -> None:
        self.matrix = matrix
        self.units = matrix.shape[1] // 4
        self.n_inputs = len(matrix) - self.units - 1
        self.memory = _BufferPool(matrix.dtype)
        self.scratch = scratch

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass from a zero initial state and return the output of every step."""
        (steps, _, batch_size), get_buffer = inputs.shape, self.memory.take
        # Per-step operands of the matrix product: the input, the previous output and a 1 for the bias.
        stacked = get_buffer("stacked", steps + 1, len(self.matrix), batch_size)
        stacked[0], stacked[:, -1], stacked[:-1, : self.n_inputs] = 0, 1, inputs
        # Per step: the previous cell state, then the four gates.
        state = get_buffer("state", steps + 1, 5, self.units, batch_size)
        state[0, 0] = 0
        tanh_cells = get_buffer("squashed", steps, self.units, batch_size)
        outputs = stacked[1:, self.n_inputs : -1]
        self.last_pass = stacked[:-1], state[:-1], tanh_cells, outputs

        # tanh(z) = 2 sigmoid(2z) - 1, so a single exp call covers all four gates.
        gain = get_buffer("gain", 4 * self.units, batch_size)
        gain.reshape(4, -1)[:] = [[1], [1], [2], [1]]
        matrix = np.multiply(
            self.matrix.T, -gain[:, :1], get_buffer("matrix", *self.matrix.T.shape)
        )
        one = np.ones((), state.dtype)
        forget_term, input_term = products = get_buffer(
            "products", 2, self.units, batch_size
        )
        per_step = zip(
            stacked,
            state[:, 1:].reshape(-1, *gain.shape),
            state,
            state[1:, 0],
            tanh_cells,
            outputs,
        )
        # Overflow in exp is safe to ignore: the sigmoid correctly saturates at 0.
        with np.errstate(over="ignore"):
            for operands, gates, step_state, cell, tanh_cell, output in per_step:
                np.dot(matrix, operands, gates)
                np.exp(gates, gates)
                np.add(gates, one, gates)
                np.divide(gain, gates, gates)
                candidate = step_state[3]
                np.subtract(candidate, one, candidate)
                np.multiply(step_state[:2], step_state[2:4], products)
                np.add(forget_term, input_term, cell)
                np.tanh(cell, tanh_cell)
                np.multiply(step_state[4], tanh_cell, output)
        return outputs

    def backward(self, d_outputs: np.ndarray, d_matrix: np.ndarray) -> np.ndarray:
        """Backpropagate ``d_outputs`` through the last forward pass, fill ``d_matrix`` and return input gradients."""
        stacked, state, tanh_cells, outputs = self.last_pass
        (steps, units, batch_size), get_buffer = tanh_cells.shape, self.scratch.take
        # Reuse these buffers at every step so they stay in cache regardless of window length.
        d_gates = get_buffer("d_gates", 4 * units, batch_size)
        factor = get_buffer("factor", units, batch_size)
        d_in, d_forget, d_candidate, d_out = d_gates.reshape(4, units, batch_size)
        d_cell = get_buffer("d_cell", units, batch_size)
        d_operands = get_buffer("d_operands", len(self.matrix) - 1, batch_size)
        d_cell[:], d_operands[:] = 0, 0
        d_input, d_output = np.split(d_operands, [self.n_inputs])
        d_inputs = get_buffer("d_inputs", steps, self.n_inputs, batch_size)
        all_gates = get_buffer("all_gates", 4 * units, steps, batch_size)
        matrix = self.matrix[:-1]
        gates = state[:, 1:].reshape(steps, -1, batch_size)
        one = np.ones((), state.dtype)
        per_step = zip(range(steps), *state.swapaxes(0, 1), tanh_cells, outputs)
        for (
            step,
            prev_cell,
            input_gate,
            forget_gate,
            candidate,
            output_gate,
            tanh_cell,
            output,
        ) in reversed([*per_step]):
            # Local derivatives of the cell state (the output, for the output gate) with respect to each
            # gate's pre-activation, and of the output with respect to the cell state.
            np.subtract(one, gates[step], d_gates)
            d_in *= np.multiply(input_gate, candidate, factor)
            d_candidate *= np.add(input_gate, factor, factor)
            d_forget *= np.multiply(forget_gate, prev_cell, factor)
            d_out *= output
            d_output_d_cell = np.subtract(
                output_gate, np.multiply(output, tanh_cell, factor), factor
            )

            d_output += d_outputs[step]
            d_cell += np.multiply(d_output, d_output_d_cell, factor)
            d_in *= d_cell
            d_forget *= d_cell
            d_candidate *= d_cell
            d_out *= d_output
            d_cell *= forget_gate
            np.dot(matrix, d_gates, d_operands)
            d_inputs[step], all_gates[:, step] = d_input, d_gates
        # Flatten the step and window axes so a single matrix product sums over both.
        all_operands = get_buffer("all_operands", len(self.matrix), steps, batch_size)
        all_operands[:] = stacked.swapaxes(0, 1)
        np.dot(
            all_operands.reshape(-1, steps * batch_size),
            all_gates.reshape(-1, steps * batch_size).T,
            d_matrix,
        )
        return d_inputs


class Network:
    """Two-layer LSTM network. ``weights`` is not copied, so in-place updates affect the network."""

    def __init__(self, weights: np.ndarray, units: int) -> None:
        self.weights = weights
        self.units = units
        layer1, layer2, self._output = _split_weights(weights, units)
        self._memory = _BufferPool(weights.dtype)
        self._first, self._second = _Layer(layer1, self._memory), _Layer(
            layer2, self._memory
        )

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Predict the next value for each row of ``windows``."""
        predictions = np.empty(len(windows), self.weights.dtype)
        batch_size = max(1, _SCORING_CELLS // self.units)
        for start in range(0, len(windows), batch_size):
            features = self._second.forward(
                self._first.forward(windows[start : start + batch_size].T[:, None])
            )[-1]
            predictions[start : start + batch_size] = (
                self._output[:-1] @ features + self._output[-1]
            )
        return predictions

    def forecast(self, windows: np.ndarray, steps: int) -> np.ndarray:
        """Forecast the next ``steps`` values for each window autoregressively."""
        length = windows.shape[1]
        extended = np.pad(windows, ((0, 0), (0, steps)))
        for step in range(steps):
            extended[:, length + step] = self.predict(extended[:, step : length + step])
        return extended[:, length:]

    def loss_and_gradient(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Compute the batch's mean squared error and its gradient, applying dropout after each layer."""
        (batch_size, steps), get_buffer = windows.shape, self._memory.take
        masks = rng.random(
            dtype=self.weights.dtype,
            out=get_buffer("masks", steps + 1, self.units, batch_size),
        )
        np.multiply(masks >= dropout, 1 / (1 - dropout), masks, dtype=masks.dtype)
        hidden_buffer = get_buffer("between", steps, self.units, batch_size)
        np.multiply(self._first.forward(windows.T[:, None]), masks[:-1], hidden_buffer)
        features = self._second.forward(hidden_buffer)[-1] * masks[-1]
        errors = self._output[:-1] @ features + self._output[-1] - targets

        gradient = np.empty_like(self.weights)
        d_layer1, d_layer2, d_output = _split_weights(gradient, self.units)
        d_prediction = errors * (2 / batch_size)
        d_output[:-1], d_output[-1] = features @ d_prediction, d_prediction.sum()
        hidden_buffer[:-1], hidden_buffer[-1] = (
            0,
            np.outer(self._output[:-1], d_prediction) * masks[-1],
        )
        self._first.backward(
            np.multiply(
                self._second.backward(hidden_buffer, d_layer2),
                masks[:-1],
                hidden_buffer,
            ),
            d_layer1,
        )
        return float(np.square(errors, dtype=np.float64).mean()), gradient
