"""NumPy implementation of the LSTM that runs inside each task: forward pass, backpropagation and Adam.

The network is two LSTM layers (Hochreiter and Schmidhuber, 1997) followed by two linear layers. All weights are stored
in one flat vector so that they can be serialized, averaged and updated together.

For a single window, NumPy call overhead exceeds the cost of the arithmetic. Weights and windows may therefore have a
leading *replica* axis, which vectorizes each call over independent networks. Every replica gets exactly the same
result as it would on its own.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

UNITS, DENSE_UNITS = 50, 25

# Adam (Kingma and Ba, 2015): learning rate, decay rates of the two moments, and epsilon to avoid division by zero.
LEARNING_RATE = 0.001
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-7

# Windows per pass through the network; small enough to keep the intermediate arrays in the CPU cache.
CHUNK, PREDICTION_CHUNK = 32, 64

# Weights per chunk of an Adam step, also sized to fit the CPU cache.
WEIGHTS_CHUNK = 32_768

CACHE_LINE_BYTES = 64

# A matrix in low-rank form (left, right), meaning left @ right, or in dense form (matrix, None).
type Factors = tuple[np.ndarray, np.ndarray | None]


def weight_shapes(units: int = UNITS) -> dict[str, tuple[int, ...]]:
    """Return the shape of each weight array, with matrices as (inputs, outputs).

    An LSTM layer's outputs are four blocks: input gate, forget gate, candidate and output gate.
    """
    return {
        "lstm1_kernel": (1, 4 * units),
        "lstm1_recurrent": (units, 4 * units),
        "lstm1_bias": (4 * units,),
        "lstm2_kernel": (units, 4 * units),
        "lstm2_recurrent": (units, 4 * units),
        "lstm2_bias": (4 * units,),
        "dense1_kernel": (units, DENSE_UNITS),
        "dense1_bias": (DENSE_UNITS,),
        "dense2_kernel": (DENSE_UNITS, 1),
        "dense2_bias": (1,),
    }


def batch_slices(size: int, batch_size: int = CHUNK) -> list[slice]:
    """Return slices that split ``size`` rows into batches of at most ``batch_size``."""
    return [slice(start, start + batch_size) for start in range(0, size, batch_size)]


def empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized array with cache-line-aligned rows, so no SIMD load or store spans two lines."""
    row_bytes = shape[-1] * np.dtype(dtype).itemsize
    n_rows = math.prod(shape[:-1])
    stride = row_bytes + -row_bytes % CACHE_LINE_BYTES
    buffer = np.empty(n_rows * stride + CACHE_LINE_BYTES, np.uint8)
    rows = buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][: n_rows * stride].reshape(
        *shape[:-1], stride
    )
    return rows[..., :row_bytes].view(dtype)


def _sequence_to_rows(sequence: np.ndarray) -> np.ndarray:
    """Reshape a time-major sequence into one matrix per replica, with a row for each time step and window."""
    return sequence.swapaxes(0, -3).reshape(
        *sequence.shape[1:-2], -1, sequence.shape[-1]
    )


def _rows_to_sequence(rows: np.ndarray, steps: int) -> np.ndarray:
    """Reshape the output of ``_sequence_to_rows`` back into a time-major sequence."""
    return rows.reshape(*rows.shape[:-2], steps, -1, rows.shape[-1]).swapaxes(0, -3)


def _matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right``, with fast paths for a single replica and for outer products."""
    if left.ndim == 2:
        return left.dot(right)
    return (np.multiply if left.shape[-1] == 1 else np.matmul)(left, right)


def _write_gradient(
    factors: list[Factors], replica: tuple[int, ...], matrices: Iterable[np.ndarray]
) -> None:
    """Expand one replica's factored gradient into ``matrices`` in place."""
    for (left, right), matrix in zip(factors, matrices):
        if right is None:
            matrix[...] = left[replica]
        else:
            np.matmul(left[replica], right[replica], matrix)


def _hidden_states(scaled_weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return an LSTM layer's hidden states as (steps, units, windows), without saving activations for backpropagation.

    In double precision an exponential costs half as much as tanh, so gates are applied by dividing by 1 + exp(-z), and
    tanh(z) is computed as 2 / (1 + exp(-2z)) - 1. Overflow to infinity gives the correct limit in both cases.
    """
    (steps, input_size, batch_size), units = inputs.shape, len(scaled_weights) // 4
    stacked_inputs = np.empty((steps + 1, units + input_size + 1, batch_size))
    c = 0
    stacked_inputs[0, :units], stacked_inputs[:-1, units:-1], stacked_inputs[:, -1] = (
        0,
        inputs,
        1,
    )
    for step in range(steps):
        z = (
            scaled_weights @ stacked_inputs[step]
            if step
            else scaled_weights[:, units:] @ stacked_inputs[0, units:]
        )
        with np.errstate(over="ignore"):
            np.exp2(z, out=z)
        z += 1
        i, f, g, o = z.reshape(4, units, batch_size)
        c = c / f + (2 / g - 1) / i
        np.divide(np.tanh(c), o, out=stacked_inputs[step + 1, :units])
    return stacked_inputs[1:, :units]


class _LSTMRecurrence:
    """Forward and backward passes of an LSTM layer for batches of a fixed ``shape``: (steps, [replicas,] windows).

    Buffers and their per-step views are allocated once and reused for every batch. Each gate has its own array because
    NumPy is several times slower on non-contiguous arrays. Index 0 of ``cells`` and ``hidden`` holds the zero initial
    state.
    """

    def __init__(self, recurrent: np.ndarray, shape: tuple[int, ...]):
        (steps, *batch_shape), units, dtype = (
            shape,
            recurrent.shape[-2],
            recurrent.dtype,
        )
        self.recurrent = recurrent
        self.sums = np.empty((*shape, 4 * units), dtype)
        self.cells, self.hidden = np.zeros((2, steps + 1, *batch_shape, units), dtype)
        self.squashed, self.cell_shares, self.d_hidden = np.zeros(
            (3, *shape, units), dtype
        )
        self.gates, self.d_gates = np.empty((2, 4, *shape, units), dtype)

        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call activates all four blocks without risk of overflow.
        self.gain = np.full(self.sums.shape[1:], 0.5, dtype)
        self.gain[..., 2 * units : 3 * units] = 1
        self.lift = 1 - self.gain

        blocks = np.moveaxis(self.sums.reshape(*shape, 4, units), -2, 1)
        gates = self.gates.swapaxes(0, 1)
        d_gates = self.d_gates.swapaxes(0, 1)
        self.ahead = list(
            zip(
                self.sums,
                blocks,
                gates,
                *self.gates,
                self.cells[1:],
                self.squashed,
                self.hidden[1:],
            )
        )
        d_gate_views = d_gates, d_gates[:, :3], d_gates[:, 3]
        self.back = list(
            zip(
                self.sums,
                blocks,
                *d_gate_views,
                self.d_hidden,
                self.cell_shares,
                self.gates[1],
            )
        )[::-1]

    def forward(self, projected_inputs: np.ndarray) -> None:
        """Compute ``hidden`` in place from the gates' input projections, given in ``_sequence_to_rows`` layout."""
        self.sums[:] = _rows_to_sequence(projected_inputs, len(self.sums))
        c, h = self.cells[0], None
        for z, blocks, gates, i, f, g, o, next_c, tanh_c, next_h in self.ahead:
            if h is not None:
                z += _matmul(h, self.recurrent)
            z *= self.gain
            np.tanh(z, z)
            z *= self.gain
            z += self.lift
            gates[...] = blocks
            c = np.add(f * c, i * g, next_c)
            h = np.multiply(o, np.tanh(c, tanh_c), next_h)

    def backward(self) -> np.ndarray:
        """Backpropagate ``d_hidden`` through time and return the gradient with respect to the input of ``forward``."""
        (i, f, g, o), (d_i, d_f, d_g, d_o), h = (
            self.gates,
            self.d_gates,
            self.hidden[1:],
        )
        np.subtract(o, h * self.squashed, self.cell_shares)
        np.multiply(g * i, 1 - i, d_i)
        np.multiply(self.cells[:-1] * f, 1 - f, d_f)
        np.multiply(i, 1 - g * g, d_g)
        np.multiply(h, 1 - o, d_o)

        d_c = 0
        next_d_z = None
        recurrent = self.recurrent.mT
        for (
            d_z,
            blocks,
            d_gates,
            d_cell_gates,
            d_output_gate,
            d_output,
            dh_dc,
            forget_gate,
        ) in self.back:
            d_h = (
                d_output
                if next_d_z is None
                else _matmul(next_d_z, recurrent) + d_output
            )
            d_c = d_c + d_h * dh_dc
            d_cell_gates *= d_c
            d_output_gate *= d_h
            blocks[...] = d_gates
            d_c, next_d_z = d_c * forget_gate, d_z
        return _sequence_to_rows(self.sums)


@dataclass(frozen=True)
class Network:
    """The weights of a network with ``units`` hidden units per LSTM layer.

    The network uses the last ``window_length`` values of each window, or the whole window if that is not set.
    """

    weights: np.ndarray
    units: int = UNITS
    window_length: int | None = None

    @classmethod
    def random(
        cls, seed: int, units: int = UNITS, window_length: int | None = None
    ) -> Self:
        """Initialize with Glorot-uniform kernels, orthogonal recurrent weights, forget bias 1 and other biases 0."""
        rng = np.random.default_rng(seed)
        network = cls(
            np.zeros(sum(map(math.prod, weight_shapes(units).values()))),
            units,
            window_length,
        )
        for name, matrix in network.matrices.items():
            if name.endswith("kernel"):
                matrix[:] = rng.uniform(-1, 1, matrix.shape) * math.sqrt(
                    6 / sum(matrix.shape)
                )
            elif name.endswith("recurrent"):
                q, r = np.linalg.qr(rng.normal(size=matrix.shape[::-1]))
                matrix[:] = (q * np.sign(r.diagonal())).T
            elif name.startswith("lstm"):
                matrix[units : 2 * units] = 1
        return network

    @cached_property
    def matrices(self) -> dict[str, np.ndarray]:
        """Named views into the flat weight vector, shaped according to ``weight_shapes``."""
        views, start = {}, 0
        for name, shape in weight_shapes(self.units).items():
            end = start + math.prod(shape)
            views[name], start = (
                self.weights[..., start:end].reshape(*self.weights.shape[:-1], *shape),
                end,
            )
        return views

    def __getstate__(self) -> dict:
        """Exclude the cached views from pickling, since they would be unpickled as independent copies."""
        return {
            "weights": self.weights,
            "units": self.units,
            "window_length": self.window_length,
        }

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Predict the next value for each row of ``histories``."""
        outputs = np.empty(len(histories))
        lstm1_weights = self._exponents("lstm1")
        lstm2_weights = self._exponents("lstm2")
        for chunk in batch_slices(len(histories), PREDICTION_CHUNK):
            hidden = _hidden_states(
                lstm2_weights,
                _hidden_states(
                    lstm1_weights, self._latest(histories[chunk]).T[:, None]
                ),
            )
            outputs[chunk] = self._linear(
                "dense2", self._linear("dense1", hidden[-1].T)
            )[:, 0]
        return outputs

    def gradient(
        self, histories: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prediction error for each window and the gradient of the mean squared error."""
        errors, factors = self._factored_gradient(
            histories, labels, self._recurrences(histories)
        )
        grads = Network(np.empty_like(self.weights), self.units)
        for replica in np.ndindex(self.weights.shape[:-1]):
            _write_gradient(
                factors,
                replica,
                [matrix[replica] for matrix in grads.matrices.values()],
            )
        return errors, grads.weights

    def batch_gradients(
        self, histories: np.ndarray, labels: np.ndarray, batch_size: int
    ) -> Iterator[list[Factors]]:
        """Lazily yield each batch's factored gradient at the current weights.

        Buffers are reused, so the factors are only valid until the next batch.
        """
        for batch in batch_slices(labels.shape[-1], batch_size):
            if not batch.start or batch.stop > labels.shape[-1]:
                recurrences = self._recurrences(histories[..., batch, :])
            yield self._factored_gradient(
                histories[..., batch, :], labels[..., batch], recurrences
            )[1]

    def _exponents(self, layer: str) -> np.ndarray:
        """Stack an LSTM layer's weights, scaled so that exp2 of the output is exp(-z), or exp(-2z) for tanh."""
        stacked = np.vstack(
            [
                self.matrices[f"{layer}_{suffix}"]
                for suffix in ("recurrent", "kernel", "bias")
            ]
        )
        return np.ascontiguousarray(
            (stacked * (np.repeat([-1, -1, -2, -1], self.units) / math.log(2))).T
        )

    def _latest(self, histories: np.ndarray) -> np.ndarray:
        length = self.window_length or histories.shape[-1]
        if length > histories.shape[-1]:
            raise ValueError(
                f"The network reads {length} values, but the windows have only {histories.shape[-1]}"
            )
        return histories[..., -length:]

    def _recurrences(self, histories: np.ndarray) -> list[_LSTMRecurrence]:
        *batch_shape, steps = self._latest(histories).shape
        return [
            _LSTMRecurrence(self.matrices[f"{layer}_recurrent"], (steps, *batch_shape))
            for layer in ("lstm1", "lstm2")
        ]

    def _factored_gradient(
        self,
        histories: np.ndarray,
        labels: np.ndarray,
        recurrences: list[_LSTMRecurrence],
    ) -> tuple[np.ndarray, list[Factors]]:
        """Return the errors and the gradients in ``weight_shapes`` order, leaving large matrices in factored form."""
        lstm1, lstm2 = recurrences
        inputs = _sequence_to_rows(
            self._latest(histories).mT.swapaxes(0, -2)[..., None]
        )
        lstm1.forward(self._linear("lstm1", inputs))
        lstm1_outputs = _sequence_to_rows(lstm1.hidden[1:])
        lstm2.forward(self._linear("lstm2", lstm1_outputs))
        dense = self._linear("dense1", lstm2.hidden[-1])
        errors = self._linear("dense2", dense)[..., 0] - labels

        d_outputs = errors[..., None] * (2 / errors.shape[-1])
        d_dense = self._linear_backward("dense2", d_outputs)
        lstm2.d_hidden[-1] = self._linear_backward("dense1", d_dense)
        d_lstm2 = lstm2.backward()
        lstm1.d_hidden[:] = _rows_to_sequence(
            self._linear_backward("lstm2", d_lstm2), len(lstm1.d_hidden)
        )
        d_lstm1 = lstm1.backward()
        return errors, [
            (_matmul(inputs.mT, d_lstm1), None),
            (_sequence_to_rows(lstm1.hidden[:-1]).mT, d_lstm1),
            (d_lstm1.sum(axis=-2), None),
            (lstm1_outputs.mT, d_lstm2),
            (_sequence_to_rows(lstm2.hidden[:-1]).mT, d_lstm2),
            (d_lstm2.sum(axis=-2), None),
            (_matmul(lstm2.hidden[-1].mT, d_dense), None),
            (d_dense.sum(axis=-2), None),
            (_matmul(dense.mT, d_outputs), None),
            (d_outputs.sum(axis=-2), None),
        ]

    def _linear(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        outputs = _matmul(inputs, self.matrices[f"{layer}_kernel"])
        outputs += self.matrices[f"{layer}_bias"][..., None, :]
        return outputs

    def _linear_backward(self, layer: str, d_outputs: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the layer's inputs."""
        return _matmul(d_outputs, self.matrices[f"{layer}_kernel"].mT)


class Learner:
    """A network and its optimizer state. ``state`` has three rows: the weights and Adam's first and second moments."""

    def __init__(
        self,
        state: np.ndarray,
        units: int = UNITS,
        window_length: int | None = None,
        updates: int = 0,
    ):
        self.state = state
        self.units = units
        self.window_length = window_length
        self.updates = updates

    @classmethod
    def start(cls, network: Network) -> Self:
        """Create a learner from a copy of ``network``, with both moments set to zero."""
        state = np.vstack([network.weights, np.zeros((2, len(network.weights)))])
        return cls(state, network.units, network.window_length)

    def with_state(self, state: np.ndarray, updates: int) -> Self:
        """Return a learner with the same architecture and the given state and update count."""
        return Learner(state, self.units, self.window_length, updates)

    def part_way_from(self, previous: Self, fraction: float) -> Self:
        """Return a copy with weights linearly interpolated from ``previous`` to this learner by ``fraction``."""
        weights = previous.state[0] + fraction * (self.state[0] - previous.state[0])
        return self.with_state(np.vstack([weights, self.state[1:]]), self.updates)

    @property
    def network(self) -> Network:
        """A network backed by a view of the weights, so it reflects later updates."""
        return Network(self.state[0], self.units, self.window_length)

    def update(self, gradient: np.ndarray) -> None:
        """Apply one Adam step in place, overwriting ``gradient`` as scratch space."""
        self.updates += 1
        self._step(self._rates(), gradient, *self.state)

    def train(self, histories: np.ndarray, labels: np.ndarray, batch_size: int) -> None:
        """Apply one Adam step per batch of ``batch_size`` windows in order, including any final partial batch.

        The forward and backward passes are vectorized over replicas. Each replica's gradient is then expanded into a
        shared buffer and applied immediately, while it is still in the CPU cache.
        """
        grads = Network(
            empty_aligned(self.state.shape[-1:], self.state.dtype), self.units
        )
        chunks = batch_slices(len(grads.weights), WEIGHTS_CHUNK)
        replicas = np.ndindex(self.state.shape[1:-1])
        views = {
            replica: [
                (grads.weights[chunk], *self.state[:, *replica, chunk])
                for chunk in chunks
            ]
            for replica in replicas
        }
        for factors in self.network.batch_gradients(histories, labels, batch_size):
            self.updates += 1
            coefficients = self._rates()
            for replica, replica_views in views.items():
                _write_gradient(factors, replica, grads.matrices.values())
                for chunk_views in replica_views:
                    self._step(coefficients, *chunk_views)

    def _rates(self) -> list[np.ndarray]:
        """Return the current step's Adam coefficients as arrays, to avoid a scalar conversion in every NumPy call."""
        bias_correction1 = 1 - BETA1**self.updates
        bias_correction2_sqrt = math.sqrt(1 - BETA2**self.updates)
        grad_scales = 1 - BETA1, (1 - BETA2) / (1 - BETA1) ** 2
        coefficients = (
            BETA1,
            BETA2,
            *grad_scales,
            EPSILON * bias_correction2_sqrt,
            LEARNING_RATE * bias_correction2_sqrt / bias_correction1,
        )
        return [np.array(coefficient, self.state.dtype) for coefficient in coefficients]

    @staticmethod
    def _step(
        coefficients: list[np.ndarray], gradient: np.ndarray, *state: np.ndarray
    ) -> None:
        weights, first_moment, second_moment = state
        beta1, beta2, grad_scale, squared_grad_scale, epsilon, step_size = coefficients
        gradient *= grad_scale
        first_moment *= beta1
        first_moment += gradient
        gradient *= gradient
        gradient *= squared_grad_scale
        second_moment *= beta2
        second_moment += gradient
        step = np.sqrt(second_moment, gradient)
        step += epsilon
        np.divide(first_moment, step, step)
        step *= step_size
        weights -= step
