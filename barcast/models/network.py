"""NumPy training and inference for the small LSTM networks that run inside a single task.

Implemented from the papers: Hochreiter and Schmidhuber 1997 and Gers et al. 2000 (LSTM), Luong et al.
2015 (dot-product attention), Srivastava et al. 2014 (dropout) and Kingma and Ba 2015 (Adam).

Each model is a flat weight vector with matrices in row-major order: input weights (F x 4H), recurrent
weights (H x 4H) and bias (4H), with gates ordered input, forget, candidate, output; then the optional
dense matrix and bias; then the output weights and bias. Functions take a stack of these vectors, one
row per model, to vectorize NumPy calls across models. Models in a stack are numerically independent.

This module imports nothing from the package because it is pickled by value for the executors.
"""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np

ADAM_BETA_1 = 0.9
ADAM_BETA_2 = 0.999
ADAM_EPSILON = 1e-7
# The final partial batch of an epoch is padded to a multiple of this many samples.
BATCH_GRAIN = 8


class NetworkConfig(NamedTuple):
    """Network architecture and training hyperparameters."""

    lstm_units: int
    pooling: Literal["attention", "mean", "last"]
    dense_units: int
    is_classifier: bool
    learning_rate: float
    epochs: int
    batch_size: int
    dropout: float = 0.2

    def layer_shapes(self, features: int) -> list[tuple[int, int]]:
        """Return the shape of each layer's weight matrix, including the bias as its last row."""
        dense = [(self.lstm_units + 1, self.dense_units)] if self.dense_units else []
        output = ((self.dense_units or self.lstm_units) + 1, 1)
        return [(features + self.lstm_units + 1, 4 * self.lstm_units), *dense, output]

    def weight_count(self, features: int) -> int:
        return sum(rows * columns for rows, columns in self.layer_shapes(features))


def init_weights(
    network: NetworkConfig, features: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize Glorot-uniform weights, an orthogonal recurrent matrix and a forget-gate bias of one."""
    units = network.lstm_units
    weights = np.zeros((1, network.weight_count(features)))
    lstm, *head = (layer[0] for layer in _layer_views(network, features, weights))
    for matrix in (lstm[:features], *(layer[:-1] for layer in head)):
        limit = np.sqrt(6 / sum(matrix.shape))
        matrix[:] = rng.uniform(-limit, limit, matrix.shape)
    q, r = np.linalg.qr(rng.standard_normal((4 * units, units)))
    lstm[features:-1] = (q * np.sign(np.diag(r))).T
    lstm[-1, units : 2 * units] = 1
    return weights[0]


def predict(network: NetworkConfig, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return predictions (model, sample) for windows ``x`` (sample, step, feature), with dropout disabled."""
    raw_outputs = _compute_raw_outputs(network, weights, x)
    return _sigmoid(raw_outputs) if network.is_classifier else raw_outputs


def mean_loss(
    network: NetworkConfig, weights: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return each model's mean cross-entropy or mean squared error, with dropout disabled."""
    raw_outputs = _compute_raw_outputs(network, weights, x)
    losses = (
        np.logaddexp(0, raw_outputs) - raw_outputs * y
        if network.is_classifier
        else (raw_outputs - y) ** 2
    )
    return losses.mean(axis=1)


def constant_baseline_loss(network: NetworkConfig, y: np.ndarray) -> float:
    """Return the loss of the best constant prediction: the entropy or variance of the labels."""
    if not network.is_classifier:
        return float(y.var())
    return float(sum(p * np.log(1 / p) for p in (y.mean(), 1 - y.mean()) if p > 0))


def train(
    network: NetworkConfig,
    start: np.ndarray,
    samples: Sequence[tuple[np.ndarray, np.ndarray]],
    rngs: Sequence[np.random.Generator | None],
) -> np.ndarray:
    """Train with Adam from the initial weights ``start``, using their dtype.

    Each model has its own samples (x, y) and random generator. A generator of None disables shuffling
    and dropout. Returns the weight history indexed by (model, epoch), where epoch 0 is ``start``.
    """
    weights = start.copy()
    x, y = (np.concatenate(parts, dtype=weights.dtype) for parts in zip(*samples))
    counts = [len(labels) for _, labels in samples]
    batches_per_epoch = [math.ceil(count / network.batch_size) for count in counts]
    plans = [
        _plan(network, count, max(batches_per_epoch), rng)
        for count, rng in zip(counts, rngs, strict=True)
    ]
    indices, sample_weights, dropout_masks = (
        np.stack(part, axis=1) for part in zip(*plans)
    )
    indices += np.cumsum([0, *counts[:-1]])[:, None]
    block_counts = np.ceil(
        np.count_nonzero(sample_weights, axis=2) / BATCH_GRAIN
    ).astype(int)
    sizes = np.minimum(block_counts * BATCH_GRAIN, network.batch_size)

    _warm_up_blas_workspace(weights.dtype)
    nets = {
        size: _ForwardBackwardPass(network, weights, size, *x.shape[1:])
        for size in np.unique(sizes).tolist()
    }
    optimizer = _Adam(weights, network.learning_rate)
    gradient = np.zeros_like(weights)
    history = np.repeat(start[:, None], network.epochs + 1, axis=1)
    for step, (batch, loss_weights) in enumerate(
        zip(indices, sample_weights.astype(weights.dtype))
    ):
        # Compute each model's gradient at its own padded batch size, so other models cannot affect its rounding.
        for size in set(sizes[step].tolist()):
            idx = batch[:, :size]
            grad = nets[size].gradient(
                x[idx], y[idx], loss_weights[:, :size], dropout_masks[step, :, :size]
            )
            np.copyto(gradient, grad, where=sizes[step, :, None] == size)
        optimizer.step(gradient)
        for model, num_batches in enumerate(batches_per_epoch):
            epoch, step_in_epoch = divmod(step + 1, num_batches)
            if step_in_epoch == 0 and epoch <= network.epochs:
                history[model, epoch] = weights[model]
    return history


def _plan(
    network: NetworkConfig, count: int, batches: int, rng: np.random.Generator | None
) -> list[np.ndarray]:
    """Return sample indices, loss weights and dropout masks, each indexed by (step, batch position).

    The final partial batch of an epoch is padded with zero-weight samples. A model that needs fewer
    than ``batches`` batches per epoch finishes early, and its remaining steps are padding.
    """
    size = network.batch_size
    width = network.dense_units or network.lstm_units
    positions = np.arange(math.ceil(count / size) * size)
    sample_weights = (positions < count) / np.minimum(
        size, count - positions // size * size
    )
    indices = np.tile(positions % count, (network.epochs, 1))
    dropout_masks = np.ones(size * width, np.float32)
    if rng is not None:
        indices[:, :count] = rng.permuted(indices[:, :count], axis=1)
        dropout_masks = (
            rng.random(indices.size * width) >= network.dropout
        ) / np.float32(1 - network.dropout)
    shape = (batches * network.epochs, size)
    return [
        np.resize(indices, shape),
        np.resize(sample_weights, shape),
        np.resize(dropout_masks, (*shape, width)),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _layer_views(
    network: NetworkConfig, features: int, weights: np.ndarray
) -> list[np.ndarray]:
    """Return a (model, input + bias, output) view into the flat weights for each layer."""
    shapes = network.layer_shapes(features)
    parts = np.split(
        weights, np.cumsum([rows * columns for rows, columns in shapes[:-1]]), axis=1
    )
    return [part.reshape(-1, *shape) for part, shape in zip(parts, shapes)]


def _compute_raw_outputs(
    network: NetworkConfig, weights: np.ndarray, x: np.ndarray
) -> np.ndarray:
    size = min(len(x), network.batch_size)
    net = _ForwardBackwardPass(network, weights, size, *x.shape[1:])
    batches = np.resize(x, (math.ceil(len(x) / size), 1, size, *x.shape[1:]))
    return np.hstack([net.outputs(batch) for batch in batches])[:, : len(x)]


def _aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, which makes vector loads markedly faster."""
    nbytes = int(np.prod(shape)) * dtype.itemsize
    buffer = np.zeros(nbytes + 64, np.uint8)
    return buffer[-buffer.ctypes.data % 64 :][:nbytes].view(dtype).reshape(shape)


def _warm_up_blas_workspace(dtype: np.dtype) -> None:
    """Pre-fault the BLAS workspace with a matmul that uses more of it than training does.

    BLAS kernels prefetch past their operands. If that memory has never been written, it is not yet
    mapped, and a small matmul can take two thirds longer.
    """
    np.ones((128, 256), dtype) @ np.ones((256, 128), dtype)


class _Adam:
    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.first = np.zeros_like(weights)
        self.second = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights in place, overwriting ``gradient`` as scratch space.

        The moments are stored as exponentially decayed sums. Dividing them by the sum of their decay
        factors applies Adam's bias correction without an extra pass over the weights.
        """
        self.steps += 1
        first_correction = (1 - ADAM_BETA_1**self.steps) / (1 - ADAM_BETA_1)
        second_correction_sqrt = (
            (1 - ADAM_BETA_2**self.steps) / (1 - ADAM_BETA_2)
        ) ** 0.5
        self.first *= ADAM_BETA_1
        self.first += gradient
        self.second *= ADAM_BETA_2
        self.second += np.square(gradient, gradient)
        update = np.sqrt(self.second, gradient)
        update += ADAM_EPSILON * second_correction_sqrt
        np.divide(self.first, update, update)
        update *= self.rate * second_correction_sqrt / first_correction
        self.weights -= update


class _Lstm:
    """LSTM layer for a fixed batch size, with preallocated, reusable buffers.

    Buffers are indexed (step, unit, model, sample), so each gate of a step is contiguous in memory.
    """

    def __init__(self, matrix: np.ndarray, batch: int, steps: int, features: int):
        num_models, num_inputs, width = matrix.shape
        units, dtype = width // 4, matrix.dtype
        self.matrix, self.features = matrix, features
        self.inputs = _aligned_zeros(dtype, steps + 1, num_inputs, num_models, batch)
        self.inputs[:, -1] = 1
        self.states = self.inputs[1:, features:-1]
        self.gates = _aligned_zeros(dtype, steps, 4, units, num_models, batch)
        self.cell_slope, self.forget = _aligned_zeros(
            dtype, 2, steps, units, num_models, batch
        )
        self.work = _aligned_zeros(dtype, 4, units, num_models, batch)
        self.gradient_work = _aligned_zeros(dtype, 2, num_models, num_inputs, width)
        # sigmoid(z) = (tanh(z / 2) + 1) / 2, so a single tanh call computes all four gates.
        self.halves = np.repeat([0.5, 0.5, 1, 0.5], units).astype(dtype)
        self.steps = [
            (
                self.inputs[t].swapaxes(0, 1),
                gates.reshape(width, num_models, batch).swapaxes(0, 1),
                gates,
                gates[:2],
                *gates,
                self.states[t],
                self.cell_slope[t],
                self.forget[t],
            )
            for t, gates in enumerate(self.gates)
        ]

    def forward(self, x: np.ndarray, training: bool) -> np.ndarray:
        """Return the hidden states for ``x`` (model, sample, step, feature).

        During training, each gate is overwritten with the local derivative that ``backward`` needs.
        """
        self.inputs[:-1, : self.features] = x.transpose(2, 3, 0, 1)
        matrix = (self.matrix * self.halves).swapaxes(1, 2)
        if training:
            # One contiguous copy is cheaper than a transposed operand in every step's matmul.
            matrix = matrix.copy()
        half = np.array(0.5, matrix.dtype)
        one = np.array(1, matrix.dtype)
        input_term, forget_term, cell, tanh_cell = self.work
        cell_terms = self.work[:2]
        cell[:] = 0
        for (
            inputs,
            preactivations,
            gates,
            input_forget_gates,
            i,
            f,
            g,
            o,
            state,
            cell_deriv,
            forget,
        ) in self.steps:
            np.matmul(matrix, inputs, preactivations)
            np.tanh(gates, gates)
            input_forget_gates *= half
            input_forget_gates += half
            o *= half
            o += half
            np.add(
                np.multiply(i, g, input_term), np.multiply(f, cell, forget_term), cell
            )
            np.multiply(o, np.tanh(cell, tanh_cell), state)
            if training:
                forget[:] = f
                np.subtract(o, np.multiply(state, tanh_cell, tanh_cell), cell_deriv)
                np.subtract(i, np.multiply(input_term, g, g), g)
                np.multiply(
                    np.subtract(one, input_forget_gates, input_forget_gates),
                    cell_terms,
                    input_forget_gates,
                )
                np.multiply(np.subtract(one, o, o), state, o)
        return self.states

    def backward(self, d_states: np.ndarray, d_matrix: np.ndarray) -> None:
        """Backpropagate ``d_states`` through time and write the weight gradient to ``d_matrix``."""
        recurrent = self.matrix[:, self.features : -1]
        d_state, d_cell = self.work[:2]
        self.work[:2] = 0
        total_grad, step_grad = self.gradient_work
        total_grad[:] = 0
        for t in reversed(range(len(self.steps))):
            inputs, d_preactivations, _, _, i, f, g, o, _, cell_deriv, forget = (
                self.steps[t]
            )
            d_state += d_states[t]
            d_cell += np.multiply(d_state, cell_deriv, cell_deriv)
            i *= d_cell
            f *= d_cell
            g *= d_cell
            o *= d_state
            total_grad += np.matmul(inputs, d_preactivations.swapaxes(1, 2), step_grad)
            if t:
                d_cell *= forget
                np.matmul(recurrent, d_preactivations, d_state.swapaxes(0, 1))
        d_matrix[:] = total_grad


class _ForwardBackwardPass:
    """Forward and backward passes through the full network for a fixed batch size."""

    def __init__(
        self,
        network: NetworkConfig,
        weights: np.ndarray,
        batch: int,
        steps: int,
        features: int,
    ):
        self.network = network
        self.d_weights = np.zeros_like(weights)
        lstm, *self.head = _layer_views(network, features, weights)
        self.d_lstm, *self.d_head = _layer_views(network, features, self.d_weights)
        self.lstm = _Lstm(lstm, batch, steps, features)
        self.pool = {
            "attention": _attention_pooling,
            "mean": _mean_pooling,
            "last": _last_step_pooling,
        }[network.pooling]

    def outputs(self, x: np.ndarray) -> np.ndarray:
        pooled, _ = self.pool(self.lstm.forward(x, training=False))
        return self._affine(-1, self._hidden(pooled))[..., 0]

    def gradient(
        self, x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray, kept: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the loss weighted by ``sample_weights``, using the scaled dropout mask ``kept``."""
        pooled, pool_backward = self.pool(self.lstm.forward(x, training=True))
        hidden = self._hidden(pooled) * kept
        raw_outputs = self._affine(-1, hidden)[..., 0]
        d_outputs = (
            _sigmoid(raw_outputs) - y
            if self.network.is_classifier
            else 2 * (raw_outputs - y)
        )
        d_hidden = (
            self._affine_backward(-1, hidden, (d_outputs * sample_weights)[..., None])
            * kept
        )
        if self.network.dense_units:
            d_hidden = self._affine_backward(0, pooled, d_hidden * (hidden > 0))
        self.lstm.backward(pool_backward(d_hidden), self.d_lstm)
        return self.d_weights

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return (
            np.maximum(self._affine(0, pooled), 0)
            if self.network.dense_units
            else pooled
        )

    def _affine(self, layer: int, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.head[layer][:, :-1] + self.head[layer][:, -1:]

    def _affine_backward(
        self, layer: int, inputs: np.ndarray, d_outputs: np.ndarray
    ) -> np.ndarray:
        self.d_head[layer][:, :-1] = inputs.swapaxes(1, 2) @ d_outputs
        self.d_head[layer][:, -1] = d_outputs.sum(axis=1)
        return d_outputs @ self.head[layer][:, :-1].swapaxes(1, 2)


# Each pooling function reduces hidden states (step, unit, model, sample) to (model, sample, unit)
# and returns the result together with its backward function.


def _last_step_pooling(states: np.ndarray):
    def backward(d_pooled: np.ndarray) -> np.ndarray:
        d_states = np.zeros(states.shape, states.dtype)
        d_states[-1] = d_pooled.transpose(2, 0, 1)
        return d_states

    return states[-1].transpose(1, 2, 0), backward


def _mean_pooling(states: np.ndarray):
    def backward(d_pooled: np.ndarray) -> list[np.ndarray]:
        return [d_pooled.transpose(2, 0, 1).copy() / len(states)] * len(states)

    return states.sum(axis=0).transpose(1, 2, 0) / len(states), backward


def _attention_pooling(states: np.ndarray):
    """Average softmax(H H') H over steps, computed as a single weighted sum of the hidden states H."""
    steps, units, num_models, batch_size = states.shape
    # Matmul kernels use four-column tiles and are slow on a remainder, so zero-pad the last tile.
    padded = np.empty(
        (num_models, batch_size, 4 * math.ceil(steps / 4), units), states.dtype
    )
    padded[:, :, :steps], padded[:, :, steps:] = states.transpose(2, 3, 0, 1), 0
    hidden = padded[:, :, :steps]
    # Put the key axis first, because NumPy reduces over a leading axis much faster than a short trailing one.
    attention = (
        (hidden @ padded.swapaxes(2, 3))[..., :steps].transpose(2, 0, 1, 3).copy()
    )
    np.exp(attention - attention.max(axis=0), attention)
    attention /= attention.sum(axis=0) * steps
    step_weights = np.einsum("kmbq->mbk", attention, order="C")[:, :, None]

    def backward(d_pooled: np.ndarray) -> np.ndarray:
        d_step_weights = (hidden @ d_pooled[..., None]).transpose(2, 0, 1, 3)
        d_scores = attention * d_step_weights
        d_scores -= attention * (d_scores.sum(axis=0) * steps)
        d_scores = d_scores.transpose(1, 2, 0, 3)
        d_hidden = np.add(d_scores, d_scores.swapaxes(2, 3), order="C") @ hidden
        d_hidden += np.einsum("mbk,mbu->mbku", step_weights[:, :, 0], d_pooled)
        return d_hidden.transpose(2, 3, 0, 1).copy()

    return (step_weights @ hidden)[:, :, 0], backward
