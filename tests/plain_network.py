"""Single-window reference implementation of the networks, used to verify the batched code."""

import numpy as np

from barcast.models.network import NetworkConfig


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


def reference_output(network: NetworkConfig, weights, window) -> float:
    window, remaining = np.array(window), np.array(weights, dtype=float)
    num_features, units = window.shape[1], network.lstm_units

    def take_weights(*shape: int) -> np.ndarray:
        nonlocal remaining
        chunk, remaining = np.split(remaining, [np.prod(shape)])
        return chunk.reshape(shape)

    kernel, recurrent_kernel, bias = (
        take_weights(num_features, 4 * units),
        take_weights(units, 4 * units),
        take_weights(4 * units),
    )
    state, cell, states = np.zeros(units), np.zeros(units), []
    for row in window:
        i, f, g, o = np.split(row @ kernel + state @ recurrent_kernel + bias, 4)
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        state = sigmoid(o) * np.tanh(cell)
        states.append(state)
    if network.pooling == "attention":
        states = [
            np.average(states, axis=0, weights=np.exp(states @ query))
            for query in states
        ]
    hidden = state if network.pooling == "last" else np.mean(states, axis=0)
    if network.dense_units:
        hidden = np.maximum(
            hidden @ take_weights(units, network.dense_units)
            + take_weights(network.dense_units),
            0,
        )
    output = hidden @ take_weights(len(hidden)) + take_weights(1)[0]
    assert len(remaining) == 0
    return float(sigmoid(output) if network.is_classifier else output)


def reference_loss(network: NetworkConfig, weights, windows, labels) -> float:
    outputs = np.array([reference_output(network, weights, x) for x in windows])
    labels = np.array(labels)
    if network.is_classifier:
        return float(-np.log(np.where(labels == 1, outputs, 1 - outputs)).mean())
    return float(((outputs - labels) ** 2).mean())
