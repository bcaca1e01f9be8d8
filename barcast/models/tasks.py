"""Executor-side training and inference on Arrow batches with one row per model.

This module and ``network`` are pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, islice
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

from barcast.models.network import (
    NetworkConfig,
    constant_baseline_loss,
    init_weights,
    mean_loss,
    predict,
    train,
)

cloudpickle.register_pickle_by_value(sys.modules[NetworkConfig.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Row = dict[str, Any]


def map_stacks(
    work: Callable[[Sequence[pa.StructScalar]], Iterable[Row]],
    stack: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to exactly ``stack`` rows at a time, producing one result per input row.

    A final partial stack is padded by repeating its last row. Fixed shapes keep the floating-point
    operations the same, so a model is bitwise reproducible regardless of which others share its stack.
    """
    for rows in batched(
        (row for batch in batches for row in batch.to_struct_array()), stack
    ):
        with np.errstate(all="ignore"):
            results = list(
                islice(work(rows + rows[-1:] * (stack - len(rows))), len(rows))
            )
        yield pa.RecordBatch.from_pylist(results, schema)


def fit_stack(network: NetworkConfig, rows: Sequence[pa.StructScalar]) -> Iterator[Row]:
    """Train models from scratch in single precision."""
    samples = [_extract_samples(row) for row in rows]
    rngs = [np.random.default_rng(row["seed"].as_py() % 2**64) for row in rows]
    num_features = samples[0][0].shape[2]
    initial_weights = np.array(
        [init_weights(network, num_features, rng) for rng in rngs], np.float32
    )
    for row, (x, y), history in zip(
        rows, samples, train(network, initial_weights, samples, rngs)
    ):
        (loss,) = mean_loss(network, history[-1:].astype(np.float64), x, y)
        is_finite = np.isfinite(loss) and np.isfinite(history[-1]).all()
        yield _extract_metadata(row) | {
            "baseline_loss": constant_baseline_loss(network, y),
            "loss": loss if is_finite else None,
            "weights": history[-1] if is_finite else None,
            "error_text": None if is_finite else "the fit turned non-finite",
        }


def refit_stack(
    network: NetworkConfig, rows: Sequence[pa.StructScalar]
) -> Iterator[Row]:
    """Continue training saved models in double precision, without shuffling or dropout."""
    samples = [_extract_samples(row) for row in rows]
    initial_weights = np.array([_to_float_vector(row["weights"]) for row in rows])
    for row, (x, y), history in zip(
        rows, samples, train(network, initial_weights, samples, [None] * len(rows))
    ):
        yield _extract_metadata(row) | {
            "losses": mean_loss(network, history, x, y),
            "weights": history[-1],
        }


def window_outputs(
    network: NetworkConfig, steps: int, stride: int, weights: pa.Array, rows: pa.Array
) -> pa.Array:
    """Return each model's double-precision predictions for sliding windows spaced ``stride`` rows apart."""
    with np.errstate(all="ignore"):
        outputs = [
            (
                predict(
                    network,
                    _to_float_vector(model_weights)[None],
                    _sliding_windows(history, steps)[::stride],
                )[0]
                if model_weights.is_valid and history.is_valid
                else None
            )
            for model_weights, history in zip(weights, rows)
        ]
    return pa.array(outputs, pa.list_(pa.float64()))


def _extract_metadata(row: pa.StructScalar) -> Row:
    scalar_fields = {
        name: value.as_py()
        for name, value in row.items()
        if not pa.types.is_nested(value.type)
    }
    return scalar_fields | {"samples": len(row["train_y"])}


def _extract_samples(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    feature_rows = row["train_rows"]
    y = _to_float_vector(row["train_y"])
    return _sliding_windows(feature_rows, len(feature_rows) - len(y) + 1), y


def _to_float_vector(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False).astype(np.float64)


def _sliding_windows(rows: pa.ListScalar, steps: int) -> np.ndarray:
    matrix = rows.values.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return sliding_window_view(matrix, steps, axis=0).swapaxes(1, 2)
