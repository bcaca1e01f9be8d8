"""Applying per-ticker models to per-ticker windows."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    isnull,
    lit,
    size,
    transform,
    when,
)

from barcast.functions.numeric import is_finite
from barcast.models.network import NetworkConfig
from barcast.models.tasks import window_outputs
from barcast.operators.scaling import inverse_scale


def join_models_to_windows(
    models: DataFrame,
    windows: DataFrame,
    weight_count: int,
    key: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Put each model beside its ticker's row of ``windows``, and add its status.

    That is 'bad_weights' unless it has exactly ``weight_count`` finite weights, else 'no_window'
    if the ticker has no x, else 'ok'.
    """
    status = (
        when(~_has_valid_weights(col("weights"), weight_count), "bad_weights")
        .when(isnull("x"), "no_window")
        .otherwise("ok")
    )
    return models.join(windows, list(key), "left").withColumn("status", status)


def score_models(
    matched: DataFrame, network: NetworkConfig, steps: int, stride: int = 1
) -> DataFrame:
    """Replace the weights by ``predictions``, one for each window of ``steps`` rows in x, ``stride`` apart.

    label_mean and label_scale undo the label's scaling. Models that are not 'ok' get null.
    """

    @arrow_udf("array<double>")
    def forward(weights: pa.Array, history: pa.Array) -> pa.Array:
        return window_outputs(network, steps, stride, weights, history)

    # Unless marked so, the call would be repeated inside every later filter on its result.
    once = forward.asNondeterministic()
    outputs = once(when(col("status") == "ok", col("weights")), "x")
    predictions = transform("outputs", lambda output: inverse_scale(output, "label"))
    scored = matched.withColumn("outputs", outputs).withColumn(
        "predictions", predictions
    )
    return scored.drop("weights", "outputs")


def _has_valid_weights(weights: Column, count: int) -> Column:
    # The search is true if it meets NaN and null if it meets a null, and far faster than forall.
    has_holes = array_contains(weights, lit(math.nan).cast("float"))
    bounded = is_finite(array_min(weights)) & is_finite(array_max(weights))
    return ((size(weights) == count) & ~has_holes & bounded).eqNullSafe(True)
