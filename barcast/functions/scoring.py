"""Compute expected returns, projected prices and confidence scores from ensemble predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    forall,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from barcast.functions.numeric import as_column, clamp, is_finite


def all_finite(predictions: Column | str) -> Column:
    """Check that every prediction in the array is non-null and finite."""
    return forall(
        predictions, lambda prediction: prediction.isNotNull() & is_finite(prediction)
    )


def ensemble_mean(predictions: Column | str) -> Column:
    """Return the unweighted mean, summed in array order so that it never depends on partitioning."""
    return try_divide(
        aggregate(predictions, lit(0.0), lambda acc, x: acc + x), size(predictions)
    )


def ensemble_stddev(predictions: Column | str) -> Column:
    """Return the population standard deviation, which is exactly 0 when all predictions are equal."""
    mean = ensemble_mean(predictions)
    variance = ensemble_mean(
        transform(predictions, lambda prediction: (prediction - mean) ** 2)
    )
    all_equal = all_finite(predictions) & (
        array_min(predictions) == array_max(predictions)
    )
    return when(all_equal, 0.0).otherwise(sqrt(variance))


def spread_confidence(spread: Column) -> Column:
    """Score confidence as 95 minus 10 per percentage point of spread, clamped to [50, 99]."""
    return clamp(95 - spread * 10, 50, 99)


def is_rise(probability: Column) -> Column:
    return probability >= 0.5


def direction(probability: Column) -> Column:
    return when(is_rise(probability), "up").when(~is_rise(probability), "down")


def probability_confidence(probability: Column) -> Column:
    """Return the probability of the predicted direction as a score out of 100."""
    return _predicted_class_probability(probability) * 100


def expected_return(probability: Column, up_mean: Column, down_mean: Column) -> Column:
    """Return the predicted direction's mean return times its probability, or 0 if it was never observed."""
    direction_mean = when(is_rise(probability), up_mean).otherwise(down_mean)
    return coalesce(direction_mean, lit(0.0)) * _predicted_class_probability(
        probability
    )


def rule_confidence(
    predicted_return: Column, in_pullback: Column, trend_ok: Column
) -> Column:
    """Compute a rule-based confidence score, clamped to [10, 99].

    The base score is 75 for a positive predicted return during a pullback, otherwise 40.
    A downtrend subtracts 30, and each percentage point of predicted return adds 2.
    """
    base = when((predicted_return > 0) & in_pullback, 75.0).otherwise(40.0)
    penalty = when(trend_ok, 0.0).otherwise(30.0)
    return clamp(base - penalty + predicted_return * 2, 10, 99)


def projected_price(last_close: Column | str, predicted_return: Column) -> Column:
    return as_column(last_close) * (1 + predicted_return / 100)


def _predicted_class_probability(probability: Column) -> Column:
    return when(is_rise(probability), probability).otherwise(1 - probability)
