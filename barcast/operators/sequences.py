"""Build sliding-window model inputs from scaled rows with a ``features`` vector and a label ``y``."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from barcast.functions.timeline import BY_TICKER, Timeline

# Fraction of each ticker's samples, earliest first, used for training in a train/test split.
TRAIN_FRACTION = Fraction(4, 5)
SAMPLE_COLUMNS = ("train_rows", "train_y", "test_rows", "test_outcomes")


def make_sequences(
    frame: DataFrame, steps: int, label_gap: int = 1, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add x, the features of ``steps`` consecutive rows, and drop rows with an incomplete window.

    x ends ``label_gap`` rows before the row that supplies its label y. Since y already looks one bar ahead,
    the default labels a window with the outcome two bars later; 0 labels it with the next bar's outcome.
    """
    window = timeline.ordered.rowsBetween(1 - steps - label_gap, -label_gap)
    return frame.withColumn("x", collect_list("features").over(window)).filter(
        size("x") == steps
    )


def training_size(num_samples: Column, share: Fraction) -> Column:
    """Return the training set size: ``share`` of ``num_samples``, rounded down."""
    return floor(num_samples * share.numerator / share.denominator)


def chronological_split(
    samples: DataFrame, share: Fraction = TRAIN_FRACTION, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add is_train, true for each ticker's earliest ``share`` of samples."""
    return samples.withColumn(
        "is_train", timeline.position() <= training_size(timeline.length(), share)
    )


def collect_in_order(
    condition: Column, *columns: str, timeline: Timeline = BY_TICKER
) -> Column:
    """Aggregate a ticker's rows matching ``condition`` into structs of date and ``columns``, oldest first.

    Use it on rows already filtered to a lookback, so the array size is bounded by the number of days.
    """
    return sort_array(collect_list(when(condition, struct(timeline.order, *columns))))


def with_packed_samples(
    histories: DataFrame, steps: int, share: Fraction = Fraction(1), label_gap: int = 1
) -> DataFrame:
    """Split each ticker's ``features`` and ``outcomes`` arrays into training and test samples.

    Adds train_rows, train_y, test_rows and test_outcomes. These hold the same samples as
    ``make_sequences``, but store each row once instead of ``steps`` times: sample i is
    ``rows[i : i + steps]`` with the label at index i.
    """
    first_label_pos = steps + label_gap
    num_samples = greatest(size("outcomes") - (first_label_pos - 1), lit(0))
    train_size = training_size(num_samples, share).cast("int")
    test_size = num_samples - train_size
    return histories.withColumns(
        {
            "train_rows": F.slice("features", 1, train_size + (steps - 1)),
            "train_y": F.slice("outcomes.y", first_label_pos, train_size),
            "test_rows": F.slice("features", train_size + 1, test_size + (steps - 1)),
            "test_outcomes": F.slice(
                "outcomes", train_size + first_label_pos, test_size
            ),
        }
    )
