"""Distributed training of one small ensemble per ticker.

The input has one row per ticker with train_rows and train_y (see ``with_packed_samples``), so a
task never holds more than a few lookback windows. It should be a materialized table, because it is
counted and sampled before training reads it.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.models import tasks
from barcast.models.network import NetworkConfig

FIT_SCHEMA = (
    "member_no int, samples bigint, baseline_loss double, loss double, weights array<float>, "
    "error_text string"
)
MODEL_SCHEMA = f"ticker string, {FIT_SCHEMA}"
REFIT_SCHEMA = "ticker string, member_no int, samples bigint, losses array<double>, weights array<double>"
# Target number of LSTM state values per batch across a stack of models. Smaller stacks are dominated
# by NumPy call overhead; larger ones overflow the CPU cache. This size fits one ensemble of the largest
# network, whose members have the same samples and therefore need no padding steps.
STATES_PER_STACK = 10_240
MAX_STACK_SIZE = 16
# Use enough tasks to balance load across cores, each short enough to retry cheaply after executor loss.
TASKS_PER_CORE = 16
MAX_STACKS_PER_TASK = 40


def fit_models(
    samples_df: DataFrame,
    network: NetworkConfig,
    num_members: int,
    seed: int,
    key: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Train an ensemble for each ``key`` that has training samples, returning one row per member.

    ``key`` must include ticker. A model with non-finite loss or weights gets error_text instead of
    weights and does not affect other models.
    """
    return fit_members(explode_members(samples_df, num_members, seed), network, key)


def fit_members(
    members_df: DataFrame, network: NetworkConfig, key: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Like ``fit_models``, but for any subset of ``explode_members`` rows. Each model trains independently."""
    trainable_df = members_df.select(
        *key, "member_no", "seed", "train_rows", "train_y"
    ).where(size("train_y") > 0)
    schema = ", ".join([*map(" ".join, members_df.select(*key).dtypes), FIT_SCHEMA])
    return _train_in_stacks(trainable_df, network, tasks.fit_stack, schema)


def refit_models(models_df: DataFrame, network: NetworkConfig) -> DataFrame:
    """Continue training the models in ``models_df``, whose rows contain both weights and samples.

    ``losses`` is the learning curve: the initial loss, followed by the loss after each epoch.
    """
    members_df = models_df.select(
        "ticker", "member_no", "weights", "train_rows", "train_y"
    )
    return _train_in_stacks(members_df, network, tasks.refit_stack, REFIT_SCHEMA)


def explode_members(tickers_df: DataFrame, num_members: int, seed: int) -> DataFrame:
    """Explode each row into one per member_no, with a seed derived only from ticker, member_no and ``seed``."""
    members_df = tickers_df.withColumn(
        "member_no", explode(lit(list(range(num_members))))
    )
    return members_df.withColumn(
        "seed", xxhash64("ticker", "member_no", lit(seed).cast("bigint"))
    )


def _train_in_stacks(
    df: DataFrame, network: NetworkConfig, train_fn: Callable, schema: str
) -> DataFrame:
    """Train models in stacks, range-partitioned by descending sample count to group similar lengths.

    A ticker's members stay in one partition, since splitting them would misalign every later stack.
    The partition count is explicit because Spark sizes partitions by bytes, which would assign hours
    of training on these small rows to a single task.
    """
    stack_size = min(
        MAX_STACK_SIZE,
        max(1, STATES_PER_STACK // (network.lstm_units * network.batch_size)),
    )
    num_stacks = max(1, math.ceil(df.count() / stack_size))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    stacks_per_task = min(
        MAX_STACKS_PER_TASK, math.ceil(num_stacks / (num_cores * TASKS_PER_CORE))
    )
    sort_cols = [size("train_y").desc(), "ticker"]
    partitioned_df = df.repartitionByRange(
        math.ceil(num_stacks / stacks_per_task), *sort_cols
    ).sortWithinPartitions(*sort_cols, "member_no")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return partitioned_df.mapInArrow(
        partial(tasks.map_stacks, partial(train_fn, network), stack_size, arrow_schema),
        schema,
    )
