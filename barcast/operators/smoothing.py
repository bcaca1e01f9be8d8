"""Exponentially weighted moving averages computed from running sums, in linear time and entirely in the JVM.

With decay b, the mean at row t is sum(x[i] * b**-i) / sum(b**-i) over i <= t, a ratio of two running sums.
The factor b**-i would overflow on a long series, so it resets for each block of rows, and each block
carries over the decayed total of the previous one. Blocks are long enough that older rows have a weight
below 1e-32, and short enough that values up to 1e170 cannot overflow.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from barcast.functions.timeline import BY_TICKER, Timeline

NEGLIGIBLE_WEIGHT = 1e-32


@dataclass(frozen=True)
class ExponentialMean:
    """An exponentially weighted mean of ``value`` whose weights decay by ``1 - alpha`` per row.

    With ``adjust``, this is the normalized weighted average. Without it, the mean follows the recurrence
    ``y = (1 - alpha) * y + alpha * x``, in which the first value also takes the residual weight of all
    rows before the start of the series. Nulls have zero weight, so leading nulls produce null.

    ``weight`` lets one row represent many, so that a stored mean can be updated incrementally.
    """

    value: Column
    alpha: float
    adjust: bool = True
    weight: Column | float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(
                f"alpha must lie strictly between 0 and 1, not {self.alpha}"
            )

    @property
    def block_rows(self) -> int:
        """The block size, rounded up to a power of four so that similar decays share blocks and one sort."""
        min_rows = math.log(NEGLIGIBLE_WEIGHT) / math.log1p(-self.alpha)
        return 4 ** math.ceil(math.log(min_rows, 4))


def span_alpha(span: float) -> float:
    return 2 / (span + 1)


def accumulated_weight(alpha: float, row_count: Column) -> Column:
    """Return the total weight of an adjusted mean over ``row_count`` values, where the newest has weight 1."""
    return (1 - F.pow(lit(1 - alpha), row_count)) / alpha


def with_exponential_means(
    frame: DataFrame,
    means: Mapping[str, ExponentialMean],
    timeline: Timeline = BY_TICKER,
) -> DataFrame:
    """Add or replace one column per entry of ``means``."""
    inputs = {"_row": timeline.position() - 1}
    blocks = {}
    sums = {}
    results = {}
    for i, (name, mean) in enumerate(means.items()):
        value_col, weight_col, block_size = (
            f"_value_{i}",
            f"_weight_{i}",
            mean.block_rows,
        )
        decay = f"{1 - mean.alpha!r}D"
        inputs |= {value_col: mean.value, weight_col: lit(mean.weight)}
        blocks[f"_block_{block_size}"] = expr(f"_row div {block_size}")

        block_window = Timeline(
            (*timeline.key, f"_block_{block_size}"), timeline.order
        ).over_sql()
        scaled_weight = f"{weight_col} * pow({decay}, -(_row % {block_size}))"
        sums[f"{value_col}_sum"] = expr(
            f"sum({value_col} * ({scaled_weight})) {block_window}"
        )
        sums[f"{weight_col}_sum"] = expr(
            f"sum(if({value_col} IS NULL, NULL, {scaled_weight})) {block_window}"
        )

        weighted_sum, total_weight = (
            _block_sum_with_carry_sql(f"{column}_sum", mean, timeline)
            for column in (value_col, weight_col)
        )
        mean_sql = f"try_divide({weighted_sum}, {total_weight})"
        if not mean.adjust:
            first_value = f"first({value_col}, true) {timeline.over_sql()}"
            residual_weight = f"pow({decay}, count({value_col}) {timeline.over_sql()})"
            mean_sql = f"{mean_sql} + {residual_weight} * ({first_value} - {mean_sql})"
        results[name] = expr(mean_sql)
    summed = frame.withColumns(inputs).withColumns(blocks).withColumns(sums)
    return summed.withColumns(results).drop(*inputs, *blocks, *sums)


def _block_sum_with_carry_sql(
    block_sum: str, mean: ExponentialMean, timeline: Timeline
) -> str:
    """Build SQL for a block's running sum plus the decayed total of the previous block."""
    block_size = mean.block_rows
    previous_total = f"last(if(_row % {block_size} = {block_size - 1}, coalesce({block_sum}, 0), NULL), true)"
    carry = f"{previous_total} {timeline.over_sql('1 PRECEDING')} * {(1 - mean.alpha) ** block_size!r}D"
    return f"coalesce({block_sum}, 0) + coalesce({carry}, 0)"
