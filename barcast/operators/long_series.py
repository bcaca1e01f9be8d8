"""Running aggregates over series too long for one task, computed with a two-pass prefix scan.

``Timeline`` windows process each series in a single task, which suits daily bars. Quotes are skewed: one
series may hold a third of all rows. Here the sorted rows are range-partitioned evenly, regardless of series
boundaries. The first pass aggregates each range into a summary and derives each range's carry (the state
before its first row). The second pass runs a regular window within each range, starting from that carry.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    first,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from barcast.functions.timeline import Timeline
from barcast.operators.smoothing import ExponentialMean, with_exponential_means
from barcast.runtime import materialize, partition_count_for_rows

# Series key, range partition ID and row offset (0 for the range's last row, -1 for the previous, and so on).
SERIES = "_series"
RANGE = "_range"
PLACE = "_place"
RANGE_KEY = (SERIES, RANGE)
# The low bits of monotonically_increasing_id, which hold the row index within a partition.
ROW_INDEX_MASK = 2**33 - 1
WITHIN_RANGE = Timeline(RANGE_KEY, PLACE)
# Orders a series' range summaries by the cumulative row count at the end of each range.
ACROSS_RANGES = Timeline((SERIES,), "_end")


@dataclass(frozen=True)
class Scan(ABC):
    """Base class for a prefix scan over the column ``name``."""

    name: str

    @abstractmethod
    def summarize(self) -> Column:
        """Aggregate a series' rows within one range."""

    @abstractmethod
    def combine(self, summary: Column) -> Column:
        """Compute the state at the end of a range from its summary and all earlier summaries."""

    @abstractmethod
    def resume(self, carry: Column) -> Column:
        """Compute each row's value from ``carry``, the state before its range (null in a series' first range)."""


class Lag(Scan):
    """The previous row's value."""

    def summarize(self) -> Column:
        return max_by(self.name, PLACE)

    def combine(self, summary: Column) -> Column:
        return summary

    def resume(self, carry: Column) -> Column:
        return when(WITHIN_RANGE.position() == 1, carry).otherwise(
            WITHIN_RANGE.shift(self.name)
        )


class ForwardFill(Scan):
    """The most recent non-null value, with no lookback limit."""

    def summarize(self) -> Column:
        return max_by(self.name, when(isnotnull(self.name), col(PLACE)))

    def combine(self, summary: Column) -> Column:
        return ACROSS_RANGES.forward_fill(summary)

    def resume(self, carry: Column) -> Column:
        return coalesce(WITHIN_RANGE.forward_fill(self.name), carry)


class FirstNonNull(Scan):
    """The first non-null value up to and including the current row."""

    def summarize(self) -> Column:
        return min_by(self.name, when(isnotnull(self.name), col(PLACE)))

    def combine(self, summary: Column) -> Column:
        return first(summary, ignorenulls=True).over(ACROSS_RANGES.so_far)

    def resume(self, carry: Column) -> Column:
        return coalesce(
            carry, first(self.name, ignorenulls=True).over(WITHIN_RANGE.so_far)
        )


class RunningTotal(Scan):
    """The cumulative sum, null before the first value. Use a decimal column if 64 bits might overflow."""

    def summarize(self) -> Column:
        return F.sum(self.name)

    def combine(self, summary: Column) -> Column:
        return F.sum(summary).over(ACROSS_RANGES.so_far)

    def resume(self, carry: Column) -> Column:
        local_sum = F.sum(self.name).over(WITHIN_RANGE.so_far)
        return coalesce(local_sum + carry, local_sum, carry)


@dataclass(frozen=True)
class _DecayedCarry(Scan):
    """The sum of all earlier values, decayed at ``mean``'s rate, on a range's first row; 0 on other rows.

    Only a range's last series continues into the next range, so its negated row offsets serve as ages.
    """

    mean: ExponentialMean

    def summarize(self) -> Column:
        return F.sum(self._decayed(col(self.name), -col(PLACE)))

    def combine(self, summary: Column) -> Column:
        window = ACROSS_RANGES.ordered.rangeBetween(
            -self.mean.block_rows, Window.currentRow
        )
        partials = collect_list(
            struct(zeroifnull(summary).alias("sum"), col("_end").alias("end"))
        ).over(window)
        decayed_sums = transform(
            partials, lambda x: self._decayed(x.sum, col("_end") - x.end)
        )
        return aggregate(decayed_sums, lit(0.0), lambda acc, x: acc + x)

    def resume(self, carry: Column) -> Column:
        return zeroifnull(
            when(WITHIN_RANGE.position() == 1, self._decayed(carry, lit(1)))
        )

    def _decayed(self, value: Column, periods: Column) -> Column:
        return value * F.pow(lit(1 - self.mean.alpha), periods)


@dataclass(frozen=True)
class LongSeries:
    """Materialized, range-partitioned rows. Methods that add columns share one shuffle, with a task per range."""

    frame: DataFrame
    # The number of ranges, or None once that shuffle has been added to the plan.
    stored_ranges: int | None = None

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        num_ranges: int | None = None,
        distinct: bool = False,
    ) -> "LongSeries":
        """Range-partition by ``key`` and ``order``, which must be unique together; ``distinct`` deduplicates rows.

        By default the number of ranges scales with the row count, keeping their size bounded. Range boundaries
        are sampled, so the result is materialized: both passes and any retry must see the same partitions.
        """
        sort_cols = [*key, *order]
        num_ranges = num_ranges or partition_count_for_rows(
            frame.sparkSession, frame.count()
        )
        partitioned = frame.repartitionByRange(num_ranges, *sort_cols)
        partitioned = partitioned.distinct() if distinct else partitioned
        index_cols = {
            SERIES: struct(*key),
            RANGE: spark_partition_id(),
            PLACE: -monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK),
        }
        return cls(
            materialize(
                partitioned.sortWithinPartitions(*map(desc, sort_cols)).withColumns(
                    index_cols
                )
            ),
            num_ranges,
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(*RANGE_KEY, PLACE)

    def with_columns(self, columns: Mapping[str, Column]) -> "LongSeries":
        """Add row-level columns, which require no shuffle."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def with_scans(self, scans: Mapping[str, Scan]) -> "LongSeries":
        carries = {f"_carry_{i}": scan for i, scan in enumerate(scans.values())}
        summaries = [scan.summarize().alias(carry) for carry, scan in carries.items()]
        carry_df = (
            self.frame.groupBy(*RANGE_KEY)
            .agg(count("*").alias("_end"), *summaries)
            .withColumn(
                "_end", F.sum("_end").over(replace(ACROSS_RANGES, order=RANGE).so_far)
            )
            .withColumns(
                {carry: scan.combine(col(carry)) for carry, scan in carries.items()}
            )
            .withColumns(
                {"_position": ACROSS_RANGES.position()}
                | {carry: ACROSS_RANGES.shift(carry) for carry in carries}
            )
            .filter("_position > 1")
        )
        partitioned = (
            self.frame.repartitionById(self.stored_ranges, RANGE)
            if self.stored_ranges
            else self.frame
        )
        # Only a range's first series can start in an earlier range, so at most one row per range is broadcast.
        joined = partitioned.join(
            broadcast(carry_df.select(*RANGE_KEY, *carries)), list(RANGE_KEY), "left"
        )
        results = {
            name: scan.resume(col(carry))
            for name, (carry, scan) in zip(scans, carries.items())
        }
        return LongSeries(joined.withColumns(results).drop(*carries))

    def with_exponential_means(
        self, means: Mapping[str, ExponentialMean]
    ) -> "LongSeries":
        """Add exponential means (see ``smoothing``). A range's first row carries the weight of all earlier rows."""
        inputs = {}
        scans = {}
        range_means = {}
        results = {}
        for i, (name, mean) in enumerate(means.items()):
            value_col, count_col, weight_col, weighted_col = (
                f"_{prefix}{i}" for prefix in ("value", "one", "weight", "weighted")
            )
            inputs |= {
                value_col: mean.value,
                count_col: mean.value.isNotNull().cast("int"),
            }
            inputs |= {
                weight_col: inputs[count_col] * mean.weight,
                weighted_col: zeroifnull(mean.value * mean.weight),
            }
            scans |= {
                f"{column}_before": _DecayedCarry(column, mean)
                for column in (weight_col, weighted_col)
            }
            total_weight, weighted_sum = (
                col(column) + col(f"{column}_before")
                for column in (weight_col, weighted_col)
            )
            range_means[name] = ExponentialMean(
                try_divide(weighted_sum, total_weight), mean.alpha, weight=total_weight
            )
            if not mean.adjust:
                scans |= {
                    f"{value_col}_first": FirstNonNull(value_col),
                    f"{count_col}_total": RunningTotal(count_col),
                }
                residual_weight = F.pow(lit(1 - mean.alpha), col(f"{count_col}_total"))
                results[name] = col(name) + residual_weight * (
                    col(f"{value_col}_first") - col(name)
                )
        smoothed = with_exponential_means(
            self.with_columns(inputs).with_scans(scans).frame, range_means, WITHIN_RANGE
        )
        return LongSeries(smoothed.withColumns(results).drop(*inputs, *scans))
