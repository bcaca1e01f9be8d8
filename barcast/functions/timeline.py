"""Time-series window expressions. Frames and offsets are measured in rows, not days."""

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    expr,
    lag,
    last,
    row_number,
    stddev_samp,
    when,
)

from barcast.functions.numeric import as_column, relative_change


@dataclass(frozen=True)
class Timeline:
    """The partition key and sort column of a time series.

    All expressions from one timeline share the same partitioning and sort order, so together they
    need only one shuffle. Apply them only to cleaned tables: these have one row per series and date,
    so partition size is bounded by the number of dates, however often the series was fetched.
    """

    key: tuple[str, ...] = ("ticker",)
    order: str = "bar_date"

    @property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(self.order)

    @property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """A window over the entire series, ordered so that floating-point sums are deterministic."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def over_sql(self, frame_end: str = "CURRENT ROW") -> str:
        """Build an OVER clause from the first row to ``frame_end``, for formulas that are clearer in SQL."""
        partition_cols = ", ".join(f"`{name}`" for name in self.key)
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"OVER (PARTITION BY {partition_cols} ORDER BY `{self.order}` {frame})"

    def trailing(self, window_size: int) -> WindowSpec:
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return row_number().over(self.ordered)

    def length(self) -> Column:
        return count("*").over(self.whole)

    def in_tail(self, num_rows: int, condition: Column | None = None) -> Column:
        """Check whether the row is one of the last ``num_rows`` rows that satisfy ``condition``."""
        if condition is None:
            return self.length() - self.position() < num_rows
        match_count = count_if(condition)
        return condition & (
            match_count.over(self.whole) - match_count.over(self.so_far) < num_rows
        )

    def shift(self, value: Column | str, periods: int = 1) -> Column:
        """Lag the value by ``periods`` rows, or lead it if ``periods`` is negative."""
        return lag(value, periods).over(self.ordered)

    def diff(self, value: Column | str) -> Column:
        return as_column(value) - self.shift(value)

    def pct_change(self, value: Column | str, periods: int = 1) -> Column:
        """Return the fractional change over ``periods`` rows."""
        return relative_change(value, self.shift(value, periods))

    def rolling_mean(self, value: Column | str, window_size: int) -> Column:
        """Return the rolling mean, or null unless the window has ``window_size`` non-null values."""
        return self._rolling(avg(value), value, window_size)

    def rolling_integer_mean(self, col_name: str, window_size: int) -> Column:
        """Compute ``rolling_mean`` for an integer column in constant rather than linear time per row.

        Differences of cumulative sums are exact for integers. The upper and lower 32 bits are
        summed separately to avoid overflow.
        """

        def rolling_sql(agg_sql: str) -> str:
            before_window = f"{agg_sql} {self.over_sql(f'{window_size} PRECEDING')}"
            return f"({agg_sql} {self.over_sql()} - coalesce({before_window}, 0))"

        upper_sum = rolling_sql(f"sum(shiftright(bigint(`{col_name}`), 32))")
        lower_sum = rolling_sql(f"sum(bigint(`{col_name}`) & {2**32 - 1})")
        is_full = f"{rolling_sql(f'count(`{col_name}`)')} = {window_size}"
        return expr(
            f"if({is_full}, ({upper_sum} * {2**32}D + {lower_sum}) / {window_size}, NULL)"
        )

    def rolling_std(self, value: Column | str, window_size: int) -> Column:
        """Return the rolling sample standard deviation, or null unless the window is full of non-null values."""
        return self._rolling(stddev_samp(value), value, window_size)

    def rolling_max(self, value: Column | str, window_size: int) -> Column:
        """Return the rolling maximum, or null unless the window has ``window_size`` non-null values."""
        return self._rolling(F.max(value), value, window_size)

    def forward_fill(self, value: Column | str) -> Column:
        """Fill nulls with the last non-null value, with no lookback limit. Leading nulls remain null."""
        return last(value, ignorenulls=True).over(self.so_far)

    def _rolling(
        self, aggregate: Column, value: Column | str, window_size: int
    ) -> Column:
        window = self.trailing(window_size)
        return when(count(value).over(window) == window_size, aggregate.over(window))


BY_TICKER = Timeline()
