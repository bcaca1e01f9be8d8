"""Compute the direction job's class means for many run dates at once.

Rebuilding the training table for every date would multiply the number of bars by the number of dates.
However, a date's training rows are a contiguous range of the ticker's history, from the end of the warm-up
to the second-to-last bar, so their totals are the difference of two running totals.

The only exception is a row whose obv_roc is null because on-balance volume (OBV) equals the lookback's
starting level both on that bar and five bars earlier. These flat-OBV rows are joined by level and subtracted.
Returns too large for the exact running totals are collected separately and added to the ranges that include them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    struct,
    try_divide,
    try_sum,
    when,
)

from barcast.functions.tickers import is_korean, to_symbol
from barcast.functions.timeline import BY_TICKER
from barcast.operators.asof import asof_join
from barcast.operators.indicators import OBV_BARS, SMA_BARS, with_on_balance_volume
from barcast.operators.labels import with_intraday_label
from barcast.plans.jobs import DIRECTION_JOB
from barcast.runtime import materialize, repartition_by_key
from barcast.sources.korean import KOREAN_LOOKBACK

WARM_UP_BARS = SMA_BARS - 1
TOTAL_COLUMNS = ("up_rows", "down_rows", "up_sum", "down_sum")
# The sum of a million returns below this threshold fits in the 20 integer digits of a decimal running total.
EXTREME_RETURN_THRESHOLD = 1e14


def with_class_means(ticker_dates: DataFrame, bars: DataFrame) -> DataFrame:
    """Add last_close, up_mean and down_mean as the direction job would compute them on each row's as_of.

    Rows are dropped where the job would have skipped the ticker for too few bars or training rows.
    """
    history = materialize(_running_totals(repartition_by_key(bars, "ticker")))
    as_of = col("as_of")
    lookback_start = when(
        is_korean(to_symbol("ticker")), KOREAN_LOOKBACK.start(as_of)
    ).otherwise(DIRECTION_JOB.lookback.start(as_of))
    lookback_ranges = (
        ticker_dates.withColumn("start", lookback_start)
        .transform(asof_join, history, "start", ["opening"], direction="forward")
        .transform(asof_join, history, "as_of", ["closing"])
        .filter(
            col("closing.bar_no") - col("opening.bar_no") + 1 >= DIRECTION_JOB.min_bars
        )
    )
    flat_obv_rows = history.filter(isnotnull("stall")).select(
        col("ticker").alias("stalled"), "stall"
    )
    exclusion_condition = (
        (col("stalled") == col("ticker"))
        & (col("stall.obv") == col("opening.obv"))
        & (col("stall.bar_no") >= col("opening.bar_no") + WARM_UP_BARS)
        & (col("stall.bar_no") < col("closing.bar_no"))
    )
    totals = [
        (
            col(f"closing.{name}")
            - col(f"opening.{name}")
            - coalesce(F.sum(f"stall.{name}"), lit(0))
        ).alias(name)
        for name in TOTAL_COLUMNS
    ]

    def is_training_row(row: Column) -> Column:
        is_excluded = row["stalled_at"].eqNullSafe(col("opening.obv"))
        return (row["bar_no"] >= col("opening.bar_no") + WARM_UP_BARS) & ~is_excluded

    outlier_sum = aggregate(
        F.filter("closing.huge", is_training_row)["value"],
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        lookback_ranges.join(flat_obv_rows, exclusion_condition, "left")
        .groupBy(*ticker_dates.columns, "opening", "closing")
        .agg(*totals)
        .filter(col("up_rows") + col("down_rows") >= DIRECTION_JOB.min_rows)
        .select(
            *ticker_dates.columns,
            col("closing.close_px").alias("last_close"),
            try_divide(col("up_sum").cast("double") + outlier_sum, "up_rows").alias(
                "up_mean"
            ),
            try_divide(col("down_sum").cast("double"), "down_rows").alias("down_mean"),
        )
    )


def _running_totals(bars: DataFrame) -> DataFrame:
    """Compute each bar's totals as a lookback's first bar (opening), last bar (closing) and flat-OBV row (stall)."""
    is_up = col("target_class") == 1
    # Decimal subtraction is exact, so an outlier before the lookback cannot cause precision loss in the difference.
    intraday_return = col("intraday_return")
    decimal_return = (
        when(intraday_return >= EXTREME_RETURN_THRESHOLD, 0)
        .otherwise(intraday_return)
        .cast("decimal(38, 18)")
    )
    row_contributions = {
        "up_rows": is_up.cast("int"),
        "down_rows": (~is_up).cast("int"),
        "up_sum": when(is_up, decimal_return).otherwise(0),
        "down_sum": when(~is_up, decimal_return).otherwise(0),
    }

    def sum_totals_before(bars_ahead: int) -> list[Column]:
        window = BY_TICKER.ordered.rowsBetween(
            Window.unboundedPreceding, bars_ahead - 1
        )
        return [try_sum(name).over(window).alias(name) for name in TOTAL_COLUMNS]

    is_obv_flat = col("obv") == BY_TICKER.shift("obv", OBV_BARS)
    outlier = struct(
        "bar_no",
        when(is_obv_flat, col("obv")).alias("stalled_at"),
        intraday_return.alias("value"),
    )
    preceding_window = BY_TICKER.ordered.rowsBetween(Window.unboundedPreceding, -1)
    prior_outliers = (
        collect_list(when(intraday_return >= EXTREME_RETURN_THRESHOLD, outlier))
        .over(preceding_window)
        .alias("huge")
    )
    return (
        bars.withColumn("bar_no", BY_TICKER.position())
        .transform(with_intraday_label)
        .transform(with_on_balance_volume)
        .withColumns(row_contributions)
        .select(
            "ticker",
            "bar_date",
            struct("bar_no", "obv", *sum_totals_before(WARM_UP_BARS)).alias("opening"),
            struct("bar_no", "close_px", prior_outliers, *sum_totals_before(0)).alias(
                "closing"
            ),
            when(is_obv_flat, struct("bar_no", "obv", *TOTAL_COLUMNS)).alias("stall"),
        )
    )
