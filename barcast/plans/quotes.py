"""Compute indicators over every fetched quote of a ticker, not just the last of each day.

A ticker polled intraday has an unbounded number of quotes, so a full series must never go to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from barcast.operators.indicators import MACD_FAST, MACD_SLOW, RSI_BARS, signed_volume
from barcast.operators.long_series import ForwardFill, LongSeries, Lag, RunningTotal
from barcast.operators.smoothing import ExponentialMean, span_alpha
from barcast.sources.prices import BAR_KEY, valid_rows
from barcast.sources.tables import FETCH_ORDER


def compute_quote_trends(feed: DataFrame, ranges: int | None = None) -> DataFrame:
    """Compute trend indicators for each valid feed row, per ticker, ordered by bar_date and then fetch order.

    - ewm_12, ewm_26: adjusted exponentially weighted means of the price.
    - mean_move: recursive exponentially weighted mean of the absolute price change.
    - last_move: most recent nonzero price change.
    - obv: on-balance volume, the running total of volume signed by each price change; null while it
      overflows 64 bits. A quote for an incomplete bar adds only the volume traded since the previous quote.
    """
    quotes = valid_rows(feed).select(*BAR_KEY, *FETCH_ORDER, "close_px", "volume")
    close = col("close_px")
    volume = col("volume")
    change = col("close_px") - col("last_close_px")
    volume_delta = when(
        col("bar_date") == col("last_bar_date"),
        greatest(volume - col("last_volume"), lit(0)),
    )
    means = {
        f"ewm_{MACD_FAST}": ExponentialMean(close, span_alpha(MACD_FAST)),
        f"ewm_{MACD_SLOW}": ExponentialMean(close, span_alpha(MACD_SLOW)),
        "mean_move": ExponentialMean(F.abs(change), 1 / RSI_BARS, adjust=False),
    }
    return (
        LongSeries.of(
            quotes, ["ticker"], ["bar_date", *FETCH_ORDER], ranges, distinct=True
        )
        .with_scans(
            {f"last_{name}": Lag(name) for name in ("bar_date", "close_px", "volume")}
        )
        .with_columns(
            {
                "volume": volume_delta.otherwise(volume),
                "move": when(change != 0, change),
            }
        )
        .with_columns({"flow": signed_volume(change).cast("decimal(20, 0)")})
        .with_scans({"obv": RunningTotal("flow"), "last_move": ForwardFill("move")})
        .with_exponential_means(means)
        .rows()
        .select(
            *BAR_KEY,
            "row_id",
            "close_px",
            *means,
            "last_move",
            col("obv").try_cast("bigint").alias("obv"),
        )
    )
