"""Technical indicators for cleaned bars with columns ticker, bar_date, open_px, close_px and volume.

Each transformation adds columns and preserves all rows, so they chain with ``DataFrame.transform``.
A chain needs only one shuffle, and Spark prunes unused columns.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_sum, when

from barcast.functions.dates import day_of_week
from barcast.functions.numeric import EPSILON, gain, loss, percent_change
from barcast.functions.timeline import BY_TICKER, Timeline
from barcast.operators.smoothing import (
    ExponentialMean,
    span_alpha,
    with_exponential_means,
)

# Indicator periods, in bars.
MACD_FAST = 12
MACD_SLOW = 26
RSI_BARS = 14
SMA_BARS = 20
OBV_BARS = 5
SPIKE_BARS = 60
# Inclusive range of the close's distance from the recent high, in percent, that counts as a pullback.
PULLBACK_BAND = (-8.0, -3.0)


def with_price_changes(bars: DataFrame, timeline: Timeline = BY_TICKER) -> DataFrame:
    """Add prev_close, next_close, price_change, gain, loss and return_1 (as a fraction)."""
    change = timeline.diff("close_px")
    return bars.withColumns(
        {
            "prev_close": timeline.shift("close_px"),
            "next_close": timeline.shift("close_px", -1),
            "price_change": change,
            "gain": gain(change),
            "loss": loss(change),
            "return_1": timeline.pct_change("close_px"),
        }
    )


def with_sma(
    bars: DataFrame, rows: int = SMA_BARS, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add sma_<rows>, the simple moving average of the close, null until the window is full."""
    return bars.withColumn(f"sma_{rows}", timeline.rolling_mean("close_px", rows))


def with_volume_means(
    bars: DataFrame, *periods: int, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add the moving average volume_ma_<period> for each period, null until the window is full."""
    means = {
        f"volume_ma_{period}": timeline.rolling_integer_mean("volume", period)
        for period in periods
    }
    return bars.withColumns(means)


def with_bollinger_bands(
    bars: DataFrame,
    rows: int = SMA_BARS,
    width: float = 2.0,
    timeline: Timeline = BY_TICKER,
) -> DataFrame:
    """Add sma_<rows>, std_<rows>, upper_band, lower_band and percent_b.

    percent_b is the close's position relative to the bands: 0 at the lower and 1 at the upper.
    """
    mean = col(f"sma_{rows}")
    stddev = col(f"std_{rows}")
    upper = mean + stddev * width
    lower = mean - stddev * width
    band_position = try_divide(col("close_px") - lower, upper - lower + EPSILON)
    # When the close is constant, dividing by EPSILON would only amplify the mean's rounding error.
    percent_b = when(stddev == 0, 0.0).otherwise(band_position)
    return (
        with_sma(bars, rows, timeline)
        .withColumn(f"std_{rows}", timeline.rolling_std("close_px", rows))
        .withColumns({"upper_band": upper, "lower_band": lower, "percent_b": percent_b})
    )


def with_macd_and_rsi(
    bars: DataFrame,
    smoothing: Literal["recursive", "adjusted"] = "recursive",
    fast: int = MACD_FAST,
    slow: int = MACD_SLOW,
    rsi_rows: int = RSI_BARS,
    timeline: Timeline = BY_TICKER,
) -> DataFrame:
    """Add macd and rsi, computing their four exponential moving averages in a single pass.

    ``smoothing`` selects the RSI variant. The recursive RSI is null until the close first changes.
    The adjusted RSI is null on the first bar only, and 0 for a constant series.
    """
    if smoothing not in ("recursive", "adjusted"):
        raise ValueError(f"unknown smoothing {smoothing!r}")
    adjust = smoothing == "adjusted"
    close = col("close_px")
    change = timeline.diff("close_px")
    means = {
        "_fast": ExponentialMean(close, span_alpha(fast)),
        "_slow": ExponentialMean(close, span_alpha(slow)),
        "_gain": ExponentialMean(gain(change), 1 / rsi_rows, adjust),
        "_loss": ExponentialMean(loss(change), 1 / rsi_rows, adjust),
    }
    price_changed = col("_moved")
    mean_gain = col("_gain")
    mean_loss = col("_loss")
    # MACD must be exactly zero for a constant series so the scaler detects a constant feature.
    macd = when(F.max(price_changed).over(timeline.so_far), col("_fast") - col("_slow"))
    if adjust:
        rsi = 100 - 100 / (1 + mean_gain / (mean_loss + EPSILON))
    else:
        # Flat bars decay both means equally. Forward-fill to preserve the ratio through any trading halt.
        rsi = timeline.forward_fill(
            when(price_changed, relative_strength_index(mean_gain, mean_loss))
        )
    return (
        with_exponential_means(bars.withColumn("_moved", change != 0), means, timeline)
        .withColumns({"macd": macd.otherwise(0.0), "rsi": rsi})
        .drop("_moved", *means)
    )


def relative_strength_index(mean_gain: Column, mean_loss: Column) -> Column:
    """Return the RSI, from 0 to 100, or null if the mean gain and mean loss are both zero."""
    return try_divide(mean_gain, mean_gain + mean_loss) * 100


def with_momentum(
    bars: DataFrame, rows: int = 5, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add momentum, the percent change in the close over ``rows`` bars."""
    return bars.withColumn("momentum", timeline.pct_change("close_px", rows) * 100)


def with_overnight_gap(bars: DataFrame, timeline: Timeline = BY_TICKER) -> DataFrame:
    """Add day_of_week and the percent change from the previous close to the open.

    gap uses the previous close as is; gap_guarded adds ``EPSILON`` to it.
    """
    prev_close = timeline.shift("close_px")
    return bars.withColumns(
        {
            "gap": percent_change("open_px", prev_close),
            "gap_guarded": percent_change("open_px", prev_close + EPSILON),
            "day_of_week": day_of_week(timeline.order),
        }
    )


def with_distance_from_high(
    bars: DataFrame, rows: int = 10, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add high_<rows> (the rolling maximum close), dist_from_high (in percent) and in_pullback."""
    high = timeline.rolling_max("close_px", rows)
    distance = percent_change("close_px", high)
    return bars.withColumns(
        {
            f"high_{rows}": high,
            "dist_from_high": distance,
            "in_pullback": in_pullback(distance),
        }
    )


def in_pullback(distance: Column, band: tuple[float, float] = PULLBACK_BAND) -> Column:
    return coalesce(distance.between(*band), lit(False))


def signed_volume(change: Column) -> Column:
    """Return the bar's volume, negated if the close fell and 0 if it was unchanged."""
    volume = col("volume")
    return when(change > 0, volume).when(change < 0, -volume).otherwise(0)


def with_on_balance_volume(
    bars: DataFrame, rows: int = OBV_BARS, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add obv, the cumulative signed volume, and obv_roc, its percent change over ``rows`` bars.

    If the lagged obv is zero, obv_roc is 0 when the current obv is nonzero and null otherwise. A sum
    that overflows 64 bits becomes null instead of failing the job for every ticker.
    """
    obv = col("obv")
    lagged_obv = timeline.shift("obv", rows)
    obv_roc = when((lagged_obv == 0) & (obv != 0), 0.0).otherwise(
        percent_change(obv, lagged_obv)
    )
    return (
        bars.withColumn("obv", signed_volume(timeline.diff("close_px")))
        .withColumn("obv", try_sum(obv).over(timeline.so_far))
        .withColumn("obv_roc", obv_roc)
    )


def with_volume_oscillator(
    bars: DataFrame, fast: int = 5, slow: int = 20, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Add the fast and slow volume moving averages and volume_osc, the percent change from slow to fast."""
    fast_ma = col(f"volume_ma_{fast}")
    slow_ma = col(f"volume_ma_{slow}")
    volume_ma_df = with_volume_means(bars, fast, slow, timeline=timeline)
    return volume_ma_df.withColumn(
        "volume_osc", (fast_ma - slow_ma) / (slow_ma + EPSILON) * 100
    )


def with_volume_spike(
    bars: DataFrame,
    rows: int = SPIKE_BARS,
    factor: float = 2.0,
    timeline: Timeline = BY_TICKER,
) -> DataFrame:
    """Add volume_ma_<rows> and vol_spike: 1 if volume exceeds ``factor`` times that average, else 0 (never null)."""
    is_spike = col("volume") > col(f"volume_ma_{rows}") * factor
    volume_ma_df = with_volume_means(bars, rows, timeline=timeline)
    return volume_ma_df.withColumn("vol_spike", when(is_spike, 1).otherwise(0))


def with_all_indicators(bars: DataFrame, timeline: Timeline = BY_TICKER) -> DataFrame:
    """Add all indicators used by the forecast jobs, with default periods and the recursive RSI."""
    price_indicators = (
        with_bollinger_bands,
        with_momentum,
        with_overnight_gap,
        with_distance_from_high,
    )
    volume_indicators = (
        with_on_balance_volume,
        with_volume_oscillator,
        with_volume_spike,
    )
    for transform in (*price_indicators, *volume_indicators, with_macd_and_rsi):
        bars = transform(bars, timeline=timeline)
    return bars
