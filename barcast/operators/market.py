"""Market returns and trend regimes from cleaned index closes (series, bar_date, close_px).

``within`` lists extra grouping columns that separate snapshots of the closes, such as one per past run.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, when

from barcast.functions.dates import Lookback
from barcast.functions.tickers import get_market
from barcast.functions.timeline import BY_TICKER, Timeline
from barcast.operators.asof import asof_join

# Maps each source series code to its output column name.
MARKET_SERIES = {
    "^KS11": "kospi",
    "^GSPC": "sp500",
    "KRW=X": "exchange_rate",
    "^VIX": "vix",
    "^SOX": "sox_semi",
}
# Maps each index used for trend detection to its market.
TREND_SERIES = {"^KS11": "KR", "^GSPC": "US"}
TREND_WINDOW_DAYS = 20
TREND_LOOKBACK = Lookback(months=3)
CALENDARS = ("union", "own")


def pivot_market_series(
    closes: DataFrame,
    column_names: Mapping[str, str] = MARKET_SERIES,
    value: str = "close_px",
    within: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one column per series and one row per date present in any of the series."""
    series = col("series")
    columns = [
        F.max(when(series == code, col(value))).alias(column_names[code])
        for code in column_names
    ]
    return (
        closes.filter(series.isin(*column_names))
        .groupBy(*within, "bar_date")
        .agg(*columns)
    )


def market_returns(closes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute each series' fractional return since its previous close, aligned to the shared calendar.

    The return is 0 on a holiday, and the next trading day's return covers the gap.
    """
    returns = closes.withColumn(
        "change", Timeline((*within, "series")).pct_change("close_px")
    )
    return pivot_market_series(returns, value="change", within=within).na.fill(0.0)


def join_market(
    bars: DataFrame,
    closes: DataFrame,
    as_of: dt.date,
    lookback: Lookback,
    timeline: Timeline = BY_TICKER,
) -> DataFrame:
    """Add market_date and the market returns for each bar's date, computed within ``lookback``.

    Bars with no market data for their date are forward-filled from the ticker's previous bar. Unlike
    an as-of join, this never uses a market date on which the ticker has no bar.
    """
    return join_market_returns(
        bars,
        market_returns(closes.filter(lookback.covers("bar_date", as_of))),
        timeline,
    )


def join_market_returns(
    bars: DataFrame,
    returns: DataFrame,
    timeline: Timeline = BY_TICKER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left-join precomputed market returns to bars and forward-fill gaps, as in ``join_market``.

    Each snapshot's returns have at most one row per lookback day, regardless of data volume, so they
    are broadcast to avoid shuffling the bars by date.
    """
    renamed = returns.withColumnRenamed("bar_date", "market_date")
    lookup = broadcast(renamed.withColumn(timeline.order, col("market_date")))
    market_cols = renamed.drop(*within).columns
    joined = bars.join(lookup, [*within, timeline.order], "left")
    return joined.select(
        *bars.columns,
        *(timeline.forward_fill(name).alias(name) for name in market_cols),
    )


def market_regimes(
    closes: DataFrame,
    dates: DataFrame,
    calendars: Sequence[str] = ("union",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute last_close, mean_20 and trend_ok per market and calendar for each as_of in ``dates``.

    trend_ok is false only if the last close is strictly below the 20-day moving average, using closes
    from the trailing three months. The 'union' calendar includes the trading dates of both indices, so
    a single holiday in the last 20 dates makes the mean null and trend_ok true. The 'own' calendar
    includes only the index's own trading dates.
    """
    if not set(calendars) <= set(CALENDARS):
        raise ValueError(f"calendars must be among {CALENDARS}, not {calendars}")
    exploded_calendars = explode(lit(list(calendars)))
    markets = list(TREND_SERIES.values())
    timeline = Timeline((*within, "market", "calendar"))
    close = col("close_px")
    # Use the close as the mean of a constant window, since floating-point error could signal a false downtrend.
    is_flat = timeline.rolling_std(close, TREND_WINDOW_DAYS) == 0
    history = (
        pivot_market_series(closes, TREND_SERIES, within=within)
        .unpivot([*within, "bar_date"], markets, "market", "close_px")
        .withColumn("calendar", exploded_calendars)
        .filter((col("calendar") == "union") | close.isNotNull())
        .withColumns(
            {
                "mean": when(is_flat, close).otherwise(
                    timeline.rolling_mean(close, TREND_WINDOW_DAYS)
                ),
                "mean_from": timeline.shift("bar_date", TREND_WINDOW_DAYS - 1),
            }
        )
    )
    lookup_keys = (
        dates.select(*within, "as_of")
        .withColumn("market", explode(lit(markets)))
        .withColumn("calendar", exploded_calendars)
    )
    lookback_start = TREND_LOOKBACK.start(col("as_of"))
    last_close = when(col("bar_date") >= lookback_start, close)
    mean = when(col("mean_from") >= lookback_start, col("mean"))
    value_cols = ["bar_date", "close_px", "mean", "mean_from"]
    return asof_join(lookup_keys, history, "as_of", value_cols, timeline).select(
        *lookup_keys.columns,
        last_close.alias("last_close"),
        mean.alias("mean_20"),
        coalesce(last_close >= mean, lit(True)).alias("trend_ok"),
    )


def market_regime(
    closes: DataFrame, as_of: dt.date, calendars: Sequence[str] = ("union",)
) -> DataFrame:
    """Compute ``market_regimes`` for a single date."""
    date_df = closes.sparkSession.range(1, numPartitions=1).select(
        lit(as_of).alias("as_of")
    )
    recent_closes = closes.filter(TREND_LOOKBACK.covers("bar_date", as_of))
    return market_regimes(recent_closes, date_df, calendars).drop("as_of")


def market_regime_history(closes: DataFrame) -> DataFrame:
    """Return each market's close and trend flag under both calendars, for every date of either index."""
    dates = pivot_market_series(closes, TREND_SERIES).select(
        col("bar_date").alias("as_of")
    )
    is_union = col("calendar") == "union"
    return (
        market_regimes(closes, dates, CALENDARS)
        .groupBy("market", col("as_of").alias("bar_date"))
        .agg(
            F.max(when(is_union, col("last_close"))).alias("close_px"),
            F.max(when(is_union, col("trend_ok"))).alias("trend_ok"),
            F.max(when(~is_union, col("trend_ok"))).alias("trend_ok_own"),
        )
    )


def attach_regime(
    frame: DataFrame, regime: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add each ticker's market and trend_ok, which defaults to true where ``regime`` has no match.

    ``on`` adds a date column to the join key. ``regime`` has only two narrow rows per date, so it is
    small enough to broadcast, which avoids a skewed shuffle on a key with two distinct values.
    """
    trend_flags = broadcast(regime.select("market", *on, "trend_ok"))
    return (
        frame.withColumn("market", get_market("ticker"))
        .join(trend_flags, ["market", *on], "left")
        .withColumn("trend_ok", coalesce("trend_ok", lit(True)))
    )
