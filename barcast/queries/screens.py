"""Screens and statistics over all tickers, whether or not they are on a watch list."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barcast.queries import AS_OF, AS_OF_SQL
from barcast.queries.indicators import ALL_INDICATORS_SQL, indicators_sql
from barcast.queries.loads import BARS_SQL, MARKET_OF_TICKER, recent_bars_sql
from barcast.queries.market import MARKET_REGIME_HISTORY_SQL, MARKET_REGIME_SQL
from barcast.reports import screening
from barcast.sources.indices import read_market
from barcast.sources.prices import bars_by_ticker
from barcast.sources.tables import Inputs


def latest_bars(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return each ticker's latest bar as of the run date, with its age in days."""
    return screening.get_latest_bars(Inputs(spark, data_dir).read("price_bars"), as_of)


LATEST_BARS_SQL = f"""
SELECT ticker, bar_date, open_px, close_px, volume, ({AS_OF_SQL} - bar_date)::INT AS days_stale
FROM ({BARS_SQL}) WHERE bar_date <= {AS_OF_SQL}
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
"""


def history_check(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Check which tickers have enough bars within each job's lookback window."""
    return screening.check_history_lengths(
        Inputs(spark, data_dir).read("price_bars"), as_of
    )


HISTORY_CHECK_SQL = f"""
SELECT ticker,
    count(*) FILTER (bar_date BETWEEN {AS_OF_SQL} - INTERVAL 3 YEAR AND {AS_OF_SQL}) AS bars_3y,
    count(*) FILTER (bar_date BETWEEN {AS_OF_SQL} - INTERVAL 2 YEAR AND {AS_OF_SQL}) AS bars_2y,
    count(*) FILTER (bar_date BETWEEN {AS_OF_SQL} - INTERVAL 1 YEAR AND {AS_OF_SQL}) AS bars_1y,
    bars_3y >= 50 AS enough_3y, bars_2y >= 60 AS enough_2y, bars_1y >= 100 AS enough_1y
FROM ({BARS_SQL}) GROUP BY ticker
"""


def recent_spike_screen(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find tickers with a volume spike in their last 15 bars."""
    spikes = screening.find_recent_spikes(
        Inputs(spark, data_dir).read("price_bars"), as_of
    )
    return spikes.select("ticker", "spikes", "last_spike_date", "last_date")


RECENT_SPIKE_SCREEN_SQL = f"""
SELECT ticker, count(*) FILTER (vol_spike = 1) AS spikes,
    max(bar_date) FILTER (vol_spike = 1) AS last_spike_date, max(bar_date) AS last_date
FROM (
    SELECT ticker, bar_date, vol_spike FROM ({indicators_sql(recent_bars_sql(2))})
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) <= 15
) GROUP BY ticker HAVING spikes > 0
"""


def pullback_screen(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find tickers with a recent spike that close 3% to 8% below their ten-bar high, and add the market trend."""
    inputs = Inputs(spark, data_dir)
    return screening.find_pullback_candidates(
        inputs.read("price_bars"), read_market(inputs), as_of
    )


PULLBACK_SCREEN_SQL = f"""
SELECT ticker, last_date, close_px AS last_close, dist_from_high, market, trend_ok
FROM ({RECENT_SPIKE_SCREEN_SQL}) JOIN ({ALL_INDICATORS_SQL}) USING (ticker)
JOIN ({MARKET_REGIME_SQL}) ON market = {MARKET_OF_TICKER} AND calendar = 'union'
WHERE bar_date = last_date AND in_pullback
"""


def pullback_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pullback rules on the full history, summarizing next-bar returns per signal combination."""
    inputs = Inputs(spark, data_dir)
    bars = bars_by_ticker(inputs.read("price_bars"), ["close_px", "volume"])
    return screening.summarize_signal_outcomes(bars, read_market(inputs))


PULLBACK_SIGNAL_OUTCOMES_SQL = f"""
SELECT market, recent_spike, in_pullback, coalesce(trend_ok, true) AS trend_ok, count(*) AS bars,
    count(*) FILTER (target_return > 0) AS up_bars, avg(target_return) AS mean_return,
    min(target_return) AS worst_return
FROM (
    SELECT bar_date, in_pullback, target_return, {MARKET_OF_TICKER} AS market,
        sum(vol_spike) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 14 PRECEDING) > 0
            AS recent_spike
    FROM ({ALL_INDICATORS_SQL})
) LEFT JOIN ({MARKET_REGIME_HISTORY_SQL}) USING (market, bar_date)
WHERE target_return IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly 5%, 50% and 95% quantiles of momentum, RSI and distance from the high, per market."""
    bars = bars_by_ticker(
        Inputs(spark, data_dir).read("price_bars"), ["close_px"], spread_small=False
    )
    return screening.compute_feature_quantiles(bars)
