"""Queries for market context features and market trend regimes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import market
from barcast.plans.jobs import RETURN_JOB
from barcast.queries import AS_OF, AS_OF_SQL
from barcast.queries.loads import MARKET_LOAD_SQL, recent_bars_sql
from barcast.sources.indices import read_market
from barcast.sources.prices import recent_bars
from barcast.sources.tables import Inputs


def market_panel(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Pivot three years of closes into one column per series, leaving missing values null."""
    return market.pivot_market_series(_read_recent_closes(spark, data_dir, as_of))


def _pivot_sql(rows: str, value: str) -> str:
    return f"""
    SELECT bar_date, {value.format("'^KS11'")} AS kospi, {value.format("'^GSPC'")} AS sp500,
        {value.format("'KRW=X'")} AS exchange_rate, {value.format("'^VIX'")} AS vix,
        {value.format("'^SOX'")} AS sox_semi
    FROM ({rows}) GROUP BY bar_date
    """


RECENT_CLOSES_SQL = f"""
SELECT *, close_px / lag(close_px) OVER (PARTITION BY series ORDER BY bar_date) - 1 AS change
FROM ({MARKET_LOAD_SQL}) WHERE bar_date BETWEEN {AS_OF_SQL} - INTERVAL 3 YEAR AND {AS_OF_SQL}
"""
MARKET_PANEL_SQL = _pivot_sql(RECENT_CLOSES_SQL, "max(close_px) FILTER (series = {})")


def market_returns(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute each market series' daily returns as fractions, filling missing values with 0."""
    return market.market_returns(_read_recent_closes(spark, data_dir, as_of))


MARKET_RETURNS_SQL = _pivot_sql(
    RECENT_CLOSES_SQL, "coalesce(max(change) FILTER (series = {}), 0)"
)


def market_context_join(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Join three years of bars to market returns by date, forward-filling dates with no market data."""
    inputs = Inputs(spark, data_dir)
    bars = recent_bars(
        inputs.read("price_bars"), as_of, RETURN_JOB.lookback, ["close_px"]
    )
    return market.join_market(bars, read_market(inputs), as_of, RETURN_JOB.lookback)


MARKET_CONTEXT_JOIN_SQL = f"""
WITH returns AS (SELECT * RENAME (bar_date AS market_date) FROM ({MARKET_RETURNS_SQL}))
SELECT * FROM (
    SELECT ticker, bar_date, close_px,
        max(market_date) OVER (PARTITION BY ticker ORDER BY bar_date) AS market_date
    FROM ({recent_bars_sql(3)}) LEFT JOIN returns ON market_date = bar_date
) LEFT JOIN returns USING (market_date)
"""


def market_regime(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Check whether each market index is at or above its 20-day SMA, on the union calendar and its own."""
    return market.market_regime(
        read_market(Inputs(spark, data_dir)), as_of, market.CALENDARS
    )


TREND_DATES_SQL = f"""
SELECT DISTINCT bar_date FROM ({MARKET_LOAD_SQL}) WHERE series IN ('^KS11', '^GSPC')
"""


def regimes_sql(dates_sql: str) -> str:
    """Build SQL that returns one regime row per market and calendar for every ``as_of`` in ``dates_sql``."""
    return f"""
    WITH cases AS (
        SELECT *, unnest(['KR', 'KR', 'US', 'US']) AS market,
            unnest(['union', 'own', 'union', 'own']) AS calendar
        FROM ({dates_sql})
    ), days AS (
        SELECT *, unnest(['KR', 'US']) AS market, unnest(['^KS11', '^GSPC']) AS series
        FROM ({TREND_DATES_SQL})
    ), recent AS (
        SELECT as_of, market, calendar, close_px,
            row_number() OVER (PARTITION BY as_of, market, calendar ORDER BY bar_date DESC) AS age
        FROM cases JOIN days USING (market) LEFT JOIN ({MARKET_LOAD_SQL}) USING (series, bar_date)
        WHERE bar_date BETWEEN as_of - INTERVAL 3 MONTH AND as_of
            AND (calendar = 'union' OR close_px IS NOT NULL)
        QUALIFY age <= 20
    )
    SELECT as_of, market, calendar, max(close_px) FILTER (age = 1) AS last_close,
        if(count(close_px) = 20, least(avg(close_px), max(close_px)), NULL) AS mean_20,
        NOT coalesce(last_close < mean_20, false) AS trend_ok
    FROM cases LEFT JOIN recent USING (as_of, market, calendar)
    GROUP BY as_of, market, calendar
    """


MARKET_REGIME_SQL = (
    f"SELECT * EXCLUDE (as_of) FROM ({regimes_sql(f'SELECT {AS_OF_SQL} AS as_of')})"
)


def market_regime_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both calendars' trend flags for every past date, to show how often holidays disable the filter."""
    return market.market_regime_history(read_market(Inputs(spark, data_dir)))


MARKET_REGIME_HISTORY_SQL = f"""
WITH regimes AS ({regimes_sql(f"SELECT bar_date AS as_of FROM ({TREND_DATES_SQL})")})
SELECT market, as_of AS bar_date, shared.last_close AS close_px, shared.trend_ok,
    own.trend_ok AS trend_ok_own
FROM regimes AS shared JOIN regimes AS own USING (market, as_of)
WHERE shared.calendar = 'union' AND own.calendar = 'own'
"""


def _read_recent_closes(
    spark: SparkSession, data_dir: str, as_of: dt.date
) -> DataFrame:
    return read_market(Inputs(spark, data_dir)).filter(
        RETURN_JOB.lookback.covers("bar_date", as_of)
    )
