"""Queries that replay a stored table through each streaming job in micro-batches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barcast.queries import AS_OF
from barcast.queries.indicators import ALL_INDICATORS_SQL, VOLUME_SPIKES_SQL
from barcast.queries.loads import BARS_SQL, CHECKED_ROWS_SQL, UPLOAD_RECORDS_SQL
from barcast.queries.logged_runs import LAST_ATTEMPTS_SQL
from barcast.runtime import new_work_folder
from barcast.sources.tables import Inputs
from barcast.streaming.forecasts import (
    EnsembleStream,
    ForecastBoardStream,
    PullbackScoreStream,
)
from barcast.streaming.job import StreamJob
from barcast.streaming.prices import (
    BarStream,
    FeedActivityStream,
    IndicatorStream,
    SpikeAlertStream,
)


def stream_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price feed into the cleaned bar table and return the result."""
    return _replay_stream(BarStream, spark, data_dir)


STREAM_BARS_UPSERT_SQL = f"""
SELECT ticker, bar_date, row_id, open_px, close_px, volume, fetched_at FROM ({BARS_SQL})
"""


def stream_indicator_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest MACD, RSI and on-balance volume, applying late bars in event-time order."""
    return _replay_stream(IndicatorStream, spark, data_dir)


STREAM_INDICATOR_STATE_SQL = f"""
SELECT ticker, bar_no AS bars, bar_date AS last_date, close_px AS last_close, macd, rsi, obv
FROM ({ALL_INDICATORS_SQL}) WHERE next_date IS NULL
"""


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume-spike alerts that remain active after all corrections."""
    return _replay_stream(SpikeAlertStream, spark, data_dir)


STREAM_SPIKE_ALERTS_SQL = f"""
SELECT ticker, bar_date, volume, volume_ma_60 FROM ({VOLUME_SPIKES_SQL}) WHERE vol_spike = 1
"""


def stream_pullback_scores(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Score tickers with the saved pullback models, rescoring whenever their bars change."""
    return _replay_stream(PullbackScoreStream, spark, data_dir, as_of=as_of)


def stream_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming member predictions into ensembles with a waiting, complete or failed status."""
    return _replay_stream(EnsembleStream, spark, data_dir)


STREAM_ENSEMBLES_SQL = f"""
SELECT run_id, ticker, job_version, count(*)::INT AS members, CASE
        WHEN count(usable) < count(*) THEN 'failed'
        WHEN count(*) < needed THEN 'waiting'
        ELSE 'complete'
    END AS status,
    if(count(usable) = needed, avg(usable), NULL) AS mean_prediction,
    if(count(usable) = needed, stddev_pop(usable), NULL) AS spread
FROM (
    SELECT *, CASE job_version WHEN 'v1' THEN 5 WHEN 'v2' THEN 3 WHEN 'v3' THEN 1 END AS needed,
        if(isfinite(prediction), prediction, NULL) AS usable
    FROM ({LAST_ATTEMPTS_SQL})
) WHERE member_no BETWEEN 0 AND needed - 1 GROUP BY run_id, ticker, job_version, needed
"""


def stream_forecast_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published forecast per version and symbol from the upload stream."""
    return _replay_stream(ForecastBoardStream, spark, data_dir)


STREAM_FORECAST_BOARD_SQL = f"""
SELECT job_version, symbol, upload_id, received_at, pred, expected_return, confidence
FROM ({UPLOAD_RECORDS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY job_version, symbol ORDER BY received_at DESC, upload_id DESC, key_no DESC
) = 1
"""


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price feed's total, invalid and late rows per hour."""
    return _replay_stream(FeedActivityStream, spark, data_dir)


STREAM_FEED_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(DISTINCT row_id) AS fetched_rows,
    count(DISTINCT row_id) FILTER (reason IS NOT NULL) AS invalid_rows,
    count(DISTINCT row_id) FILTER (reason IS NULL AND fetched_at::DATE - bar_date > 1) AS late_rows
FROM ({CHECKED_ROWS_SQL}) GROUP BY hour_start
"""


def _replay_stream(
    job: type[StreamJob], spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    return job(
        Inputs(spark, data_dir), new_work_folder(spark, "stream"), **settings
    ).replay()
