"""Performance reports for published forecasts, and audits of the source feeds and job runs."""

from pyspark.sql import DataFrame, SparkSession

from barcast.queries.loads import (
    BARS_SQL,
    KOREAN_BARS_LOAD_SQL,
    MARKET_LOAD_SQL,
    MARKET_OF_TICKER,
    UPLOADS_LOAD_SQL,
    VALID_ROWS_SQL,
)
from barcast.queries.logged_runs import LAST_ATTEMPTS_SQL, RUNS_SQL
from barcast.queries.streams import STREAM_ENSEMBLES_SQL
from barcast.reports import feed_audits, run_audits, track_record
from barcast.sources.indices import read_market
from barcast.sources.korean import clean_korean_bars
from barcast.sources.prices import clean_bars
from barcast.sources.tables import Inputs
from barcast.sources.uploads import published_forecasts

SCORED_FORECASTS_SQL = f"""
SELECT * FROM ({UPLOADS_LOAD_SQL}) WHERE predicted_return IS NOT NULL AND score IS NOT NULL
"""


def _resolved_forecasts_sql(forecasts_sql: str) -> str:
    return f"""
    WITH bars AS ({BARS_SQL}), sent AS (
        SELECT *, if(regexp_full_match(symbol, '[0-9]+'), symbol || '.KS', symbol) AS ticker
        FROM ({forecasts_sql})
    )
    SELECT sent.*, CASE job_version
            WHEN 'v2' THEN (later.close_px - later.open_px) / (later.open_px + 1e-9) * 100
            ELSE (later.close_px / base.close_px - 1) * 100
        END AS actual_return,
        (predicted_return > 0) = (actual_return > 0) AS hit
    FROM sent
    ASOF JOIN bars AS base ON sent.ticker = base.ticker AND as_of >= base.bar_date
    ASOF JOIN bars AS later ON sent.ticker = later.ticker AND as_of < later.bar_date
    """


RESOLVED_FORECASTS_SQL = _resolved_forecasts_sql(SCORED_FORECASTS_SQL)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate and error of published forecasts against the next bar, per version and date."""
    return track_record.accuracy_by_run(_load_resolved_forecasts(spark, data_dir))


FORECAST_ACCURACY_SQL = f"""
SELECT job_version, as_of, count(*) AS forecasts, count(*) FILTER (hit) AS hits,
    hits / forecasts AS win_rate, avg(abs(predicted_return - actual_return)) AS mean_abs_error
FROM ({RESOLVED_FORECASTS_SQL}) GROUP BY job_version, as_of
"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate per version and confidence band to check calibration."""
    return track_record.compute_calibration(_load_resolved_forecasts(spark, data_dir))


CONFIDENCE_CALIBRATION_SQL = f"""
SELECT job_version, (floor(score / 10) * 10)::BIGINT AS score_band, count(*) AS forecasts,
    count(*) FILTER (hit) AS hits, hits / forecasts AS win_rate, avg(score) AS mean_score,
    avg(actual_return) AS mean_actual_return
FROM ({RESOLVED_FORECASTS_SQL}) GROUP BY job_version, score_band
"""


def version_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three versions' predicted returns per symbol and date, and label their consensus."""
    return track_record.compute_consensus(_published(spark, data_dir))


VERSION_CONSENSUS_SQL = f"""
SELECT as_of, symbol, max(predicted_return) FILTER (job_version = 'v1') AS return_v1,
    max(predicted_return) FILTER (job_version = 'v2') AS return_v2,
    max(predicted_return) FILTER (job_version = 'v3') AS return_v3,
    count(*)::INT AS versions, avg(score) AS mean_score, CASE
        WHEN count(*) = 1 THEN 'single'
        WHEN bool_and(predicted_return > 0) THEN 'up'
        WHEN bool_or(predicted_return > 0) THEN 'mixed'
        ELSE 'down'
    END AS consensus
FROM ({SCORED_FORECASTS_SQL}) WHERE job_version IN ('v1', 'v2', 'v3') GROUP BY as_of, symbol
"""


def top_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-confidence forecasts of a positive return per version and date."""
    return track_record.select_top_picks(_published(spark, data_dir))


TOP_FORECASTS_SQL = f"""
SELECT job_version, as_of, (row_number() OVER (
        PARTITION BY job_version, as_of ORDER BY score DESC, predicted_return DESC, symbol
    ))::INT AS place,
    symbol, score, predicted_return, pred
FROM ({SCORED_FORECASTS_SQL}) WHERE predicted_return > 0 QUALIFY place <= 10
"""


def top_pick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, compounded return and drawdown of trading each version's top picks."""
    feed = Inputs(spark, data_dir).read("price_bars")
    return track_record.compute_pick_returns(_published(spark, data_dir), feed)


TOP_PICK_RETURNS_SQL = f"""
WITH days AS (
    SELECT job_version, as_of, count(*) AS picks, avg(actual_return) AS mean_return
    FROM ({_resolved_forecasts_sql(TOP_FORECASTS_SQL)}) GROUP BY ALL
), compounded AS (
    SELECT *, exp(sum(ln(1 + mean_return / 100)) OVER (PARTITION BY job_version ORDER BY as_of)) AS growth
    FROM days
)
SELECT * EXCLUDE (growth), (growth - 1) * 100 AS total_return,
    (growth / greatest(1, max(growth) OVER (PARTITION BY job_version ORDER BY as_of)) - 1) * 100 AS drawdown
FROM compounded
"""


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two sources of Korean bars, since the jobs do not all read the same one."""
    inputs = Inputs(spark, data_dir)
    korean_bars = clean_korean_bars(inputs.read("korean_bars"))
    world_bars = clean_bars(inputs.read("price_bars"), ["close_px", "volume"])
    return feed_audits.reconcile_sources(korean_bars, world_bars)


SOURCE_RECONCILIATION_SQL = rf"""
SELECT symbol, count(korean.close_px + world.close_px) AS matched,
    count(*) - count(world.close_px) AS only_korean, count(*) - count(korean.close_px) AS only_world,
    count(*) FILTER (korean.close_px <> world.close_px) AS close_diffs,
    count(*) FILTER (korean.volume <> world.volume) AS volume_diffs,
    max(abs((korean.close_px / world.close_px - 1) * 100)) AS max_close_gap
FROM ({KOREAN_BARS_LOAD_SQL}) AS korean FULL JOIN (
    SELECT *, ticker[:-4] AS symbol FROM ({BARS_SQL}) WHERE regexp_full_match(ticker, '[0-9]+\.KS')
) AS world USING (symbol, bar_date)
GROUP BY symbol
"""


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of bar revisions between fetches."""
    return feed_audits.summarize_revisions(Inputs(spark, data_dir).read("price_bars"))


BAR_REVISIONS_SQL = f"""
SELECT ticker, bar_date, count(*) AS versions, count(*) FILTER (step > 0) AS close_changes,
    first(close_px ORDER BY fetched_at, row_id) AS first_close,
    last(close_px ORDER BY fetched_at, row_id) AS last_close,
    max(step) AS max_step, max(fetched_at) AS last_fetched_at
FROM (
    SELECT *, abs(close_px - lag(close_px) OVER (
        PARTITION BY ticker, bar_date ORDER BY fetched_at, row_id
    )) AS step
    FROM (SELECT DISTINCT ON (row_id) * FROM ({VALID_ROWS_SQL}))
) GROUP BY ticker, bar_date HAVING versions > 1
"""


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a ticker has no bar on its exchange's trading days."""
    inputs = Inputs(spark, data_dir)
    return feed_audits.find_missing_sessions(
        inputs.read("price_bars"), read_market(inputs)
    )


MISSING_BARS_SQL = f"""
WITH sessions AS (
    SELECT if(series = '^KS11', 'KR', 'US') AS exchange, bar_date AS session
    FROM ({MARKET_LOAD_SQL}) WHERE series IN ('^KS11', '^GSPC')
), neighbours AS (
    SELECT ticker, bar_date AS previous_date,
        lead(bar_date) OVER (PARTITION BY ticker ORDER BY bar_date) AS next_date,
        if(ends_with(ticker, '.KQ'), 'KR', {MARKET_OF_TICKER}) AS exchange
    FROM ({BARS_SQL})
)
SELECT ticker, previous_date, next_date AS bar_date, exchange, count(*)::INT AS missed_sessions
FROM neighbours JOIN sessions USING (exchange)
WHERE previous_date < session AND session < coalesce(next_date, 'infinity')
GROUP BY ALL
"""


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw feed's distinct tickers and bars per month, and its cumulative distinct bars."""
    return feed_audits.estimate_feed_coverage(
        Inputs(spark, data_dir).read("price_bars")
    )


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's business-day flag and the date ranges it loads."""
    return run_audits.compute_run_periods(Inputs(spark, data_dir).read("job_runs"))


RUN_CALENDAR_SQL = f"""
SELECT run_id, job_version, as_of, isodow(as_of) <= 5 AS is_business_day,
    (as_of - to_years(CASE job_version WHEN 'v1' THEN 3 WHEN 'v2' THEN 1 WHEN 'v3' THEN 2 END))::DATE
        AS bars_from,
    if(job_version = 'v2', as_of - 400, NULL) AS korean_from,
    (as_of - to_months(CASE job_version WHEN 'v1' THEN 36 WHEN 'v3' THEN 3 END))::DATE
        AS market_from
FROM ({RUNS_SQL})
"""


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged run's progress to identify runs that stopped early or failed entirely."""
    inputs = Inputs(spark, data_dir)
    return run_audits.summarize_run_health(
        inputs.read("member_outputs"), inputs.read("job_runs")
    )


RUN_HEALTH_SQL = f"""
WITH runs AS (
    SELECT run_id, runs.job_version, started_at, as_of, isodow(as_of) <= 5 AS is_business_day,
        count(ticker) AS tickers, count(*) FILTER (status = 'complete') AS complete,
        count(*) FILTER (status = 'waiting') AS waiting, count(*) FILTER (status = 'failed') AS failed,
        date_sub('second', started_at, max(ended_at)) AS seconds
    FROM ({STREAM_ENSEMBLES_SQL}) JOIN (
        SELECT run_id, ticker, max(produced_at) AS ended_at FROM ({LAST_ATTEMPTS_SQL})
        WHERE member_no BETWEEN 0 AND 4 GROUP BY ALL
    ) USING (run_id, ticker) RIGHT JOIN ({RUNS_SQL}) AS runs USING (run_id)
    GROUP BY run_id, runs.job_version, started_at, as_of
)
SELECT * EXCLUDE (as_of), if(is_business_day, tickers, nullif(tickers, 0)) / (
    SELECT last(tickers ORDER BY started_at, run_id) FROM runs
    WHERE job_version = this.job_version AND tickers > 0
        AND (started_at, run_id) < (this.started_at, this.run_id)
) AS share_of_previous
FROM runs AS this WHERE as_of >= (SELECT min(as_of) FROM runs WHERE tickers > 0)
"""


def closes_seen_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest close available at each run's start with the current record for that run date."""
    inputs = Inputs(spark, data_dir)
    tables = map(inputs.read, ("member_outputs", "job_runs", "price_bars"))
    return run_audits.compare_closes_at_run_start(*tables)


CLOSES_SEEN_BY_RUNS_SQL = f"""
SELECT run_id, ticker, as_of, seen.bar_date AS seen_date, seen.close_px AS seen_close,
    today.bar_date AS final_date, today.close_px AS final_close,
    seen_date IS DISTINCT FROM final_date OR seen_close IS DISTINCT FROM final_close AS differs
FROM (
    SELECT run_id, logged.ticker, as_of, max(version) AS today,
        max(version) FILTER (fetched_at <= started_at) AS seen
    FROM (SELECT DISTINCT run_id, ticker FROM member_outputs) AS logged
    JOIN ({RUNS_SQL}) USING (run_id)
    LEFT JOIN (
        SELECT *, struct_pack(bar_date, fetched_at, row_id, close_px) AS version
        FROM ({VALID_ROWS_SQL})
    ) AS feed ON logged.ticker = feed.ticker AND bar_date <= as_of
    GROUP BY ALL
)
"""


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_forecasts(Inputs(spark, data_dir).read("past_uploads"))


def _load_resolved_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Inputs(spark, data_dir).read("price_bars")
    return track_record.resolve_forecasts(_published(spark, data_dir), feed)
