"""Queries that score, format and publish ensemble member predictions logged by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.checksums import CRC32_POLYNOMIAL
from barcast.functions.display import DISPLAY_FIELDS
from barcast.plans import logged_runs
from barcast.plans.jobs import DIRECTION_JOB, PULLBACK_JOB, RETURN_JOB
from barcast.queries.indicators import DISTANCE_FROM_HIGH_SQL, indicators_sql
from barcast.queries.loads import (
    BARS_SQL,
    MARKET_OF_TICKER,
    UPLOADS_LOAD_SQL,
    routed_bars_sql,
)
from barcast.queries.market import regimes_sql
from barcast.reports.publication import PublicationGate
from barcast.runtime import materialize, new_work_folder
from barcast.sinks.outputs import RUN_KEY
from barcast.sources.prices import BAR_VALUES
from barcast.sources.tables import Inputs

_PRICED = ("run_id", "ticker", "as_of", "last_close")
_FORECAST = ("predicted_return", "predicted_price", "score")

RUNS_SQL = "SELECT *, (started_at + INTERVAL 9 HOUR)::DATE AS as_of FROM job_runs"
LAST_ATTEMPTS_SQL = f"""
SELECT * FROM member_outputs JOIN ({RUNS_SQL}) USING (run_id)
QUALIFY row_number() OVER (
    PARTITION BY run_id, ticker, member_no ORDER BY produced_at DESC, output_id DESC
) = 1
"""


def _ensembles_sql(version: str, members: int) -> str:
    return f"""
    SELECT run_id, ticker, as_of, stddev_pop(prediction) AS spread,
        list_reduce(list(prediction ORDER BY member_no), lambda a, b: a + b) / {members} AS mean
    FROM ({LAST_ATTEMPTS_SQL})
    WHERE job_version = '{version}' AND member_no BETWEEN 0 AND {members - 1}
        AND isfinite(prediction)
    GROUP BY run_id, ticker, as_of HAVING count(*) = {members}
    """


def ensemble_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each v1 run's five member returns into a predicted price and a spread-based confidence."""
    inputs = Inputs(spark, data_dir)
    attempts = logged_runs.read_logged_attempts(inputs, [RETURN_JOB])
    scores = logged_runs.return_scores(
        inputs, attempts, logged_runs.read_logged_bars(inputs, "close_px")
    )
    return scores.select(*_PRICED, "spread", *_FORECAST)


ENSEMBLE_RETURN_SCORES_SQL = f"""
SELECT run_id, logged.ticker, as_of, close_px AS last_close, spread, mean AS predicted_return,
    close_px * (1 + mean / 100) AS predicted_price,
    greatest(50, least(99, 95 - 10 * spread)) AS score
FROM ({_ensembles_sql("v1", 5)}) AS logged
ASOF JOIN ({BARS_SQL}) AS bars ON logged.ticker = bars.ticker AND as_of >= bar_date
"""


def ensemble_direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each v2 run's three member probabilities into a direction, confidence and expected return."""
    inputs = Inputs(spark, data_dir)
    attempts = logged_runs.read_logged_attempts(inputs, [DIRECTION_JOB])
    scores = logged_runs.direction_scores(
        inputs, attempts, logged_runs.read_logged_bars(inputs, *BAR_VALUES)
    )
    return scores.select(*_PRICED, "prob_up", "direction", *_FORECAST)


_DIRECTION_BARS_SQL = routed_bars_sql(
    f"SELECT DISTINCT as_of FROM ({_ensembles_sql('v2', 3)})"
)
ENSEMBLE_DIRECTION_SCORES_SQL = f"""
WITH class_means AS (
    SELECT ticker, as_of, arg_max(close_px, bar_date) AS last_close,
        avg(label) FILTER (label > 0) AS up_mean, avg(label) FILTER (label <= 0) AS down_mean
    FROM (
        SELECT *, if(sma_20 + obv_roc IS NULL, NULL, intraday_return) AS label
        FROM ({indicators_sql(_DIRECTION_BARS_SQL, "ticker, as_of")})
    ) GROUP BY ticker, as_of HAVING count(*) >= 100 AND count(label) >= 16
)
SELECT run_id, ticker, as_of, last_close, mean AS prob_up,
    if(mean >= 0.5, 'up', 'down') AS direction,
    coalesce(if(mean >= 0.5, up_mean * mean, down_mean * (1 - mean)), 0) AS predicted_return,
    last_close * (1 + predicted_return / 100) AS predicted_price,
    100 * if(mean >= 0.5, mean, 1 - mean) AS score
FROM ({_ensembles_sql("v2", 3)}) JOIN class_means USING (ticker, as_of)
"""


def pullback_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each v3 run's predicted return using the pullback flag and market trend as of the run date."""
    inputs = Inputs(spark, data_dir)
    attempts = logged_runs.read_logged_attempts(inputs, [PULLBACK_JOB])
    scores = logged_runs.pullback_scores(
        inputs, attempts, logged_runs.read_logged_bars(inputs, "close_px")
    )
    return scores.select(*_PRICED, "in_pullback", "trend_ok", *_FORECAST)


PULLBACK_RULE_SCORES_SQL = f"""
WITH states AS (
    SELECT * FROM ({BARS_SQL}) JOIN ({DISTANCE_FROM_HIGH_SQL}) USING (ticker, bar_date)
), logged AS (
    SELECT *, {MARKET_OF_TICKER} AS market FROM ({_ensembles_sql("v3", 1)})
)
SELECT run_id, logged.ticker, as_of, close_px AS last_close, in_pullback, trend_ok,
    mean AS predicted_return, close_px * (1 + mean / 100) AS predicted_price,
    greatest(10, least(99, if(mean > 0 AND in_pullback, 75, 40) - if(trend_ok, 0, 30) + 2 * mean))
        AS score
FROM logged JOIN ({regimes_sql("SELECT DISTINCT as_of FROM logged")}) USING (as_of, market)
ASOF JOIN states ON logged.ticker = states.ticker AND as_of >= bar_date
WHERE calendar = 'union'
"""


def display_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each logged run's forecasts as the three display strings, with one record per symbol."""
    records = logged_runs.build_run_records(Inputs(spark, data_dir))
    return records.select("run_id", "symbol", *RUN_KEY, *DISPLAY_FIELDS)


RUN_RECORDS_SQL = f"""
SELECT run_id, replace(ticker, '.KS', '') AS symbol, job_version, as_of, started_at,
    predicted_return, predicted_price, score
FROM (
    ({ENSEMBLE_RETURN_SCORES_SQL})
    UNION ALL BY NAME ({ENSEMBLE_DIRECTION_SCORES_SQL})
    UNION ALL BY NAME ({PULLBACK_RULE_SCORES_SQL})
)
JOIN job_runs USING (run_id)
JOIN (
    SELECT run_id, ticker, max(output_id) AS last_output_id FROM member_outputs GROUP BY ALL
) USING (run_id, ticker)
QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY last_output_id DESC) = 1
"""
DISPLAY_FORECASTS_SQL = f"""
SELECT run_id, symbol, job_version, as_of, CASE
        WHEN regexp_full_match(symbol, '[0-9]+') THEN printf('%,d', trunc(predicted_price)::BIGINT)
        ELSE printf('$%.2f', predicted_price)
    END AS pred,
    printf('%.2f%%', predicted_return) AS expected_return, printf('%.1f점', score) AS confidence
FROM ({RUN_RECORDS_SQL})
"""


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load past uploads, then overwrite each job version and date with its latest non-empty run."""
    path = new_work_folder(spark, "forecasts")
    return logged_runs.rebuild_forecast_table(Inputs(spark, data_dir), path)


PUBLISH_FORECASTS_SQL = f"""
WITH published AS (
    SELECT job_version, as_of, symbol, run_id, pred, expected_return, confidence
    FROM ({DISPLAY_FORECASTS_SQL}) JOIN job_runs USING (run_id, job_version)
    QUALIFY rank() OVER (PARTITION BY job_version, as_of ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT * FROM published
UNION ALL
SELECT job_version, as_of, symbol, NULL, pred, expected_return, confidence
FROM ({UPLOADS_LOAD_SQL}) ANTI JOIN published USING (job_version, as_of)
"""


def publish_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged run's forecasts as the JSON payload expected by the downstream site."""
    path = new_work_folder(spark, "payloads")
    payloads = logged_runs.publish_run_payloads(Inputs(spark, data_dir), path)
    return payloads.select("run_id", *RUN_KEY, "symbols", "payload")


def payload_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and CRC-32 of each logged run's written payload, to verify uploads of any size."""
    return logged_runs.measure_run_payloads(
        Inputs(spark, data_dir), new_work_folder(spark, "payloads")
    )


PAYLOAD_CHECKSUMS_SQL = f"""
WITH lines AS (
    SELECT *, to_json(symbol)::VARCHAR || ':'
        || to_json(struct_pack(pred, expected_return, confidence))::VARCHAR AS line
    FROM ({DISPLAY_FORECASTS_SQL})
), written AS (
    SELECT job_version, as_of, run_id, count(*) AS symbols, min(symbol) AS first_symbol, max(symbol) AS last_symbol,
        regexp_extract_all(
            hex(encode('{{' || string_agg(line, ',' || chr(10) ORDER BY symbol) || '}}' || chr(10))), '..'
        ) AS octets
    FROM lines GROUP BY job_version, as_of, run_id
), spelled AS (
    SELECT *, flatten(list_transform(
        octets, lambda octet: list_transform(range(8), lambda place: (('0x' || octet)::BIGINT >> place) & 1)
    )) AS bits FROM written
)
SELECT * EXCLUDE (octets, bits), len(octets) AS bytes, xor({2**32 - 1}, list_reduce(
    list_prepend({2**32 - 1}, bits), lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * {CRC32_POLYNOMIAL})
)) AS crc32, true AS parts_fit
FROM spelled
"""


def publication_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged runs the publication gate would have blocked for missing symbols, outlier returns or price jumps."""
    return PublicationGate().replay(
        materialize(logged_runs.build_run_records(Inputs(spark, data_dir)))
    )


PUBLICATION_CHECKS_SQL = f"""
WITH records AS MATERIALIZED ({RUN_RECORDS_SQL}), sizes AS (
    SELECT run_id, job_version, as_of, started_at, count(*) AS symbols FROM records GROUP BY ALL
), sequence AS (
    SELECT *, lag(run_id) OVER w AS baseline_run_id, lag(symbols, 1, 0) OVER w AS baseline_symbols
    FROM sizes WINDOW w AS (PARTITION BY job_version ORDER BY started_at, run_id)
), counts AS (
    SELECT own.run_id, count(earlier.symbol) AS shared,
        count(*) FILTER (abs(own.predicted_return) > 30) AS wild_forecasts,
        count(*) FILTER (
            own.predicted_price > 2 * earlier.predicted_price OR earlier.predicted_price > 2 * own.predicted_price
        ) AS price_jumps
    FROM records AS own JOIN sequence USING (run_id)
    LEFT JOIN records AS earlier ON earlier.run_id = baseline_run_id AND earlier.symbol = own.symbol
    GROUP BY own.run_id
)
SELECT run_id, job_version, as_of, baseline_run_id, symbols, baseline_symbols,
    baseline_symbols - shared AS lost_symbols, symbols - shared AS new_symbols, wild_forecasts, price_jumps,
    4 * lost_symbols > baseline_symbols AS too_many_lost, 20 * wild_forecasts > symbols AS too_many_wild,
    20 * price_jumps > shared AS too_many_jumps, too_many_lost OR too_many_wild OR too_many_jumps AS held
FROM sequence JOIN counts USING (run_id)
"""
