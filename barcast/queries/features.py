"""Queries for each stage of the three jobs' model inputs: features, scalers, samples and windows."""

import datetime as dt
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from barcast.plans.dataset import Dataset
from barcast.plans.jobs import (
    DIRECTION_JOB,
    JOBS,
    PULLBACK_JOB,
    RETURN_JOB,
    ForecastJob,
    load_run_data,
)
from barcast.plans.run_data import RunData
from barcast.queries import AS_OF
from barcast.queries.indicators import indicators_sql
from barcast.queries.loads import (
    DIRECTION_UNIVERSE_SQL,
    ROUTE_SOURCES_SQL,
    UNIVERSE_LOAD_SQL,
    listed_bars_sql,
)
from barcast.queries.market import MARKET_CONTEXT_JOIN_SQL
from barcast.queries.screens import RECENT_SPIKE_SCREEN_SQL
from barcast.reports.feature_signal import compute_lag_correlations
from barcast.runtime import new_work_folder, run_concurrently
from barcast.sinks.parquet import write_table
from barcast.sources.tables import Inputs


def build_dataset(
    job: ForecastJob, spark: SparkSession, data_dir: str, as_of: dt.date
) -> Dataset:
    return Dataset(job, RunData(Inputs(spark, data_dir), as_of))


def _union_all_jobs(
    stage: Callable[[Dataset], DataFrame],
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date,
) -> DataFrame:
    run_data = load_run_data(Inputs(spark, data_dir), as_of, JOBS)

    def build_job_output(job: ForecastJob) -> DataFrame:
        return stage(Dataset(job, run_data)).select(
            lit(job.version).alias("job_version"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(build_job_output, job) for job in JOBS)),
    )


def _min_rows_sql(rows: str, count: int) -> str:
    return (
        f"SELECT * FROM ({rows}) QUALIFY count(*) OVER (PARTITION BY ticker) >= {count}"
    )


def _complete_rows_sql(rows: str, count: int) -> str:
    return _min_rows_sql(f"SELECT * FROM ({rows}) WHERE COLUMNS(*) IS NOT NULL", count)


def _union_all_jobs_sql(build_sql: Callable[[ForecastJob], str]) -> str:
    job_queries = (
        f"SELECT '{job.version}' AS job_version, * FROM ({build_sql(job)})"
        for job in JOBS
    )
    return " UNION ALL ".join(job_queries)


def return_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the return job's training table: nine features and the next return."""
    return build_dataset(RETURN_JOB, spark, data_dir, as_of).features()


RETURN_INDICATORS_SQL = f"""
SELECT ticker, bar_date, rsi, gap, day_of_week, macd, momentum, target_return
FROM ({indicators_sql(_min_rows_sql(listed_bars_sql(3), 50))})
"""
RETURN_FEATURES_SQL = _complete_rows_sql(
    f"""
    SELECT ticker, bar_date, rsi, gap, day_of_week, macd, momentum, kospi, sp500, vix, sox_semi,
        coalesce(target_return, lag(target_return) OVER (PARTITION BY ticker ORDER BY bar_date))
            AS target_return
    FROM ({RETURN_INDICATORS_SQL}) JOIN ({MARKET_CONTEXT_JOIN_SQL}) USING (ticker, bar_date)
    """,
    16,
)


def return_features_no_market(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the return job's fallback training table without market data: five features, no null filling."""
    return build_dataset(RETURN_JOB.without_market(), spark, data_dir, as_of).features()


RETURN_FEATURES_NO_MARKET_SQL = _complete_rows_sql(RETURN_INDICATORS_SQL, 16)


def direction_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the direction job's training table: eight features and the next bar's direction."""
    return build_dataset(DIRECTION_JOB, spark, data_dir, as_of).features()


DIRECTION_INDICATORS_SQL = f"""
SELECT ticker, bar_date, sma_20, macd, momentum, gap_guarded, day_of_week, percent_b, obv_roc,
    volume_osc, intraday_return, target_class
FROM ({indicators_sql(_min_rows_sql(ROUTE_SOURCES_SQL, 100))})
"""
DIRECTION_FEATURES_SQL = _complete_rows_sql(DIRECTION_INDICATORS_SQL, 16)


def pullback_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the pullback job's training table for listed tickers with a recent volume spike."""
    return build_dataset(PULLBACK_JOB, spark, data_dir, as_of).features()


PULLBACK_FEATURES_SQL = _complete_rows_sql(
    f"""
    SELECT ticker, bar_date, adjusted_rsi AS rsi, macd, dist_from_high, vol_spike, target_return
    FROM ({indicators_sql(listed_bars_sql(2))}) SEMI JOIN ({RECENT_SPIKE_SCREEN_SQL}) USING (ticker)
    """,
    50,
)
_TRAINING_TABLES = {
    RETURN_JOB: RETURN_FEATURES_SQL,
    DIRECTION_JOB: DIRECTION_FEATURES_SQL,
    PULLBACK_JOB: PULLBACK_FEATURES_SQL,
}


def class_mean_returns(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute mean intraday returns per target class, which set the magnitude of the direction job's forecasts."""
    tickers = build_dataset(DIRECTION_JOB, spark, data_dir, as_of).tickers()
    return tickers.select(
        "ticker", "up_rows", "down_rows", "up_mean", "down_mean", "last_close"
    )


CLASS_MEAN_RETURNS_SQL = f"""
SELECT ticker, count(*) FILTER (target_class = 1) AS up_rows,
    count(*) FILTER (target_class = 0) AS down_rows,
    avg(intraday_return) FILTER (target_class = 1) AS up_mean,
    avg(intraday_return) FILTER (target_class = 0) AS down_mean, last_close
FROM ({DIRECTION_FEATURES_SQL}) JOIN (
    SELECT ticker, arg_max(close_px, bar_date) AS last_close FROM ({ROUTE_SOURCES_SQL}) GROUP BY ALL
) USING (ticker) GROUP BY ALL
"""


def feature_scalers(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute the mean and scale of every feature and regression label, per job and ticker."""
    return _union_all_jobs(Dataset.scalers, spark, data_dir, as_of)


def _scale_sql(stddev: str) -> str:
    return f"if({stddev} < 1e-8, 1, {stddev})"


def _scalers_sql(job: ForecastJob) -> str:
    return f"""
    SELECT ticker, column_name, count(*) AS row_count, avg(value) AS mean,
        {_scale_sql("stddev_pop(value)")} AS scale
    FROM (
        SELECT ticker, unnest({list(job.scaled_columns)}) AS column_name,
            unnest([{", ".join(job.scaled_columns)}]) AS value
        FROM ({_TRAINING_TABLES[job]})
    ) GROUP BY ALL
    """


FEATURE_SCALERS_SQL = _union_all_jobs_sql(_scalers_sql)


def scaled_features(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return each job's training table as standardized feature vectors with their labels."""
    return _union_all_jobs(Dataset.scaled, spark, data_dir, as_of)


def _scaled_sql(job: ForecastJob, rows: str = "SELECT * FROM training") -> str:
    """Build SQL that standardizes the ``rows`` query with scalers fitted on the job's training table."""
    scaler_exprs = ", ".join(
        f"avg({name}) AS {name}_mean, {_scale_sql(f'stddev_pop({name})')} AS {name}_scale"
        for name in job.scaled_columns
    )
    scaled_exprs = {
        name: f"({name} - {name}_mean) / {name}_scale" for name in job.scaled_columns
    }
    return f"""
    WITH training AS ({_TRAINING_TABLES[job]})
    SELECT ticker, bar_date, [{", ".join(scaled_exprs[name] for name in job.features)}] AS features,
        ({scaled_exprs.get(job.label, job.label)})::DOUBLE AS y
    FROM ({rows}) JOIN (SELECT ticker, {scaler_exprs} FROM training GROUP BY ticker) USING (ticker)
    """


SCALED_FEATURES_SQL = _union_all_jobs_sql(_scaled_sql)


def feature_lag_correlations(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Correlate each job's label with each feature, at every lag from 0 to the window length."""

    def compute_correlations(dataset: Dataset) -> DataFrame:
        return compute_lag_correlations(
            dataset.scaled(), dataset.job.features, dataset.job.steps
        )

    return _union_all_jobs(compute_correlations, spark, data_dir, as_of)


def _lag_correlations_sql(job: ForecastJob) -> str:
    return f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS place FROM ({_scaled_sql(job)})
    )
    SELECT feature, lag_rows, count(*) AS pairs,
        if(least(stddev_pop(value), stddev_pop(y)) < 1e-8, NULL, corr(value, y)) AS correlation
    FROM (
        SELECT unnest({list(job.features)}) AS feature, unnest(earlier.features) AS value, later.y,
            (later.place - earlier.place)::INT AS lag_rows
        FROM numbered AS earlier JOIN numbered AS later
            ON later.ticker = earlier.ticker AND later.place - earlier.place BETWEEN 0 AND {job.steps}
    ) GROUP BY feature, lag_rows
    """


FEATURE_LAG_CORRELATIONS_SQL = _union_all_jobs_sql(_lag_correlations_sql)


def return_sequences(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the return job's 15-step samples, with each ticker's earliest 80% in the training split."""
    return build_dataset(RETURN_JOB, spark, data_dir, as_of).sequences()


def _sequences_sql(job: ForecastJob, steps: int) -> str:
    lag_exprs = ", ".join(
        f"lag(features, {offset}) OVER w" for offset in range(steps, 0, -1)
    )
    return f"""
    SELECT ticker, bar_date, [{lag_exprs}] AS x, y FROM ({_scaled_sql(job)})
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date) QUALIFY row_number() OVER w > {steps}
    """


RETURN_SEQUENCES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date)
    <= 4 * count(*) OVER (PARTITION BY ticker) // 5 AS is_train
FROM ({_sequences_sql(RETURN_JOB, 15)})
"""


def direction_sequences(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the direction job's 15-step samples with their binary labels."""
    return (
        build_dataset(DIRECTION_JOB, spark, data_dir, as_of)
        .sequences()
        .drop("is_train")
    )


DIRECTION_SEQUENCES_SQL = _sequences_sql(DIRECTION_JOB, 15)


def pullback_sequences(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Build the pullback job's 10-step samples, labeled with the scaled return."""
    return (
        build_dataset(PULLBACK_JOB, spark, data_dir, as_of).sequences().drop("is_train")
    )


PULLBACK_SEQUENCES_SQL = _sequences_sql(PULLBACK_JOB, 10)


def inference_windows(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the latest scaled window per job and ticker, used as the input for inference."""

    def select_windows(dataset: Dataset) -> DataFrame:
        return dataset.tickers().filter("has_window").select("ticker", "end_date", "x")

    return _union_all_jobs(select_windows, spark, data_dir, as_of)


def _windows_sql(job: ForecastJob) -> str:
    scaled_query = (
        _scaled_sql(job, DIRECTION_INDICATORS_SQL)
        if job is DIRECTION_JOB
        else _scaled_sql(job)
    )
    return f"""
    SELECT * FROM (
        SELECT ticker, max(bar_date) AS end_date,
            list(features ORDER BY bar_date)[-{job.steps}:] AS x
        FROM ({scaled_query}) GROUP BY ticker
    ) WHERE list_count(flatten(x)) = len(flatten(x))
    """


INFERENCE_WINDOWS_SQL = _union_all_jobs_sql(_windows_sql)


def ticker_rejects(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Write the listed tickers that each job rejects before training, with the rejection reason."""

    def select_rejects(dataset: Dataset) -> DataFrame:
        ticker_status = dataset.roster().select("ticker", "bars", "stage", "reason")
        return ticker_status.filter(isnotnull("stage"))

    rejects = _union_all_jobs(select_rejects, spark, data_dir, as_of)
    return write_table(rejects, new_work_folder(spark, "rejects"))


def _rejects_sql(job: ForecastJob) -> str:
    universe_query = (
        DIRECTION_UNIVERSE_SQL if job is DIRECTION_JOB else UNIVERSE_LOAD_SQL
    )
    bars_query = (
        ROUTE_SOURCES_SQL
        if job is DIRECTION_JOB
        else listed_bars_sql(job.lookback.months // 12)
    )
    screen_query = RECENT_SPIKE_SCREEN_SQL if job is PULLBACK_JOB else universe_query
    windows_query = _windows_sql(job) if job is DIRECTION_JOB else universe_query
    return f"""
    SELECT ticker, bars, verdict[1] AS stage, verdict[2] AS reason FROM (
        SELECT ticker, coalesce(found, 0) AS bars, CASE
            WHEN bars = 0 THEN ['no_bars', 'no valid bar within the lookback']
            WHEN bars < {job.min_bars}
                THEN ['history', 'fewer than {job.min_bars} bars within the lookback']
            WHEN ticker NOT IN (SELECT ticker FROM ({screen_query}))
                THEN ['screen', 'no volume spike in the last 15 bars']
            WHEN valid_rows IS NULL
                THEN ['valid_rows', 'fewer than {job.min_rows} bars have all features and a label']
            WHEN {job is RETURN_JOB} AND valid_rows = 16
                THEN ['split', 'no sample is left to train on after the split']
            WHEN ticker NOT IN (SELECT ticker FROM ({windows_query}))
                THEN ['window', 'a feature is missing in the last 15 bars']
        END AS verdict
        FROM (SELECT DISTINCT ticker FROM ({universe_query}))
        LEFT JOIN (SELECT ticker, count(*) AS found FROM ({bars_query}) GROUP BY ALL) USING (ticker)
        LEFT JOIN (
            SELECT ticker, count(*) AS valid_rows FROM ({_TRAINING_TABLES[job]}) GROUP BY ALL
        ) USING (ticker)
    ) WHERE verdict IS NOT NULL
    """


TICKER_REJECTS_SQL = _union_all_jobs_sql(_rejects_sql)
