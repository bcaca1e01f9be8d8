"""Run log audits: each run's input date ranges, progress, and point-in-time prices."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    last,
    lit,
    size,
    struct,
    when,
)

from barcast.functions.dates import (
    Lookback,
    truncate_to_hour,
    is_business_day,
    run_date,
    run_date_start,
)
from barcast.functions.scoring import all_finite, ensemble_mean, ensemble_stddev
from barcast.functions.timeline import Timeline
from barcast.operators.asof import asof_join
from barcast.operators.market import TREND_LOOKBACK
from barcast.operators.screens import fits_broadcast, reduce_for_tickers
from barcast.plans.jobs import (
    DIRECTION_JOB,
    JOBS,
    MAX_MEMBERS,
    PULLBACK_JOB,
    RETURN_JOB,
)
from barcast.runtime import materialize
from barcast.sources.korean import KOREAN_LOOKBACK
from barcast.sources.prices import clean_bars, valid_rows
from barcast.sources.run_logs import latest_attempts
from barcast.sources.tables import FETCH_ORDER

ENSEMBLE_STATUSES = ("complete", "waiting", "failed")


def compute_run_periods(job_runs: DataFrame) -> DataFrame:
    """Return each run's date, business-day flag, and lookback start dates."""

    def lookback_start(lookbacks: dict[str, Lookback]) -> Column:
        version = col("job_version")
        as_of = col("as_of")
        return coalesce(
            *(when(version == v, lookbacks[v].start(as_of)) for v in lookbacks)
        )

    market_lookbacks = {
        RETURN_JOB.version: RETURN_JOB.lookback,
        PULLBACK_JOB.version: TREND_LOOKBACK,
    }
    return job_runs.withColumn("as_of", run_date("started_at")).select(
        "run_id",
        "job_version",
        "as_of",
        is_business_day("started_at").alias("is_business_day"),
        lookback_start({job.version: job.lookback for job in JOBS}).alias("bars_from"),
        lookback_start({DIRECTION_JOB.version: KOREAN_LOOKBACK}).alias("korean_from"),
        lookback_start(market_lookbacks).alias("market_from"),
    )


def compute_ensemble_states(attempts: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Compute ensemble status by comparing ``latest_attempts`` with the job version's required members.

    The status is 'failed' if any required member has a non-finite prediction, else 'waiting' if any has
    no output yet, else 'complete'. mean_prediction and spread are null unless the ensemble is complete.
    """
    version = col("job_version")
    predictions = col("answers")
    required_members = coalesce(
        *(when(version == job.version, job.members) for job in JOBS)
    )
    status = (
        when(~all_finite(predictions), "failed")
        .when(size(predictions) < required_members, "waiting")
        .otherwise("complete")
    )
    is_complete = col("status") == "complete"
    return (
        attempts.join(job_runs, "run_id")
        .withColumn(
            "answers",
            array_compact(F.slice("attempts", 1, required_members))["prediction"],
        )
        .withColumns({"members": size(predictions), "status": status})
        .filter(col("members") > 0)
        .withColumn("mean_prediction", when(is_complete, ensemble_mean(predictions)))
        .withColumn("spread", when(is_complete, ensemble_stddev(predictions)))
    )


def summarize_run_health(member_outputs: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return ensemble counts by status and duration for each run since the first date with outputs.

    A run that failed before its first output has no tickers and a share_of_previous of 0. That ratio is
    relative to the version's last run with any tickers, and is null for a run skipped on a weekend.
    """
    states = compute_ensemble_states(
        latest_attempts(member_outputs, MAX_MEMBERS), job_runs
    )
    progress = states.groupBy("run_id").agg(
        count("*").alias("tickers"),
        *(
            count_if(col("status") == status).alias(status)
            for status in ENSEMBLE_STATUSES
        ),
        (F.max(array_max("attempts.produced_at")) - F.max("started_at"))
        .cast("bigint")
        .alias("seconds"),
    )
    runs = job_runs.withColumn("is_business_day", is_business_day("started_at"))
    runs = materialize(runs.join(progress, "run_id", "left"))
    first_output_date = (
        runs.filter(isnotnull("tickers")).agg(F.min(run_date("started_at"))).first()[0]
    )
    run_window = Window.partitionBy("job_version").orderBy("started_at", "run_id")
    previous_count = last("tickers", ignorenulls=True).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    default_count = when(col("is_business_day"), 0)
    return (
        runs.filter(run_date("started_at") >= lit(first_output_date))
        .withColumn(
            "share_of_previous", coalesce("tickers", default_count) / previous_count
        )
        .na.fill(0, ["tickers", *ENSEMBLE_STATUSES])
    )


def compare_closes_at_run_start(
    member_outputs: DataFrame, job_runs: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compare the latest close available at run start with the current record, per run and ticker."""
    tickers = materialize(member_outputs.select("ticker").distinct())
    run_tickers = (
        member_outputs.select("run_id", "ticker")
        .distinct()
        .join(job_runs, "run_id")
        .withColumn("as_of", run_date("started_at"))
    )
    by_visibility = Timeline(order="visible_at")
    versions = reduce_for_tickers(
        feed, tickers, partial(_latest_versions_per_slot, job_runs)
    )
    visible_bars = versions.withColumn(
        "seen", F.max("version").over(by_visibility.so_far)
    )
    final_bars = clean_bars(feed, ["close_px"], tickers)
    same_date = col("seen.bar_date").eqNullSafe(col("bar_date"))
    same_close = col("seen.close_px").eqNullSafe(col("close_px"))
    return (
        run_tickers.transform(
            asof_join, visible_bars, "started_at", ["seen"], by_visibility
        )
        .transform(asof_join, final_bars, "as_of", ["bar_date", "close_px"])
        .select(
            "run_id",
            "ticker",
            "as_of",
            col("seen.bar_date").alias("seen_date"),
            col("seen.close_px").alias("seen_close"),
            col("bar_date").alias("final_date"),
            col("close_px").alias("final_close"),
            (~(same_date & same_close)).alias("differs"),
        )
    )


def _latest_versions_per_slot(job_runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each ticker's latest bar version per hourly slot, splitting slots at run start times.

    A run sees either all of a slot's versions or none. Keeping one bounds a ticker's row count by elapsed
    time, regardless of polling frequency. A version is visible once it is fetched and its date has begun.
    """
    run_starts = job_runs.groupBy(truncate_to_hour("started_at").alias("hour")).agg(
        collect_set("started_at").alias("starts")
    )
    # Fetch times are skewed toward a few hours of the day, so avoid shuffling by hour where possible.
    run_starts = (
        broadcast(run_starts) if fits_broadcast(job_runs, "job_version") else run_starts
    )
    visible_at = col("visible_at")
    slot = array_size(F.filter("starts", lambda start: start < visible_at))
    return (
        valid_rows(feed)
        .withColumn("visible_at", greatest("fetched_at", run_date_start("bar_date")))
        .withColumn("hour", truncate_to_hour(visible_at))
        .join(run_starts, "hour", "left")
        .withColumn("slot", slot)
        .groupBy("ticker", "hour", "slot")
        .agg(
            F.max(visible_at).alias("visible_at"),
            F.max(struct("bar_date", *FETCH_ORDER, "close_px")).alias("version"),
        )
    )
