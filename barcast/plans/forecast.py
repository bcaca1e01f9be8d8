"""Run the forecast jobs end to end: read, validate, train or load models, score and publish."""

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    when,
)

from barcast.functions.dates import business_date
from barcast.functions.numeric import is_finite
from barcast.functions.scoring import all_finite
from barcast.models.inference import join_models_to_windows, score_models
from barcast.models.store import ModelStore
from barcast.operators.forecasts import (
    collect_members,
    dedupe_symbols,
    with_display_strings,
)
from barcast.operators.sequences import SAMPLE_COLUMNS
from barcast.plans.dataset import Dataset
from barcast.plans.jobs import JOBS, ForecastJob, load_run_data
from barcast.plans.run_data import RunData
from barcast.runtime import materialize, run_concurrently
from barcast.sinks.outputs import (
    RUN_KEY,
    Attempt,
    Outputs,
    JobResults,
    RunSnapshot,
    RunStatus,
)
from barcast.sources.run_logs import latest_models
from barcast.sources.tables import Inputs

log = logging.getLogger(__name__)

DEFAULT_SEED = 0


def run_forecasts(
    inputs: Inputs,
    outputs: Outputs,
    run_time: dt.datetime,
    jobs: Sequence[ForecastJob] = JOBS,
    seed: int = DEFAULT_SEED,
    resume: bool = False,
) -> dict[str, RunStatus]:
    """Train each job's models and replace its results for the run date. Weekends are skipped.

    Each version's previous run stays visible until the new one is complete. Models fitted to the same
    samples by an earlier attempt for that date are reused. With ``resume``, versions whose last attempt
    was published are skipped. If a bar source is unavailable, its tickers are rejected and the rest published.
    A failed job does not stop the others: failures are raised together after all jobs have finished.

    See ``Inputs`` for the options that enable incremental loading and tolerate corrupt files.
    """

    def train_and_score(job: ForecastJob, data: RunData) -> JobResults:
        job = job.adapted_to(data)
        store = ModelStore(
            inputs.spark,
            outputs.partition("models", job.version, data.as_of),
            job.network,
            seed,
        )
        roster = materialize(
            store.with_digest(Dataset(job, data, traced=True).roster())
        )
        models = store.fit_missing(
            roster.filter(isnull("stage")), job.members, run_time
        )
        return build_job_results(job, data, roster, models)

    return _run_jobs(train_and_score, inputs, outputs, run_time, jobs, resume)


def run_stored_models(
    inputs: Inputs,
    outputs: Outputs,
    run_time: dt.datetime,
    jobs: Sequence[ForecastJob] = JOBS,
    resume: bool = False,
    saved: DataFrame | None = None,
) -> dict[str, RunStatus]:
    """Run like ``run_forecasts``, but use ``saved`` models (default: the stored_models input) without training."""

    def load_and_score(job: ForecastJob, data: RunData) -> JobResults:
        models = latest_models(
            inputs.read("stored_models") if saved is None else saved, job.version
        )
        with_model = Dataset.for_models(job, data, models, traced=True).roster(
            for_training=False
        )
        without_model = (
            data.listed(job.default_tickers)
            .join(models, "ticker", "left_anti")
            .withColumns(
                {
                    "stage": lit("no_model"),
                    "reason": lit("no model is saved for the ticker"),
                }
            )
        )
        roster = materialize(
            with_model.drop("samples").unionByName(
                without_model, allowMissingColumns=True
            )
        )
        return build_job_results(job, data, roster, models)

    return _run_jobs(load_and_score, inputs, outputs, run_time, jobs, resume)


def score_members(
    job: ForecastJob,
    models: DataFrame,
    tickers: DataFrame,
    key: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Return each model's status and its prediction for the ticker's latest window."""
    windows = tickers.select(*key, "end_date", "x", "label_mean", "label_scale")
    scored = score_models(
        join_models_to_windows(models, windows, job.weight_count, key),
        job.network,
        job.steps,
    )
    return scored.withColumn("prediction", get("predictions", 0))


def build_job_results(
    job: ForecastJob, data: RunData, roster: DataFrame, models: DataFrame
) -> JobResults:
    """Score the eligible tickers and return the forecasts to publish, the rejects and the lineage."""
    key = list(data.timeline.key)
    eligible = roster.filter(isnull("stage"))
    ensembles = collect_members(
        score_members(job, models, eligible, key), job.members, key
    )
    tickers = roster.drop("x", *SAMPLE_COLUMNS).join(ensembles, key, "left")
    failure_reason = coalesce(
        when(
            isnull("members") | ~all_finite("members"),
            "a member is missing, damaged or not finite",
        ),
        when(~is_finite("predicted_price"), "the forecast is not finite"),
    )
    rejection_columns = {
        "stage": coalesce("stage", when(failure_reason.isNotNull(), "failed")),
        "reason": coalesce("reason", failure_reason),
    }
    results = materialize(job.conclude(tickers, data).withColumns(rejection_columns))
    deduped_forecasts = dedupe_symbols(
        results.filter(isnull("stage")), "listed_at", within=key[1:]
    )
    rejects = (
        results.join(deduped_forecasts, key, "left_anti")
        .na.fill(
            {"stage": "shadowed", "reason": "a ticker listed later has the same symbol"}
        )
        .select(*key, "bars", "stage", "reason")
    )
    valid_return = when(
        all_finite("members") & is_finite("predicted_return"), col("predicted_return")
    )
    lineage = results.filter("stage IS NULL OR stage = 'failed'").withColumn(
        "predicted_return", valid_return
    )
    return JobResults(with_display_strings(deduped_forecasts), rejects, lineage)


def ticker_outcomes(runs: RunSnapshot) -> DataFrame:
    """Return each listed ticker's outcome ('published' or its rejection stage) and forecast values."""
    published = runs.forecasts().withColumn("stage", lit("published"))
    tickers = published.unionByName(
        runs.rejects(), allowMissingColumns=True
    ).withColumnRenamed("stage", "outcome")
    return tickers.select(
        "job_version", "ticker", "outcome", "last_close", "predicted_return", "score"
    )


def count_ticker_outcomes(
    outputs: Outputs, as_of: dt.date, jobs: Sequence[ForecastJob] = JOBS
) -> DataFrame:
    """Count the listed, skipped, failed, shadowed and published tickers for each job version."""
    versions = [job.version for job in jobs]
    runs = outputs.current(as_of=as_of)
    stage = col("stage")
    dfs = [
        outputs.spark.range(1).select(
            explode(lit(versions)).alias("job_version"), lit(as_of).alias("as_of")
        ),
        runs.rejects(),
        runs.forecasts().withColumn("stage", lit("published")),
    ]
    tickers = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    outcomes = ("failed", "shadowed", "published")
    return (
        tickers.filter(col("job_version").isin(versions) & (col("as_of") == as_of))
        .groupBy(*RUN_KEY)
        .agg(
            count("ticker").alias("listed"),
            count_if(~stage.isin(*outcomes)).alias("skipped"),
            *(count_if(stage == outcome).alias(outcome) for outcome in outcomes),
        )
    )


def _quarantine_files(
    data: RunData, outputs: Outputs, attempts: Mapping[ForecastJob, Attempt]
) -> None:
    """Record each corrupt file under the attempt of the first job that reads its source."""
    pending = dict(data.damage)
    for job, attempt in attempts.items():
        if reports := [
            df
            for source in job.bar_sources
            if source in pending
            for df in pending.pop(source).reports
        ]:
            outputs.quarantine_files(attempt, reduce(DataFrame.union, reports))


def _run_jobs(
    run_job: Callable[[ForecastJob, RunData], JobResults],
    inputs: Inputs,
    outputs: Outputs,
    run_time: dt.datetime,
    jobs: Sequence[ForecastJob],
    resume: bool,
) -> dict[str, RunStatus]:
    as_of = business_date(run_time)
    if as_of is None:
        log.info("Nothing to do at %s, which is a weekend in Seoul", run_time)
        return {job.version: RunStatus.WEEKEND for job in jobs}
    statuses = {
        job.version: outputs.status(job.version, as_of) if resume else None
        for job in jobs
    }
    pending = [job for job in jobs if statuses[job.version] is not RunStatus.PUBLISHED]
    if not pending:
        return statuses
    attempts = {job: outputs.begin(job.version, [as_of])[0] for job in pending}
    data = load_run_data(inputs, as_of, pending)
    failures = {}

    def quarantine_rows(source: str, rows: DataFrame) -> None:
        first_consumer = next(job for job in pending if source in job.bar_sources)
        outputs.quarantine(source, first_consumer.version, as_of, rows)

    def run_and_publish(job: ForecastJob) -> None:
        inputs.spark.sparkContext.setLocalProperty("spark.scheduler.pool", job.version)
        try:
            (statuses[job.version],) = outputs.publish(
                [attempts[job]], run_job(job, data)
            )
            log.info("%s for %s: %s", job.version, as_of, statuses[job.version])
        except Exception as error:
            log.error("%s for %s failed: %s", job.version, as_of, error)
            failures[job.version] = error

    run_concurrently(
        inputs.spark,
        *(
            partial(quarantine_rows, *invalid)
            for invalid in data.invalid_rows().items()
        ),
    )
    _quarantine_files(data, outputs, attempts)
    run_concurrently(inputs.spark, *(partial(run_and_publish, job) for job in pending))
    if failures:
        raise ExceptionGroup(
            f"{', '.join(sorted(failures))} failed", list(failures.values())
        )
    return statuses
