"""Walk-forward backfill: replay past runs on point-in-time data, using only rows fetched by each run's start."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull

from barcast.models.store import ModelStore
from barcast.plans.dataset import Dataset
from barcast.plans.forecast import DEFAULT_SEED, build_job_results
from barcast.plans.jobs import JOBS, ForecastJob
from barcast.plans.run_history import RunHistory, logged_schedule, narrowed_to_listed
from barcast.reports.track_record import with_outcomes
from barcast.runtime import materialize, run_concurrently
from barcast.sinks.outputs import RUN_KEY, Outputs, RunStatus
from barcast.sources.tables import Inputs

CHUNK_DATES = 20


def run_backfill(
    inputs: Inputs,
    outputs: Outputs,
    first_date: dt.date = dt.date.min,
    last_date: dt.date = dt.date.max,
    jobs: Sequence[ForecastJob] = JOBS,
    seed: int = DEFAULT_SEED,
    chunk_dates: int = CHUNK_DATES,
) -> DataFrame:
    """Retrain and publish all logged runs, optionally within a date range, and return forecasts with outcomes.

    Each version and date is replayed as of its latest start time, with the watch lists in effect then, and
    reproduces the live job's results exactly. Each forecast includes its training sample count and
    member_predictions, and is evaluated against the price change from its own last bar to the next.

    All models for a chunk of ``chunk_dates`` dates train in one stage. Dates already completed in ``outputs``
    are skipped, so the date range can be extended. Models and lineage use the same locations as a live run:
    a restart trains only missing models, and a later run of the same date retrains only changed tickers.
    """
    schedule = logged_schedule(inputs.read("job_runs"), jobs, first_date, last_date)
    inputs = narrowed_to_listed(inputs, jobs)

    def backfill_job(job: ForecastJob) -> None:
        history = RunHistory(inputs, job, schedule)
        completed_statuses = (RunStatus.PUBLISHED, RunStatus.EMPTY)
        completed_dates = [
            date
            for date in history.dates
            if outputs.status(job.version, date) in completed_statuses
        ]
        for chunk in history.chunks(chunk_dates, skip=completed_dates):
            _repeat_chunk(job.adapted_to(chunk), chunk, outputs, seed)

    run_concurrently(inputs.spark, *(partial(backfill_job, job) for job in jobs))
    runs = outputs.current()
    join_key = [*RUN_KEY, "ticker"]
    forecasts = (
        runs.forecasts()
        .join(broadcast(schedule), list(RUN_KEY))
        .join(runs.lineage().select(*join_key, "samples"), join_key, "left")
    )
    detail_cols = [
        "symbol",
        "ticker",
        "run_id",
        "samples",
        "last_close",
        col("members").alias("member_predictions"),
    ]
    track_record = forecasts.select(
        *RUN_KEY,
        *detail_cols,
        "predicted_return",
        "predicted_price",
        "score",
        "last_date"
    )
    return with_outcomes(track_record, inputs.read("price_bars"), start="last_date")


def _repeat_chunk(
    job: ForecastJob, chunk: RunHistory, outputs: Outputs, seed: int
) -> None:
    store = ModelStore(
        outputs.spark,
        outputs.version_folder("models", job.version),
        job.network,
        seed,
        chunk.dates,
    )
    roster = materialize(store.with_digest(Dataset(job, chunk, traced=True).roster()))
    eligible = roster.filter(isnull("stage"))
    fitted_models = store.fit_missing(eligible, job.members, dt.datetime.now(dt.UTC))
    # Force a sort-merge join: Spark underestimates the size of the weight arrays, which must not be broadcast.
    models = fitted_models.hint("merge").join(
        eligible.select(*chunk.timeline.key), ["ticker", "as_of"]
    )
    results = build_job_results(job, chunk, roster, models)
    outputs.publish(outputs.begin(job.version, chunk.dates), results)
