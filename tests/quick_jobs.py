"""The three forecast jobs with tiny networks, for fast tests of the pipeline around training."""

from dataclasses import replace

from barcast.plans.jobs import JOBS

QUICK_JOBS = tuple(
    replace(job, network=job.network._replace(lstm_units=4, epochs=1)) for job in JOBS
)
QUICK_RETURNS, QUICK_DIRECTION, QUICK_PULLBACKS = QUICK_JOBS
