"""Feature attribution by ablation: the change in the ensemble's prediction when a feature is set to its mean."""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    explode,
    get,
    lit,
    map_from_arrays,
    transform,
    when,
)

from barcast.models.inference import join_models_to_windows, score_models
from barcast.plans.dataset import Dataset
from barcast.plans.forecast import build_job_results
from barcast.plans.jobs import JOBS, ForecastJob, load_run_data
from barcast.plans.run_data import RunData
from barcast.runtime import materialize, run_concurrently
from barcast.sources.run_logs import latest_models
from barcast.sources.tables import Inputs


def explain_saved_models(
    inputs: Inputs, as_of: dt.date, jobs: Sequence[ForecastJob] = JOBS
) -> DataFrame:
    """Run ``compute_feature_effects`` for each version and symbol that the models in stored_models would publish."""
    data = load_run_data(inputs, as_of, jobs)
    job_effects = run_concurrently(
        inputs.spark, *(partial(_explain_job, job, data) for job in jobs)
    )
    return reduce(DataFrame.union, job_effects)


def compute_feature_effects(
    job: ForecastJob, models: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return, per ticker in ``windows`` and feature, the ensemble's mean prediction, its mean prediction with
    that feature's scaled value zeroed at every step, and the effect (baseline minus ablated).

    The baseline and ablated windows are concatenated, so each model's weights are sent to Python only once.
    """
    variants = concat(
        "x",
        *(_ablate_feature(feature_index) for feature_index in range(len(job.features)))
    )
    ablated_windows = windows.select(
        "ticker", variants.alias("x"), "label_mean", "label_scale"
    )
    members = models.filter(col("member_no").between(0, job.members - 1))
    matched = join_models_to_windows(
        members, ablated_windows.hint("merge"), job.weight_count
    ).filter("status = 'ok'")
    scored = score_models(matched, job.network, job.steps, stride=job.steps)
    ablated_predictions = map_from_arrays(
        lit(list(job.features)), F.slice("predictions", 2, len(job.features))
    )
    return (
        scored.select(
            "ticker",
            get("predictions", 0).alias("plain"),
            explode(ablated_predictions).alias("feature", "without"),
        )
        .groupBy("ticker", "feature")
        .agg(
            avg("plain").alias("prediction"), avg("without").alias("prediction_without")
        )
        .withColumn("effect", col("prediction") - col("prediction_without"))
    )


def _explain_job(job: ForecastJob, data: RunData) -> DataFrame:
    models = latest_models(data.inputs.read("stored_models"), job.version)
    roster = materialize(
        Dataset.for_models(job, data, models).roster(for_training=False)
    )
    published = build_job_results(job, data, roster, models).forecasts.select(
        "ticker", "symbol"
    )
    effects = compute_feature_effects(
        job, models, roster.join(published, "ticker")
    ).join(published, "ticker")
    metric_cols = ["prediction", "prediction_without", "effect"]
    return effects.select(
        lit(job.version).alias("job_version"),
        "symbol",
        "feature",
        "ticker",
        *metric_cols
    )


def _ablate_feature(feature_index: int) -> Column:
    return transform(
        "x",
        lambda row: transform(
            row, lambda value, i: when(i != feature_index, value).otherwise(0.0)
        ),
    )
