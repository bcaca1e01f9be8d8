"""Tests for training and scoring on Spark, checked against row-by-row computations."""

import math

import numpy as np
import pytest

from barcast.models.network import constant_baseline_loss, mean_loss, train
from barcast.models.training import fit_models
from barcast.plans.jobs import DIRECTION_JOB, PULLBACK_JOB, RETURN_JOB
from barcast.queries import features
from tests.comparison import assert_same_rows
from tests.quick_jobs import QUICK_RETURNS

SAMPLE_SCHEMA = "ticker string, train_rows array<array<double>>, train_y array<double>"


def assert_forecasts(rows, expected: dict[str, dict]) -> None:
    assert expected and sorted(row.symbol for row in rows) == sorted(expected)
    for row in rows:
        assert {name: row[name] for name in expected[row.symbol]} == pytest.approx(
            expected[row.symbol]
        )


def group_weights_by_ticker(rows) -> dict[str, list]:
    weights = {}
    for row in sorted(rows, key=lambda row: row.member_no):
        weights.setdefault(row.ticker, []).append(row.weights)
    return weights


def test_published_job_configs_are_unchanged():
    jobs = (RETURN_JOB, DIRECTION_JOB, PULLBACK_JOB)
    assert [job.network.learning_rate for job in jobs] == [0.002, 0.002, 0.001]
    assert [job.network.epochs for job in jobs] == [30, 15, 15]
    assert [job.network.batch_size for job in jobs] == [32, 8, 16]
    assert [job.network.pooling for job in jobs] == ["attention", "mean", "last"]
    assert [job.weight_count for job in jobs] == [21_057, 1_745, 4_769]
    assert [(job.members, job.steps) for job in jobs] == [(5, 15), (3, 15), (1, 10)]
    assert [(job.min_bars, job.min_rows) for job in jobs] == [
        (50, 16),
        (100, 16),
        (60, 50),
    ]


def test_training_depends_on_seed_but_not_row_order_or_other_tickers(spark):
    rng = np.random.default_rng(0)
    valid_rows = [
        (ticker, rng.normal(size=(30, 2)).tolist(), rng.normal(size=26).tolist())
        for ticker in "ABC"
    ]
    non_finite_row = ("BAD", [[math.inf, math.inf]] * 30, [1.0] * 26)
    no_samples_row = ("NONE", [[0.0, 0.0]] * 4, [])

    def fit(rows, seed=0):
        return fit_models(
            spark.createDataFrame(rows, SAMPLE_SCHEMA), QUICK_RETURNS.network, 2, seed
        )

    baseline = fit(valid_rows[:2]).toArrow()
    combined_df = fit([non_finite_row, no_samples_row, *valid_rows[::-1]])
    assert_same_rows(
        combined_df.filter("ticker IN ('A', 'B')"), baseline, rtol=0, atol=0
    )
    failed_df = combined_df.filter("ticker IN ('BAD', 'NONE')").select(
        "ticker", "loss", "weights", "error_text"
    )
    assert failed_df.collect() == [("BAD", None, None, "the fit turned non-finite")] * 2
    reseeded = fit(valid_rows[:2], seed=-1).toArrow()
    assert len({*baseline["loss"].to_pylist(), *reseeded["loss"].to_pylist()}) == 8


def test_ensemble_members_train_in_one_task_per_ticker(spark):
    rng = np.random.default_rng(0)
    rows = [
        (f"T{n}", rng.normal(size=(n + 4, 2)).tolist(), rng.normal(size=n).tolist())
        for n in range(10, 16)
    ]
    models_df = fit_models(
        spark.createDataFrame(rows, SAMPLE_SCHEMA),
        RETURN_JOB.network,
        RETURN_JOB.members,
        0,
    )
    task_assignments = models_df.selectExpr(
        "ticker", "spark_partition_id() AS task"
    ).collect()
    assert len(task_assignments) == len(rows) * RETURN_JOB.members
    assert (
        len(set(task_assignments))
        == len({row.task for row in task_assignments})
        == len(rows)
    )
