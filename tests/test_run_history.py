"""Tests that batched backfills match individual live runs and have no look-ahead bias."""

import datetime as dt
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_add, lit
from barcast.functions.dates import Lookback
from barcast.plans import backfill
from barcast.plans.backfill import run_backfill
from barcast.plans.forecast import run_forecasts
from barcast.queries import AS_OF, reports
from barcast.sinks.outputs import Outputs, RunSnapshot, RunStatus
from barcast.sources.tables import Inputs
from tests.builders import (
    timestamp_at,
    make_price_history,
    make_price_row,
    generate_random_walk,
    write_inputs,
)
from tests.comparison import assert_same_rows, run_sql
from tests.quick_jobs import QUICK_JOBS, QUICK_RETURNS

LAST_STARTS_SQL = f"""
SELECT job_version, as_of, max(started_at) AS started_at, last(run_id ORDER BY started_at, run_id) AS run_id
FROM ({reports.RUN_CALENDAR_SQL}) JOIN job_runs USING (run_id, job_version)
WHERE is_business_day AND job_version IN ('v1', 'v2', 'v3') GROUP BY ALL
"""


def get_latest_runs(data_dir: str) -> dict[tuple, dict]:
    return {
        (run["job_version"], run["as_of"]): run
        for run in run_sql(LAST_STARTS_SQL, data_dir).to_pylist()
    }


def make_point_in_time_inputs(
    inputs: Inputs, run_time: dt.datetime, folder: Path
) -> Inputs:
    """Build the inputs for a live run at ``run_time``, using the latest watch lists fetched by then."""
    sql = f"""
    SELECT list_id, last(body ORDER BY fetched_at, fetch_id) AS body FROM ticker_list_history
    WHERE fetched_at <= '{run_time}' GROUP BY list_id
    """
    ticker_lists = run_sql(sql, inputs.folder).to_pylist() or [{"list_id": 0}]
    path = f"{write_inputs(folder, ticker_lists=ticker_lists)}/ticker_lists.parquet"
    return replace(inputs, paths={"ticker_lists": path}, fetched_by=run_time)


@pytest.mark.parametrize(
    "lookback", [Lookback(months=12), Lookback(months=3), Lookback(days=400)]
)
def test_last_covering_returns_latest_run_date_whose_lookback_includes_day(
    spark, lookback
):
    days = spark.range(1500).select(
        date_add(lit(dt.date(2023, 1, 1)), col("id").cast("int")).alias("day")
    )
    last_as_of = lookback.last_covering(col("day"))
    assert days.filter(
        ~lookback.covers("day", last_as_of)
        | lookback.covers("day", date_add(last_as_of, 1))
    ).isEmpty()


def test_backfill_covers_all_logged_dates_and_matches_live_runs(
    spark, awkward, tmp_path
):
    outputs, live_outputs = (
        Outputs(spark, str(tmp_path / name)) for name in ("past", "live")
    )
    backfill_df = run_backfill(awkward, outputs, jobs=QUICK_JOBS)
    latest_runs = get_latest_runs(awkward.folder)
    assert {
        tuple(row) for row in outputs.rejects().select("job_version", "as_of").collect()
    } == set(latest_runs)
    published = {
        key for key in latest_runs if outputs.status(*key) is RunStatus.PUBLISHED
    }
    assert {row[:2] for row in backfill_df.collect()} == published
    assert all(
        outputs.status(*key) is RunStatus.EMPTY
        for key in latest_runs.keys() - published
    )

    as_of = dt.date(2026, 6, 24)
    run_time = latest_runs["v1", as_of]["started_at"]
    run_forecasts(
        make_point_in_time_inputs(awkward, run_time, tmp_path),
        live_outputs,
        run_time,
        QUICK_JOBS,
    )
    assert live_outputs.forecasts().select("job_version").distinct().count() == 3
    for read_table in (Outputs.forecasts, Outputs.rejects):
        assert_same_rows(
            read_table(outputs).filter(col("as_of") == as_of),
            read_table(live_outputs),
            rtol=0,
            atol=0,
        )
    for read_table in (RunSnapshot.lineage, RunSnapshot.models):
        actual, expected = (
            read_table(sink.current(as_of=as_of)).drop("trained_at")
            for sink in (outputs, live_outputs)
        )
        assert_same_rows(actual, expected, rtol=0, atol=0)
        assert not actual.isEmpty()


def test_backfill_resumes_and_evaluates_each_forecast_from_its_last_bar(
    spark, tmp_path, monkeypatch
):
    friday = dt.date(2026, 6, 19)
    monday = dt.date(2026, 6, 22)
    feed = make_price_history("AAA", generate_random_walk(90, 0))
    # Monday's run starts before Monday's bar is fetched, and Friday's close is corrected after both.
    start_times = [
        timestamp_at(friday, 1),
        timestamp_at(friday, 9),
        timestamp_at(friday, 30),
        timestamp_at(monday, 1),
        timestamp_at(AS_OF, 9),
    ]
    input_dir = write_inputs(
        tmp_path,
        price_bars=[
            *feed,
            make_price_row("AAA", friday, 500.0, fetched_at=timestamp_at(AS_OF)),
        ],
        ticker_list_history=[
            {
                "fetch_id": 1,
                "list_id": 1,
                "fetched_at": timestamp_at(friday),
                "body": '["AAA"]',
            }
        ],
        job_runs=[
            {"run_id": n, "job_version": "v1", "started_at": start}
            for n, start in enumerate(start_times)
        ],
    )
    outputs = Outputs(spark, str(tmp_path / "past"))
    original_repeat_chunk = backfill._repeat_chunk
    attempted_dates = []

    def fail_once_on_monday(job, chunk, *args):
        attempted_dates.extend(chunk.dates)
        if attempted_dates == [friday, monday]:
            raise OSError("stopped")
        assert len(job.features) == 5
        original_repeat_chunk(job, chunk, *args)

    def run_and_collect() -> list:
        backfill_df = run_backfill(
            Inputs(spark, input_dir),
            outputs,
            friday,
            monday,
            [QUICK_RETURNS],
            chunk_dates=1,
        )
        return sorted(backfill_df.collect())

    monkeypatch.setattr(backfill, "_repeat_chunk", fail_once_on_monday)
    with pytest.raises(OSError, match="stopped"):
        run_and_collect()
    rows = run_and_collect()
    assert attempted_dates == [friday, monday, monday]
    assert [(row.run_id, row.as_of) for row in rows] == [(1, friday), (3, monday)]
    for row in rows:
        assert (row.last_date, row.last_close, row.next_date) == (
            friday,
            feed[-6]["close_px"],
            monday,
        )
        assert row.actual_return == pytest.approx(
            (feed[-5]["close_px"] / 500 - 1) * 100
        )
        assert row.hit == (row.predicted_return <= 0)
        # Of the 85 available bars, five have no momentum and one has no label; 15 rows precede the first sample.
        assert (
            row.samples == (85 - 5 - 1 - 15) * 4 // 5
            and len(row.member_predictions) == 5
        )
        assert row.predicted_return == pytest.approx(sum(row.member_predictions) / 5)
