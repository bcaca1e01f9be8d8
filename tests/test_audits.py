"""Tests for the audit reports, using small cases with hand-computed results."""

import datetime as dt

import pytest

from barcast.plans.class_means import with_class_means
from barcast.queries import AS_OF, features
from barcast.reports.feed_audits import find_missing_sessions
from barcast.reports.run_audits import summarize_run_health
from barcast.sources.prices import clean_bars
from tests.builders import (
    timestamp_at,
    next_id,
    make_price_history,
    make_price_row,
    generate_random_walk,
    to_dataframe,
    make_business_days,
    write_inputs,
)


def test_run_health_reports_runs_without_output(spark):
    days = [dt.date(2026, 6, day) for day in (17, 18, 19, 20, 22, 23)]
    runs = [
        {"run_id": n, "job_version": "v3", "started_at": timestamp_at(day, 1)}
        for n, day in enumerate(days)
    ]
    outputs = [
        {
            "output_id": next_id(),
            "run_id": run_id,
            "ticker": ticker,
            "member_no": 0,
            "prediction": prediction,
        }
        | {"produced_at": timestamp_at(days[run_id], 2)}
        for run_id, ticker, prediction in [(1, "A", 1.0), (1, "B", None), (4, "A", 1.0)]
    ]
    health_df = summarize_run_health(
        to_dataframe(spark, "member_outputs", outputs),
        to_dataframe(spark, "job_runs", runs),
    )
    actual_df = health_df.select(
        "run_id", "is_business_day", "tickers", "failed", "seconds", "share_of_previous"
    )
    assert sorted(actual_df.collect()) == [
        (1, True, 2, 1, 3600, None),
        (2, True, 0, 0, None, 0.0),
        (3, False, 0, 0, None, None),
        (4, True, 1, 0, 3600, 0.5),
        (5, True, 0, 0, None, 0.0),
    ]
    assert summarize_run_health(
        to_dataframe(spark, "member_outputs", []), to_dataframe(spark, "job_runs", runs)
    ).isEmpty()


def test_missing_sessions_include_open_gaps_and_gaps_extending_beyond_index_history(
    spark,
):
    days = make_business_days(30)
    index_rows = [("^GSPC", day, 1.0) for day in days[2:28]]
    closes_df = spark.createDataFrame(
        index_rows, "series string, bar_date date, close_px double"
    )
    days_by_ticker = {
        "FULL": days,
        "LATE": days[:8] + days[28:],
        "EARLY": days[:1] + days[5:],
        "OPEN": days[:25],
    }
    feed_df = to_dataframe(
        spark,
        "price_bars",
        [
            make_price_row(ticker, day)
            for ticker in days_by_ticker
            for day in days_by_ticker[ticker]
        ],
    )
    assert sorted(find_missing_sessions(feed_df, closes_df).collect()) == [
        ("EARLY", days[0], days[5], "US", 3),
        ("LATE", days[7], days[28], "US", 20),
        ("OPEN", days[24], None, "US", 3),
    ]


@pytest.mark.parametrize("from_end", [5, 115, 290])
def test_multi_date_class_means_handle_extreme_returns(spark, tmp_path, from_end):
    rows = make_price_history(
        "AAA", generate_random_walk(300 if from_end > 120 else 120, 0)
    )
    rows[-from_end]["close_px"] = 1e30
    input_dir = write_inputs(
        tmp_path, price_bars=rows, korean_bars=[], ticker_lists=[{"body": '["AAA"]'}]
    )
    expected = features.class_mean_returns(spark, input_dir).first()
    keys_df = spark.createDataFrame([("AAA", AS_OF)], "ticker string, as_of date")
    actual = with_class_means(
        keys_df, clean_bars(to_dataframe(spark, "price_bars", rows))
    ).first()
    assert (actual.up_mean, actual.down_mean) == pytest.approx(
        (expected.up_mean, expected.down_mean)
    )
    assert (actual.up_mean > 1e20) == (from_end == 5)
