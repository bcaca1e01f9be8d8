"""Tests that range-partitioned scans match window functions over the full series."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, spark_partition_id

from barcast import runtime
from barcast.functions.timeline import Timeline
from barcast.operators.long_series import (
    FirstNonNull,
    ForwardFill,
    LongSeries,
    Lag,
    RunningTotal,
)
from barcast.operators.smoothing import ExponentialMean, with_exponential_means
from barcast.plans.quotes import compute_quote_trends
from barcast.queries import indicators
from tests.comparison import assert_matches_sql, assert_same_rows


def make_exponential_means() -> dict[str, ExponentialMean]:
    return {
        "adjusted": ExponentialMean(col("x"), 2 / 13),
        "recursive": ExponentialMean(col("x"), 1 / 14, adjust=False),
        "slow": ExponentialMean(col("x"), 1e-4, adjust=False),
    }


@pytest.mark.parametrize("ranges", [1, 40])
def test_scans_match_window_functions_with_nulls_and_short_series(spark, ranges):
    df = spark.range(3000).selectExpr(
        "if(id < 1800, if(id < 1500, 'long', NULL), if(id < 2000, 'void', string(id % 400))) AS key",
        "id AS place",
        "if(id < 200 OR id BETWEEN 600 AND 790 OR id BETWEEN 1800 AND 1999 OR id % 7 = 0, NULL, 5 + sin(id)) AS x",
    )
    timeline = Timeline(("key",), "place")
    expected_df = with_exponential_means(
        df, make_exponential_means(), timeline
    ).withColumns(
        {
            "previous": timeline.shift("x"),
            "filled": timeline.forward_fill("x"),
            "first": first("x", ignorenulls=True).over(timeline.so_far),
            "total": F.sum("x").over(timeline.so_far),
        }
    )
    scans = {
        "previous": Lag("x"),
        "filled": ForwardFill("x"),
        "first": FirstNonNull("x"),
        "total": RunningTotal("x"),
    }
    series = LongSeries.of(df, ["key"], ["place"], ranges)
    assert_same_rows(
        series.with_exponential_means(make_exponential_means())
        .with_scans(scans)
        .rows(),
        expected_df,
        rtol=1e-12,
    )


def test_long_series_is_split_across_tasks_and_matches_pandas(spark):
    num_rows = 300_000
    df = spark.range(num_rows).selectExpr(
        "'hot' AS key", "id AS place", "100 + sin(id) + id / 1e3 AS x"
    )
    smoothed_df = (
        LongSeries.of(df, ["key"], ["place"], 64)
        .with_exponential_means(make_exponential_means())
        .rows()
    )
    actual_pdf = (
        smoothed_df.withColumn("task", spark_partition_id())
        .toArrow()
        .sort_by("place")
        .to_pandas()
    )
    assert actual_pdf.task.value_counts().max() < num_rows / 2
    for name, mean in make_exponential_means().items():
        expected = actual_pdf.x.ewm(alpha=mean.alpha, adjust=mean.adjust).mean()
        np.testing.assert_allclose(actual_pdf[name], expected, rtol=1e-11)


def test_partition_count_scales_to_bound_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1000)
    df = spark.range(24_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 100)) AS key", "id AS place", "1 AS x"
    )
    totals_df = (
        LongSeries.of(df, ["key"], ["place"])
        .with_scans({"total": RunningTotal("x")})
        .rows()
    )
    actual_pdf = (
        totals_df.withColumn("task", spark_partition_id())
        .toArrow()
        .sort_by("place")
        .to_pandas()
    )
    assert actual_pdf.task.value_counts().max() < 1.5 * runtime.ROWS_PER_TASK
    assert (
        actual_pdf.total.tolist() == actual_pdf.groupby("key").x.cumsum().tolist()
        and len(actual_pdf) == 24_000
    )


def test_quote_trends_handle_many_ranges_and_empty_input(awkward):
    actual_df = compute_quote_trends(awkward.read("price_bars"), ranges=60)
    assert_matches_sql(
        actual_df, indicators.QUOTE_INDICATORS_SQL, awkward.folder, atol=1e-8
    )
    assert compute_quote_trends(awkward.no_rows("price_bars")).collect() == []
