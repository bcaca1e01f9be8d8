"""Tests for query plan properties that only matter on large or skewed data."""

import re
import subprocess
import sys
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, floor

from barcast import runtime
from barcast.models import tasks
from barcast.operators import bloom, screens
from barcast.operators.indicators import with_all_indicators, with_sma
from barcast.operators.scaling import fit_scalers
from barcast.plans.dataset import Dataset
from barcast.plans.jobs import PULLBACK_JOB, RETURN_JOB, load_run_data
from barcast.plans.run_data import RunData
from barcast.queries import AS_OF, features, indicators, market, reports
from barcast.queries.screens import approx_feature_quantiles, pullback_signal_outcomes
from barcast.reports.feed_audits import summarize_revisions
from barcast.sources.bucketed_bars import BucketedBars
from barcast.sources.prices import clean_bars
from barcast.sources.tables import Inputs
from tests.builders import make_price_row, to_dataframe
from tests.comparison import assert_matches_sql


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partition keys of each hash shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_versions_are_partially_aggregated_and_windows_share_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(indicators.rsi_recursive(spark, small_dir))
    assert get_shuffle_keys(plan) == [["ticker"], ["ticker", "bar_date"]]
    assert "partial_max" in plan.split("Exchange")[-1]
    assert "Python" not in plan
    assert "high_px" not in plan


@pytest.mark.parametrize(
    "query",
    [approx_feature_quantiles, pullback_signal_outcomes, indicators.rsi_recursive],
)
def test_market_wide_window_shuffle_partitions_scale_with_bar_count(
    spark, small_dir, plan_of, monkeypatch, query
):
    monkeypatch.setattr(
        runtime,
        "ROWS_PER_TASK",
        Inputs(spark, small_dir).read("price_bars").count() // 50,
    )
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(ticker#\d+, (\d+)\)",
        plan_of(query(spark, small_dir)),
    )
    assert int(num_partitions) >= 50


def test_dataset_pipeline_shuffles_bars_by_ticker_once(spark, small_dir, plan_of):
    plan = plan_of(features.pullback_sequences(spark, small_dir))
    assert get_shuffle_keys(plan) == [["ticker"], ["ticker", "bar_date"]]
    assert "BroadcastHashJoin" in plan.split("Exchange hashpartitioning")[-1]


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_universe_too_large_to_broadcast_is_joined_after_deduplication(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(screens, "MAX_BROADCAST_BYTES", 100)
    features_df = features.pullback_features(spark, small_dir)
    plan = plan_of(features_df)
    (broadcast,) = re.findall(r"BroadcastExchange .*\n(.*)", plan)
    assert "bit_or" in broadcast and "ticker" not in broadcast
    assert (
        plan.index("LeftSemi")
        < plan.index("partial_max")
        < plan.index("BroadcastHashJoin")
    )
    assert_matches_sql(
        features_df, features.PULLBACK_FEATURES_SQL, small_dir, atol=1e-8
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize(
    ("max_blocks", "most_passing"), [(bloom.MAX_BLOCKS, 20_500), (200, 60_000)]
)
def test_bloom_filter_drops_most_unmatched_rows_without_false_negatives(
    spark, monkeypatch, max_blocks, most_passing
):
    monkeypatch.setattr(screens, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    raw_df = spark.range(200_000).selectExpr("id", "nullif('T' || id, 'T1') AS ticker")
    prefiltered_counts = []

    def record_row_count(df):
        prefiltered_counts.append(df.count())
        return df

    matched_df = screens.reduce_for_tickers(
        raw_df, raw_df.filter("id % 10 = 0 OR id = 1"), record_row_count
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 200_000, 10))
    assert 20_000 < prefiltered_counts[0] < most_passing
    assert (
        bloom.with_bloom_filter_flag(raw_df, raw_df.limit(0), "ticker", "flag")
        .filter("flag IS NOT FALSE")
        .isEmpty()
    )


def test_run_stores_few_unmatched_rows_without_broadcasting_tickers(
    spark, medium_dir, monkeypatch
):
    def count_stored_rows() -> int:
        return (
            load_run_data(Inputs(spark, medium_dir), AS_OF, [RETURN_JOB])
            ._feed("price_bars")
            .count()
        )

    exact_count = count_stored_rows()
    monkeypatch.setattr(screens, "MAX_BROADCAST_BYTES", 100)
    assert (
        exact_count
        <= count_stored_rows()
        < 1.1 * exact_count
        < 0.6 * Inputs(spark, medium_dir).read("price_bars").count()
    )


def test_windows_over_bucketed_bars_skip_shuffle_and_initial_sort(
    spark, awkward, plan_of, tmp_path
):
    bucketed_bars = BucketedBars(str(tmp_path / "bars"))
    with pytest.raises(FileNotFoundError):
        bucketed_bars.all_bars(spark)
    bars = bucketed_bars.write(clean_bars(awkward.read("price_bars")), buckets=3)
    assert len(bars.inputFiles()) == 3
    assert not re.search(
        "Exchange|Sort ",
        plan_of(with_sma(bucketed_bars.read(spark, AS_OF, RETURN_JOB.lookback))),
    )
    for df in (
        with_all_indicators(bars),
        fit_scalers(bars, ["close_px"]),
        indicators.indicator_panel(spark, awkward.folder),
    ):
        assert "Exchange" not in plan_of(df)
    with pytest.raises(FileExistsError):
        bucketed_bars.write(bars)

    features_df = Dataset(
        PULLBACK_JOB, RunData(replace(awkward, stored_bars=bucketed_bars), AS_OF)
    ).features()
    assert get_shuffle_keys(plan_of(features_df).partition("Bucketed: true")[0]) == []
    assert_matches_sql(
        features_df, features.PULLBACK_FEATURES_SQL, awkward.folder, atol=1e-8
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_bars_are_never_shuffled_by_date_alone(spark, small_dir, plan_of):
    plan = plan_of(market.market_context_join(spark, small_dir))
    assert ["bar_date"] not in get_shuffle_keys(plan.split("BroadcastExchange")[0])


def test_top_forecasts_are_limited_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(reports.top_forecasts(spark, small_dir)),
    )


def test_skewed_bar_key_is_split_and_aggregated_exactly(spark):
    count = 200_000
    versions = spark.range(count).select(
        col("id").alias("row_id"),
        (1 + floor(col("id") / 10) % 7).cast("double").alias("close_px"),
    )
    bar = to_dataframe(spark, "price_bars", [make_price_row("HOT", AS_OF)]).drop(
        "row_id", "close_px"
    )
    feed = versions.union(versions.filter("row_id % 3 = 0")).crossJoin(bar)
    last_close = 1 + (count - 1) // 10 % 7
    (audit,) = summarize_revisions(feed).collect()
    assert audit[2:7] == (count, count // 10 - 1, 1, last_close, 6)
    assert [row.close_px for row in clean_bars(feed).collect()] == [last_close]


def test_task_code_unpickles_without_package_installed(tmp_path):
    serialized = cloudpickle.dumps(
        [tasks.map_stacks, tasks.fit_stack, tasks.window_outputs, RETURN_JOB.network]
    )
    script = "import pickle, sys; sys.modules['barcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=serialized,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.new_work_folder(session, "bars").startswith("hdfs:///shared/bars-")
