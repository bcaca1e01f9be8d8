"""Tests for the feed store's catalog tables, which ingest each feed file once."""

import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from barcast.plans.dataset import Dataset
from barcast.plans.feed_store import FeedStore, FeedLoadResult
from barcast.plans.jobs import PULLBACK_JOB, RETURN_JOB, load_run_data
from barcast.queries import AS_OF, features, loads
from barcast.sources.prices import BAR_KEY, BAR_VALUES
from tests.comparison import assert_matches_sql
from tests.landing import (
    write_feed_file,
    write_grouped_feed_files,
    make_landing_inputs,
    corrupt_file,
)

FEED = "price_bars"


@pytest.fixture
def store(spark, tmp_path) -> FeedStore:
    return FeedStore(spark, str(tmp_path / "the team's store"))


def assert_store_matches_inputs(store: FeedStore, data_dir: str) -> None:
    bars_df = store.bars(FEED).select(*BAR_KEY, *BAR_VALUES)
    assert_matches_sql(
        bars_df,
        f"SELECT {', '.join(bars_df.columns)} FROM ({loads.BARS_SQL})",
        data_dir,
    )
    invalid_rows_sql = f"SELECT row_id, reason FROM ({loads.CHECKED_ROWS_SQL}) WHERE reason IS NOT NULL"
    assert_matches_sql(
        store.quarantine(FEED).select("row_id", "reason"), invalid_rows_sql, data_dir
    )


def test_incremental_load_reads_only_new_files(spark, awkward, store, tmp_path):
    inputs = make_landing_inputs(awkward, tmp_path)
    rows = pq.read_table(awkward.path(FEED))
    assert store.load(inputs, FEED) == FeedLoadResult(is_readable=False)
    first_file = write_feed_file(inputs, FEED, rows[:1000])
    assert store.load(inputs, FEED) == FeedLoadResult(True, 1)

    corrupt_file(first_file)
    spark.sql(f"DROP TABLE {store.table(FEED).name}")
    for batch in (rows[1000:1500], rows[1500:], rows[:0]):
        write_feed_file(inputs, FEED, batch)
    assert replace(store, files_per_step=2).load(inputs, FEED) == FeedLoadResult(
        True, 3
    )
    assert store.load(inputs, FEED) == FeedLoadResult(True, 0)
    assert_store_matches_inputs(store, awkward.folder)

    compacted = store.compact_into(str(tmp_path / "compacted"))
    assert (
        compacted.table(FEED).read().count()
        == store.bars(FEED).count()
        < store.table(FEED).read().count()
    )
    assert compacted.load(inputs, FEED) == FeedLoadResult(True, 0)
    assert_store_matches_inputs(compacted, awkward.folder)


@pytest.mark.parametrize("step", ["_append", "_record"])
def test_interrupted_load_retries_without_data_loss_or_duplicates(
    awkward, store, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FeedStore, step, Mock(side_effect=OSError("stopped")))
        store.load(awkward, FEED)
    assert store.load(awkward, FEED) == FeedLoadResult(True, 1)
    assert_store_matches_inputs(store, awkward.folder)


def test_job_prunes_month_partitions_outside_lookback(awkward, store, plan_of):
    run_data = load_run_data(
        replace(awkward, store=store.folder), AS_OF, [PULLBACK_JOB]
    )
    for path in Path(store.table(FEED).path).glob("bar_month=*/part-*"):
        if not "bar_month=2024-06-01" <= path.parent.name <= "bar_month=2026-06-01":
            corrupt_file(path)
    features_df = Dataset(PULLBACK_JOB, run_data).features()
    assert re.search(
        r"PartitionFilters: .*>= 2024-06-01.*<= 2026-06-01",
        plan_of(features_df, "formatted"),
    )
    assert_matches_sql(
        features_df, features.PULLBACK_FEATURES_SQL, awkward.folder, atol=1e-8
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        Dataset(RETURN_JOB, run_data).bars().collect()


def test_group_with_corrupt_file_is_skipped_until_repaired(awkward, store, tmp_path):
    inputs = make_landing_inputs(awkward, tmp_path)
    corrupt_path = write_grouped_feed_files(awkward, inputs)[FEED, "A"][0]
    original_bytes = corrupt_path.read_bytes()
    corrupt_file(corrupt_path)
    assert not store.load(inputs, FEED).is_readable and store.deliveries(FEED).isEmpty()

    inputs = replace(inputs, quarantine_files=True)
    result = store.load(inputs, FEED)
    assert result.is_readable and result.damage.groups == {ord("A")}
    tickers = {row.ticker for row in store.bars(FEED).collect()}
    assert "CALM" in tickers and not any(ticker.startswith("A") for ticker in tickers)

    corrupt_path.write_bytes(original_bytes)
    assert store.load(inputs, FEED) == FeedLoadResult(True, 2)
    assert_store_matches_inputs(store, awkward.folder)
