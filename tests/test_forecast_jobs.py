"""Tests for forecast job outputs and the handling of weekends, unreadable sources and restarts."""

import datetime as dt
import json
import re
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from barcast.functions.display import DISPLAY_FIELDS
from barcast.plans.forecast import (
    count_ticker_outcomes,
    run_forecasts,
    run_stored_models,
)
from barcast.plans.jobs import DIRECTION_JOB, PULLBACK_JOB
from barcast.plans.loads import UpsertedBars, load_table
from barcast.queries import AS_OF, RUN_TIME, features, loads
from barcast.sinks import outputs as outputs_module
from barcast.sinks.outputs import Outputs, RunSnapshot, RunStatus
from barcast.sources.bar_folders import BarFolder
from barcast.sources.tables import Inputs
from barcast.sources.universe import read_universe
from barcast.streaming.prices import BarStream
from tests.builders import write_inputs
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.quick_jobs import QUICK_DIRECTION, QUICK_JOBS, QUICK_PULLBACKS, QUICK_RETURNS

VERSIONS = ["v1", "v2", "v3"]


def list_data_files(outputs: Outputs, pattern: str = "*") -> set[Path]:
    return set(Path(outputs.folder).glob(f"{pattern}/**/part-*"))


def test_skipped_tickers_are_written_with_reject_stage(published, awkward_dir):
    rejects_df = published.rejects().select(
        "job_version", "ticker", "bars", "stage", "reason"
    )
    assert_matches_sql(
        rejects_df.filter("stage != 'shadowed'"),
        features.TICKER_REJECTS_SQL,
        awkward_dir,
    )
    expected_stages = {
        "no_bars",
        "history",
        "screen",
        "valid_rows",
        "split",
        "window",
        "shadowed",
    }
    assert {row.stage for row in rejects_df.collect()} == expected_stages


def test_outcome_counts_reconcile_with_listed_tickers(published, awkward_dir):
    outcome_counts = sorted(count_ticker_outcomes(published, AS_OF).collect())
    universe_queries = (
        loads.UNIVERSE_LOAD_SQL,
        loads.DIRECTION_UNIVERSE_SQL,
        loads.UNIVERSE_LOAD_SQL,
    )
    for row, universe_sql in zip(outcome_counts, universe_queries, strict=True):
        assert row.listed == len(run_sql(universe_sql, awkward_dir)["ticker"].unique())
        assert row.listed == row.skipped + row.failed + row.shadowed + row.published
    assert [(row.failed, row.shadowed) for row in outcome_counts] == [
        (0, 1),
        (0, 2),
        (0, 1),
    ]
    forecasts = published.forecasts().filter("symbol = 'AAA'").collect()
    assert [row.ticker for row in forecasts] == ["AAA.KS"] * 3


@pytest.mark.parametrize("version", VERSIONS)
def test_payload_is_single_json_document_of_display_fields(published, version):
    (payload_file,) = list_data_files(
        published, f"payloads/job_version={version}/as_of={AS_OF}"
    )
    rows = published.forecasts().filter(col("job_version") == version).collect()
    expected = {
        row.symbol: {name: row[name] for name in DISPLAY_FIELDS} for row in rows
    }
    assert json.loads(payload_file.read_text("utf-8")) == expected


def test_invalid_bars_are_quarantined(spark, published, awkward_dir):
    quarantine_df = spark.read.parquet(
        published.partition("quarantine/price_bars", "v1", AS_OF)
    )
    sql = f"SELECT row_id, reason FROM ({loads.CHECKED_ROWS_SQL}) WHERE reason IS NOT NULL"
    assert_matches_sql(quarantine_df.select("row_id", "reason"), sql, awkward_dir)
    korean_quarantine_df = spark.read.parquet(
        published.partition("quarantine/korean_bars", "v2", AS_OF)
    )
    assert {row.reason for row in korean_quarantine_df.collect()} == {
        "no_symbol",
        "bad_date",
        "bad_open",
        "bad_close",
    }


@pytest.mark.parametrize("run", [run_forecasts, run_stored_models])
@pytest.mark.parametrize("moment", ["2026-06-26T15:00", "2026-06-28T23:59+09:00"])
def test_jobs_are_skipped_on_seoul_weekends(awkward, outputs, run, moment):
    statuses = run(awkward, outputs, dt.datetime.fromisoformat(moment))
    assert statuses == dict.fromkeys(VERSIONS, RunStatus.WEEKEND)
    assert not Path(outputs.folder).exists()
    assert outputs.forecasts().isEmpty()


def test_job_failures_are_isolated_and_resume_completes_failed_jobs(
    awkward, outputs, published, monkeypatch
):
    write_payloads = outputs_module.write_payloads

    def fail_on_v3_payloads(forecasts_df, *args):
        if forecasts_df.first().job_version == "v3":
            raise OSError("stopped")
        write_payloads(forecasts_df, *args)

    jobs = [
        QUICK_RETURNS,
        replace(QUICK_DIRECTION, features=("no_such_column",)),
        QUICK_PULLBACKS,
    ]
    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="v2, v3 failed"
    ):
        patch.setattr(outputs_module, "write_payloads", fail_on_v3_payloads)
        run_forecasts(awkward, outputs, RUN_TIME, jobs, resume=True)
    statuses = [outputs.status(version, AS_OF) for version in VERSIONS]
    assert statuses == [RunStatus.PUBLISHED, RunStatus.WRITING, RunStatus.WRITING]
    assert_same_rows(
        outputs.forecasts(),
        published.forecasts().filter("job_version = 'v1'"),
        rtol=0,
        atol=0,
    )

    completed_files = list_data_files(outputs, "*/job_version=v1/*") | list_data_files(
        outputs, "models/job_version=v3/*"
    )
    run_forecasts(awkward, outputs, RUN_TIME, QUICK_JOBS, resume=True)
    assert completed_files == list_data_files(
        outputs, "*/job_version=v1/*"
    ) | list_data_files(outputs, "models/job_version=v3/*")
    assert len(list_data_files(outputs, "payloads/*/*")) == 3
    assert_same_rows(outputs.forecasts(), published.forecasts(), rtol=0, atol=0)
    assert_same_rows(outputs.rejects(), published.rejects())


@pytest.mark.parametrize(
    ("seed", "fetched_by"), [(1, None), (0, dt.datetime(2026, 6, 25, 12))]
)
def test_resume_retrains_when_seed_or_samples_change(
    awkward, outputs, published, seed, fetched_by
):
    shutil.copytree(f"{published.folder}/models", f"{outputs.folder}/models")
    previous_weights = {
        tuple(row.weights) for row in published.current("v3").models().collect()
    }
    inputs = replace(awkward, fetched_by=fetched_by)
    run_forecasts(inputs, outputs, RUN_TIME, [QUICK_PULLBACKS], seed, resume=True)
    current_weights = {
        tuple(row.weights) for row in outputs.current().models().collect()
    }
    assert (
        previous_weights
        and current_weights
        and previous_weights.isdisjoint(current_weights)
    )


def test_single_job_rerun_gives_same_forecasts_and_replaces_only_its_partition(
    awkward, outputs, published
):
    shutil.copytree(published.folder, outputs.folder)
    previous_files = set(outputs.forecasts().inputFiles())
    run_forecasts(awkward, outputs, RUN_TIME, [QUICK_PULLBACKS])
    replaced_files = previous_files - set(outputs.forecasts().inputFiles())
    assert {Path(path).parents[2].name for path in replaced_files} == {"job_version=v3"}
    assert_same_rows(outputs.forecasts(), published.forecasts(), rtol=0, atol=0)


def test_empty_rerun_preserves_published_run(awkward, outputs, published, tmp_path):
    shutil.copytree(published.folder, outputs.folder)
    table_readers = (
        RunSnapshot.forecasts,
        RunSnapshot.payloads,
        RunSnapshot.models,
        RunSnapshot.rejects,
    )
    previous_files = [
        set(reader(outputs.current()).inputFiles()) for reader in table_readers
    ]
    inputs_without_lists = replace(
        awkward, paths={"ticker_lists": str(tmp_path / "missing")}
    )
    assert run_forecasts(inputs_without_lists, outputs, RUN_TIME, [QUICK_RETURNS]) == {
        "v1": RunStatus.EMPTY
    }
    assert (
        all(previous_files)
        and [set(reader(outputs.current()).inputFiles()) for reader in table_readers]
        == previous_files
    )
    assert outputs.status("v1", AS_OF) is RunStatus.PUBLISHED
    assert_same_rows(
        count_ticker_outcomes(outputs, AS_OF), count_ticker_outcomes(published, AS_OF)
    )
    rejected = outputs.runs(outputs.attempts("v1")[-1:]).rejects().collect()
    assert sorted(row.ticker for row in rejected) == [
        "000660.KS",
        "005930.KS",
        "AAPL",
        "TSLA",
    ]


def make_broken_inputs(
    inputs: Inputs, source: str, failure_mode: str, base_dir: Path
) -> Inputs:
    """Return inputs where one source directory is missing, is empty or contains an extra corrupt file."""
    path = base_dir / f"{failure_mode}-{source}"
    if failure_mode != "missing":
        path.mkdir()
    if failure_mode == "damaged":
        shutil.copy(inputs.path(source), path)
        (path / "more.parquet").write_text("service unavailable")
    return replace(inputs, paths={source: str(path)})


@pytest.mark.parametrize("how", ["missing", "empty", "damaged"])
def test_unreadable_list_source_falls_back_to_default_tickers(awkward, tmp_path, how):
    entries = read_universe(
        make_broken_inputs(awkward, "ticker_lists", how, tmp_path)
    ).collect()
    assert [row.ticker for row in entries] == ["005930.KS", "000660.KS", "AAPL", "TSLA"]


@pytest.mark.parametrize(
    ("source", "how", "spared"),
    [
        ("korean_bars", "empty", "NOT symbol RLIKE '^[0-9]+$'"),
        ("price_bars", "damaged", "symbol = '000100'"),
    ],
)
def test_direction_job_publishes_from_remaining_source_when_one_fails(
    awkward, outputs, published, tmp_path, source, how, spared
):
    run_forecasts(
        make_broken_inputs(awkward, source, how, tmp_path),
        outputs,
        RUN_TIME,
        [QUICK_DIRECTION],
    )
    expected_df = published.forecasts().filter(f"job_version = 'v2' AND {spared}")
    assert not expected_df.isEmpty()
    assert_same_rows(outputs.forecasts(), expected_df, rtol=0, atol=0)
    stage_by_ticker = dict(outputs.rejects().select("ticker", "stage").collect())
    assert (
        stage_by_ticker["000100.KS" if source == "korean_bars" else "AAA"]
        == "source_failed"
    )
    assert (
        stage_by_ticker["GONE" if source == "korean_bars" else "000200.KS"] == "no_bars"
    )


def test_run_scans_each_bar_source_once(
    spark, awkward, outputs, published, monkeypatch
):
    counters = {
        name: spark.sparkContext.accumulator(0) for name in DIRECTION_JOB.bar_sources
    }
    original_read = Inputs.read

    def counting_read(inputs: Inputs, table: str):
        df = original_read(inputs, table)
        counter = counters.get(table)

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        return df if counter is None else df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(Inputs, "read", counting_read)
    run_forecasts(awkward, outputs, RUN_TIME, [QUICK_DIRECTION, QUICK_PULLBACKS])
    assert {name: counters[name].value for name in counters} == {
        n: original_read(awkward, n).count() for n in counters
    }
    quarantine_counts = [
        spark.read.parquet(f"{sink.folder}/quarantine/price_bars").count()
        for sink in (outputs, published)
    ]
    assert quarantine_counts[0] == quarantine_counts[1] > 0


def test_invalid_row_is_quarantined_once_across_runs(spark, outputs):
    for version, day, num_rows in (
        ("v1", 24, 3),
        ("v1", 24, 3),
        ("v3", 24, 3),
        ("v1", 25, 5),
    ):
        outputs.quarantine(
            "price_bars",
            version,
            dt.date(2026, 6, day),
            spark.range(num_rows).toDF("row_id"),
        )
    quarantined = spark.read.parquet(
        f"{outputs.folder}/quarantine/price_bars"
    ).collect()
    assert sorted((row.row_id, row.as_of.day) for row in quarantined) == [
        (0, 24),
        (1, 24),
        (2, 24),
        (3, 25),
        (4, 25),
    ]


def test_jobs_continue_when_market_source_is_unreadable(
    spark, awkward, outputs, published, tmp_path
):
    # Deliberately not a Parquet file.
    (tmp_path / "damaged.parquet").write_text("service unavailable")
    corrupt_inputs = replace(
        awkward, paths={"index_closes": str(tmp_path / "damaged.parquet")}
    )
    run_forecasts(corrupt_inputs, outputs, RUN_TIME, [QUICK_RETURNS, QUICK_PULLBACKS])
    assert not published.forecasts().filter("NOT trend_ok").isEmpty()
    assert {
        row.trend_ok
        for row in outputs.forecasts().filter("job_version = 'v3'").collect()
    } == {True}

    no_market_outputs = Outputs(spark, str(tmp_path / "five"))
    run_forecasts(
        awkward, no_market_outputs, RUN_TIME, [QUICK_RETURNS.without_market()]
    )
    assert not no_market_outputs.forecasts().isEmpty()
    assert_same_rows(
        outputs.forecasts().filter("job_version = 'v1'"), no_market_outputs.forecasts()
    )


def test_forecasts_from_loaded_bars_match_raw_feed(
    awkward, outputs, published, tmp_path
):
    load_table(awkward, "price_bars", str(tmp_path))
    stored_bars = BarFolder(str(tmp_path / "clean"))
    inputs_without_feed = replace(
        awkward,
        paths={"price_bars": str(tmp_path / "missing")},
        stored_bars=stored_bars,
    )
    run_forecasts(inputs_without_feed, outputs, RUN_TIME, QUICK_JOBS)
    assert_same_rows(outputs.forecasts(), published.forecasts(), rtol=0, atol=0)


def test_forecasts_from_streamed_bars_match_raw_feed(
    spark, awkward, outputs, published, tmp_path
):
    all_bars_df = BarStream(awkward, str(tmp_path / "stream")).replay(batches=2)
    stored_bars = UpsertedBars(str(tmp_path / "stream" / "bars"))
    inputs_without_feed = replace(
        awkward,
        paths={"price_bars": str(tmp_path / "missing")},
        stored_bars=stored_bars,
    )
    run_forecasts(inputs_without_feed, outputs, RUN_TIME, [QUICK_DIRECTION])
    assert_same_rows(
        outputs.forecasts(),
        published.forecasts().filter("job_version = 'v2'"),
        rtol=0,
        atol=0,
    )

    def get_quarter_partitions(bars_df) -> set[str]:
        return {re.search(r"quarter=(\d+)", path)[1] for path in bars_df.inputFiles()}

    scanned_quarters = get_quarter_partitions(
        stored_bars.read(spark, AS_OF, DIRECTION_JOB.lookback)
    )
    assert (
        scanned_quarters
        == {"20252", "20253", "20254", "20261", "20262"}
        < get_quarter_partitions(all_bars_df)
    )


def test_saved_models_reproduce_forecasts_without_retraining(
    awkward, outputs, published
):
    run_stored_models(
        awkward, outputs, RUN_TIME, QUICK_JOBS, saved=published.current().models()
    )
    assert_same_rows(outputs.forecasts(), published.forecasts(), rtol=0, atol=0)


def test_tickers_without_usable_saved_model_are_rejected(awkward, outputs, tmp_path):
    base_row = {"job_version": "v3", "member_no": 0, "trained_at": RUN_TIME}
    model_rows = [
        base_row
        | {
            "model_id": 1,
            "ticker": "AAA",
            "weights": [0.1] * PULLBACK_JOB.weight_count,
        },
        base_row | {"model_id": 2, "ticker": "AAA.KS", "weights": [0.1]},
    ]
    path = f"{write_inputs(tmp_path, stored_models=model_rows)}/stored_models.parquet"
    run_stored_models(
        replace(awkward, paths={"stored_models": path}),
        outputs,
        RUN_TIME,
        [PULLBACK_JOB],
    )
    assert [row.ticker for row in outputs.forecasts().collect()] == ["AAA"]
    stage_by_ticker = dict(outputs.rejects().select("ticker", "stage").collect())
    other_tickers = set(
        run_sql(loads.UNIVERSE_LOAD_SQL, awkward.folder)["ticker"].to_pylist()
    ) - {"AAA"}
    assert stage_by_ticker == dict.fromkeys(other_tickers, "no_model") | {
        "AAA.KS": "failed"
    }
