import os
import shutil

import pytest

from barcast.cli import main
from barcast.plans.loads import BarTable
from barcast.queries import RUN_TIME, loads, streams
from barcast.sinks.outputs import Outputs
from barcast.sources.tables import Inputs
from barcast.sources.universe import read_universe
from barcast.streaming.forecasts import ForecastBoardStream
from tests.builders import make_price_history, generate_random_walk
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_cli(*args: str) -> str:
        main([*args, "--input", awkward_dir, "--output", str(tmp_path / "out")])
        return str(tmp_path / "out")

    return run_cli


def test_forecast_publishes_and_prints_summary(spark, run, capsys):
    output_dir = run(
        "forecast",
        "--jobs",
        "v3",
        "--seed",
        "7",
        "--run-time",
        "2026-06-26T18:00+09:00",
    )
    symbols = sorted(
        row.symbol for row in Outputs(spark, output_dir).forecasts().collect()
    )
    assert symbols == ["000100", "AAA", "FLAT"]
    assert "v3|2026-06-26|" in capsys.readouterr().out


def test_sync_compact_bucket_and_forecast_end_to_end(spark, awkward_dir, tmp_path):
    def run_cli(command: str, source, target: str, *options: str) -> None:
        main([command, f"--input={source}", f"--output={tmp_path / target}", *options])

    run_cli("sync", awkward_dir, "store")
    run_cli("compact", tmp_path / "store", "compacted")
    run_cli("bucket-bars", tmp_path / "compacted", "bucketed", "--buckets=2")
    job_args = ["--jobs=v3", f"--run-time={RUN_TIME}"]
    run_cli(
        "forecast",
        awkward_dir,
        "out",
        *job_args,
        f"--bars={tmp_path}/bucketed",
        "--bars-format=bucketed",
    )
    run_cli(
        "forecast",
        awkward_dir,
        "out",
        *job_args,
        f"--store={tmp_path}/compacted",
        f"--models-of={tmp_path}/out",
    )
    run_cli("changes", tmp_path / "out", "changes", f"--as-of={RUN_TIME.date()}")
    changes = spark.read.parquet(f"{tmp_path}/changes").collect()
    assert len(changes) == 4
    assert all(
        row.input_state == "same" and row.first_return == row.predicted_return
        for row in changes
    )
    with pytest.raises(SystemExit, match="korean_bars"):
        run_cli("sync", awkward_dir, "store", f"--table=korean_bars={tmp_path}/missing")


def test_load_writes_clean_table(spark, run, awkward_dir):
    clean_df = spark.read.parquet(f"{run('load', 'korean_bars')}/clean")
    assert_matches_sql(clean_df, loads.KOREAN_BARS_LOAD_SQL, awkward_dir)


def test_forecast_needs_only_ticker_list_file_and_csv_downloads(spark, tmp_path):
    bars = make_price_history(
        "", generate_random_walk(70, 0, 70000), [100] * 69 + [900]
    )
    lines = [
        f"{bar['bar_ts']},{bar['open_px']},{bar['close_px']},{bar['volume']}"
        for bar in bars
    ]
    csv_path = tmp_path / "000123.KS.csv"
    csv_path.write_text("\n".join(["Date,Open,Close,Volume", *lines]))
    os.utime(csv_path, (0, 1782464400))
    (tmp_path / "list.json").write_text('["000123"]')

    def run_cli(*args: str) -> None:
        main([*args, "--input", str(tmp_path), "--output", str(tmp_path / "out")])

    run_cli("load", "bar_files", "--table", f"bar_files={tmp_path}/*.csv")
    clean_dir = str(tmp_path / "out" / "clean")
    assert spark.read.parquet(clean_dir).first().fetched_at == RUN_TIME
    source_args = ["--bars", clean_dir, "--table", f"ticker_lists={tmp_path}/list.json"]
    run_cli(
        "forecast", "--jobs", "v3", "--run-time", RUN_TIME.isoformat(), *source_args
    )
    (forecast,) = Outputs(spark, str(tmp_path / "out")).forecasts().collect()
    assert (forecast.symbol, forecast.last_close) == ("000123", bars[-1]["close_px"])


@pytest.mark.parametrize(
    ("body", "entries"), [(None, 4), ("", 4), ("[", 4), ("[]", 0), ('["A"]', 1)]
)
def test_ticker_list_file_falls_back_to_defaults_only_when_unreadable(
    spark, tmp_path, body, entries
):
    if body is not None:
        (tmp_path / "list.json").write_text(body)
    inputs = Inputs(spark, "", {"ticker_lists": str(tmp_path / "list.json")})
    assert read_universe(inputs).count() == entries


def test_merge_vendor_uses_exchange_local_dates(spark, tmp_path):
    lines = [
        "Code,Time,Open,Close,Volume",
        "007,2026-03-03T15:00Z,1,2,3",
        "007,2026-03-04T06:00Z,1,4,5",
    ]
    (tmp_path / "vendor.csv").write_text("\n".join(lines))
    column_mappings = [
        "ticker=Code",
        "bar_ts=Time",
        "open_px=Open",
        "close_px=Close",
        "volume=Volume",
    ]
    options = [
        "--format=csv",
        "--zone=Asia/Seoul",
        *(f"--column={mapping}" for mapping in column_mappings),
    ]
    main(
        [
            "merge-vendor",
            f"--input={tmp_path}/vendor.csv",
            f"--output={tmp_path}/bars",
            *options,
        ]
    )
    (bar,) = BarTable(spark, f"{tmp_path}/bars").read().collect()
    assert (bar.ticker, str(bar.bar_date), bar.close_px, bar.outcome) == (
        "007",
        "2026-03-04",
        4,
        "inserted",
    )


def test_query_writes_result(spark, run, awkward_dir):
    result_df = spark.read.parquet(run("query", "universe_symbols"))
    assert_matches_sql(result_df, loads.UNIVERSE_SYMBOLS_SQL, awkward_dir)


def test_stream_processes_existing_landing_files(run, awkward, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(awkward.path("past_uploads"), tmp_path / "landing")
    output_dir = run(
        "stream", "forecast-board", "--table", f"past_uploads={tmp_path / 'landing'}"
    )
    board_df = ForecastBoardStream(awkward, output_dir).read()
    assert_matches_sql(board_df, streams.STREAM_FORECAST_BOARD_SQL, awkward.folder)


def test_unknown_table_is_rejected(run):
    with pytest.raises(SystemExit):
        run("forecast", "--table", "prices=/somewhere")
