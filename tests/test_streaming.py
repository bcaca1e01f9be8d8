"""Test that streaming results match batch results regardless of batching or mid-batch failures."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barcast.plans.jobs import PULLBACK_JOB
from barcast.queries import AS_OF, RUN_TIME, loads, streams
from barcast.sinks.keyed_table import KeyedTable
from barcast.sources.tables import Inputs
from barcast.streaming.forecasts import (
    EnsembleStream,
    ForecastBoardStream,
    PullbackScoreStream,
)
from barcast.streaming.prices import (
    BarStream,
    FeedActivityStream,
    IndicatorStream,
    SpikeAlertStream,
)
from tests.builders import (
    timestamp_at,
    next_id,
    make_price_history,
    generate_random_walk,
    to_arrow,
    write_inputs,
)
from tests.comparison import assert_matches_sql
from tests.expected_scores import expected_scores


def ingest_batch(job, landing_dir, rows: pa.Table) -> None:
    """Write one file to the landing directory and run the job on all available input."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(rows, landing_dir / f"{next_id()}.parquet")
    job.watch(str(landing_dir), files_per_batch=1, availableNow=True).awaitTermination()


def ingest_overlapping_batches(job, landing_dir) -> None:
    rows = pq.read_table(job.inputs.path(job.source))
    for batch in (rows[: 2 * len(rows) // 3], rows[len(rows) // 3 :]):
        ingest_batch(job, landing_dir, batch)


def interrupt_second_batch(job, monkeypatch) -> None:
    """Replay the stream and inject a failure after the first upsert of the second micro-batch."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df, batch_id, *args, **kwargs):
        original_upsert(table, df, batch_id, *args, **kwargs)
        if batch_id == 1:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job.replay()


def make_price_correction(row: dict, hours: int, **overrides) -> pa.Table:
    fetch_metadata = {
        "row_id": next_id(),
        "fetched_at": row["fetched_at"] + dt.timedelta(hours=hours),
    }
    return to_arrow("price_bars", [row | fetch_metadata | overrides])


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(BarStream, streams.STREAM_BARS_UPSERT_SQL, id="bars"),
        pytest.param(
            IndicatorStream, streams.STREAM_INDICATOR_STATE_SQL, id="indicators"
        ),
        pytest.param(SpikeAlertStream, streams.STREAM_SPIKE_ALERTS_SQL, id="alerts"),
        pytest.param(
            FeedActivityStream, streams.STREAM_FEED_ACTIVITY_SQL, id="activity"
        ),
        pytest.param(EnsembleStream, streams.STREAM_ENSEMBLES_SQL, id="ensembles"),
        pytest.param(
            ForecastBoardStream, streams.STREAM_FORECAST_BOARD_SQL, id="board"
        ),
    ],
)
def test_recovers_from_partially_written_batch(
    awkward, tmp_path, monkeypatch, kind, sql
):
    interrupt_second_batch(kind(awkward, str(tmp_path)), monkeypatch)
    assert_matches_sql(
        kind(awkward, str(tmp_path)).replay(), sql, awkward.folder, atol=1e-8
    )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(BarStream, streams.STREAM_BARS_UPSERT_SQL, id="bars"),
        pytest.param(
            IndicatorStream, streams.STREAM_INDICATOR_STATE_SQL, id="indicators"
        ),
        pytest.param(
            FeedActivityStream, streams.STREAM_FEED_ACTIVITY_SQL, id="activity"
        ),
        pytest.param(EnsembleStream, streams.STREAM_ENSEMBLES_SQL, id="ensembles"),
        pytest.param(
            ForecastBoardStream, streams.STREAM_FORECAST_BOARD_SQL, id="board"
        ),
    ],
)
def test_overlapping_out_of_order_batches_match_sql(awkward, tmp_path, kind, sql):
    job = kind(awkward, str(tmp_path / "job"))
    ingest_overlapping_batches(job, tmp_path / "landing")
    assert_matches_sql(job.read(), sql, awkward.folder, atol=1e-8)


def test_multi_file_table_is_replayed_in_place(spark, awkward, tmp_path):
    rows = pq.read_table(awkward.path("price_bars"))
    pq.write_to_dataset(
        rows, tmp_path / "price_bars.parquet", max_rows_per_file=300, row_group_size=300
    )
    job = BarStream(Inputs(spark, str(tmp_path)), str(tmp_path / "job"))
    assert_matches_sql(job.replay(), streams.STREAM_BARS_UPSERT_SQL, awkward.folder)
    assert job.bars.next_batch() == 3
    assert not (tmp_path / "job" / "replay").exists()


def test_invalid_rows_are_quarantined_once_across_replays(spark, awkward, tmp_path):
    for _ in range(2):
        BarStream(awkward, str(tmp_path)).replay()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "row_id", "reason"
    )
    sql = f"SELECT row_id, reason FROM ({loads.CHECKED_ROWS_SQL}) WHERE reason IS NOT NULL"
    assert_matches_sql(quarantine_df, sql, awkward.folder)


def test_correction_retracts_alert_but_stale_version_does_not(spark, tmp_path):
    rows = make_price_history("AAA", [10.0] * 62, [100] * 60 + [500, 210])
    job = SpikeAlertStream(Inputs(spark, ""), str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"

    def ingest_and_get_alert_volumes(batch: pa.Table) -> list[int]:
        ingest_batch(job, landing_dir, batch)
        return [row.volume for row in job.read().collect()]

    assert ingest_and_get_alert_volumes(to_arrow("price_bars", rows)) == [500]
    assert ingest_and_get_alert_volumes(
        make_price_correction(rows[60], hours=-1, volume=100)
    ) == [500]
    assert ingest_and_get_alert_volumes(
        make_price_correction(rows[60], hours=1, volume=100)
    ) == [210]


def assert_scores_match_reference(actual_df, data_dir: str) -> None:
    reference_scores = expected_scores(PULLBACK_JOB, data_dir).items()
    expected = {
        (*key, s["model_id"]): s["prediction"]
        for key, s in reference_scores
        if s["status"] == "ok"
    }
    rows = actual_df.collect()
    assert len(rows) == len(expected) > 0
    assert {row[:3]: row.prediction for row in rows} == pytest.approx(expected)


def test_streaming_scores_match_reference_model(spark, awkward_dir):
    assert_scores_match_reference(
        streams.stream_pullback_scores(spark, awkward_dir), awkward_dir
    )


def test_recovers_from_failure_between_bar_upsert_and_scoring(
    awkward, tmp_path, monkeypatch
):
    interrupt_second_batch(
        PullbackScoreStream(awkward, str(tmp_path), AS_OF), monkeypatch
    )
    scores_df = PullbackScoreStream(awkward, str(tmp_path), AS_OF).replay()
    assert_scores_match_reference(scores_df, awkward.folder)


def test_scores_from_overlapping_out_of_order_batches_match_reference(
    awkward, tmp_path
):
    job = PullbackScoreStream(awkward, str(tmp_path / "job"), AS_OF)
    ingest_overlapping_batches(job, tmp_path / "landing")
    assert_scores_match_reference(job.read(), awkward.folder)


def test_score_is_deleted_when_ticker_no_longer_passes_screen(spark, tmp_path):
    model_metadata = {"job_version": "v3", "member_no": 0, "trained_at": RUN_TIME}
    weights = [0.1] * PULLBACK_JOB.weight_count
    data_dir = write_inputs(
        tmp_path,
        ticker_lists=[{"list_id": 1, "body": '["A", "B"]'}],
        stored_models=[
            model_metadata | {"model_id": next_id(), "ticker": t, "weights": weights}
            for t in "AB"
        ],
    )
    bars_a, bars_b = (
        make_price_history(t, generate_random_walk(70, 0), [100] * 69 + [900])
        for t in "AB"
    )
    job = PullbackScoreStream(Inputs(spark, data_dir), str(tmp_path / "job"), AS_OF)
    ingest_batch(job, tmp_path / "landing", to_arrow("price_bars", bars_a + bars_b))
    score_a, score_b = sorted(job.read().collect())
    assert (score_a.ticker, timestamp_at(score_a.end_date, 24)) == (
        "A",
        timestamp_at(AS_OF),
    )
    ingest_batch(
        job,
        tmp_path / "landing",
        make_price_correction(bars_a[-1], hours=1, volume=100),
    )
    assert job.read().collect() == [score_b]
