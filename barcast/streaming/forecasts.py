"""Streaming jobs that maintain scores, ensembles and published forecasts."""

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barcast.functions.dates import Lookback
from barcast.operators.latest import latest_per_key
from barcast.operators.screens import restrict_to_universe
from barcast.plans.dataset import Dataset
from barcast.plans.forecast import score_members
from barcast.plans.jobs import MAX_MEMBERS, PULLBACK_JOB
from barcast.plans.loads import live_bar_table
from barcast.plans.run_data import RunData
from barcast.reports.run_audits import compute_ensemble_states
from barcast.runtime import materialize, new_work_folder, run_concurrently
from barcast.sinks.keyed_table import KeyedTable
from barcast.sinks.parquet import write_table
from barcast.sources.prices import recent_bars
from barcast.sources.run_logs import latest_attempts, latest_models
from barcast.sources.tables import Inputs
from barcast.sources.universe import listed_tickers, read_universe
from barcast.sources.uploads import (
    UPLOAD_ORDER,
    invalid_uploads,
    explode_upload_records,
)
from barcast.streaming.job import StreamJob
from barcast.streaming.prices import LIVE_BAR_COLUMNS


class PullbackScoreStream(StreamJob):
    """Scores the live price feed with the saved pullback models for one run date.

    Each micro-batch rescores only the tickers it has bars for. Scores are deleted for tickers that
    no longer pass the screen.
    """

    source = "price_bars"
    SCHEMA = "ticker string, member_no int, model_id bigint, end_date date, prediction double"

    def __init__(self, inputs: Inputs, folder: str, as_of: dt.date):
        super().__init__(inputs, folder)
        self.as_of = as_of
        self.bars = live_bar_table(self.spark, f"{folder}/bars")
        self.scores = KeyedTable(
            self.spark, f"{folder}/scores", self.SCHEMA, ["ticker", "member_no"]
        )

    @cached_property
    def models(self) -> DataFrame:
        """The latest models for listed tickers. Models and lists must not change while the stream runs."""
        models_df = latest_models(
            self.inputs.read("stored_models"), PULLBACK_JOB.version
        )
        listed_df = listed_tickers(
            read_universe(self.inputs, PULLBACK_JOB.default_tickers)
        )
        return write_table(
            restrict_to_universe(models_df, listed_df),
            new_work_folder(self.spark, "models"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bars = recent_bars(
            batch_df, self.as_of, PULLBACK_JOB.lookback, LIVE_BAR_COLUMNS, self.models
        )
        self.bars.upsert(bars, batch_id)

        changed_df = self.bars.changes(batch_id)
        buckets = {
            partition.bucket for partition in self.bars.partitions_of(changed_df)
        }
        data = _StreamRunData(
            self.inputs,
            self.as_of,
            self.bars.read(lambda partition: partition.bucket in buckets),
        )
        dataset = Dataset(PULLBACK_JOB, data, changed_df.select("ticker").distinct())
        models_df = restrict_to_universe(self.models, dataset.listed)
        scores_df = score_members(PULLBACK_JOB, models_df, dataset.tickers())
        self.scores.upsert(scores_df, batch_id, delete_if=col("status") != "ok")

    def read(self) -> DataFrame:
        return self.scores.read()


class _StreamRunData(RunData):
    """RunData backed by the stream's own bar table, which is already limited to the lookback window."""

    def __init__(self, inputs: Inputs, as_of: dt.date, bars: DataFrame):
        super().__init__(inputs, as_of)
        self._bars = bars

    def world_bars(
        self, lookback: Lookback, values: Sequence[str], tickers: DataFrame
    ) -> DataFrame:
        return restrict_to_universe(self._bars, tickers)


class EnsembleStream(StreamJob):
    """Tracks each run's ensemble statuses as member outputs arrive: 'waiting', 'complete' or 'failed'.

    Spark keeps each member's latest attempt in the state store and emits the ensembles updated by
    each micro-batch.
    """

    source = "member_outputs"
    SCHEMA = (
        "run_id bigint, ticker string, job_version string, members int, status string, "
        "mean_prediction double, spread double"
    )

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        path = f"{folder}/ensembles"
        self.ensembles = KeyedTable(self.spark, path, self.SCHEMA, ["run_id", "ticker"])

    def prepare(self, rows: DataFrame) -> DataFrame:
        return latest_attempts(rows, MAX_MEMBERS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when a batch is fully consumed, so materialize it even if already written.
        changed_df = materialize(batch_df)
        # Re-read job_runs for every batch to pick up runs that started after the stream did.
        self.ensembles.upsert(
            compute_ensemble_states(changed_df, self.inputs.read("job_runs")), batch_id
        )

    def read(self) -> DataFrame:
        return self.ensembles.read()


class ForecastBoardStream(StreamJob):
    """Maintains the latest published forecast per version and symbol, and quarantines invalid uploads."""

    source = "past_uploads"
    SCHEMA = (
        "job_version string, symbol string, upload_id bigint, received_at timestamp_ntz, "
        "pred string, expected_return string, confidence string"
    )

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        key_cols = ["job_version", "symbol"]
        self.board = KeyedTable(
            self.spark, f"{folder}/board", self.SCHEMA, key_cols, version=UPLOAD_ORDER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(
            explode_upload_records(batch_df), self.board.key, UPLOAD_ORDER
        )
        run_concurrently(
            self.spark,
            lambda: self.board.upsert(latest_df, batch_id),
            lambda: self.quarantine(invalid_uploads(batch_df), batch_id),
        )

    def read(self) -> DataFrame:
        return self.board.read()
