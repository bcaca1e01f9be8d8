"""Schemas and paths of the raw input tables."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.functions.dates import Lookback, timestamp_literal
from barcast.sources.text_files import read_download_files, read_list_file

# Schemas are explicit so that a code such as 005930 stays a string. Timestamps are in UTC.
SCHEMAS = {
    "price_bars": (
        "row_id bigint, ticker string, bar_ts timestamp_ntz, utc_offset int, open_px double, "
        "high_px double, low_px double, close_px double, volume bigint, fetched_at timestamp_ntz"
    ),
    "korean_bars": (
        "row_id bigint, symbol string, bar_day string, open_px bigint, high_px bigint, "
        "low_px bigint, close_px bigint, volume bigint, fetched_at timestamp_ntz"
    ),
    "bar_files": "file_id bigint, ticker string, fetched_at timestamp_ntz, body string",
    "index_closes": (
        "row_id bigint, series string, bar_date date, close_px double, fetched_at timestamp_ntz"
    ),
    "ticker_lists": "list_id bigint, body string",
    "ticker_list_history": "fetch_id bigint, list_id bigint, fetched_at timestamp_ntz, body string",
    "job_runs": "run_id bigint, job_version string, started_at timestamp_ntz",
    "member_outputs": (
        "output_id bigint, run_id bigint, ticker string, member_no int, prediction double, "
        "produced_at timestamp_ntz"
    ),
    "stored_models": (
        "model_id bigint, job_version string, ticker string, member_no int, "
        "trained_at timestamp_ntz, weights array<float>"
    ),
    "past_uploads": "upload_id bigint, job_version string, received_at timestamp_ntz, body string",
}
# Tables that can also be read from text files: table name -> (path suffix, reader).
TEXT_READERS = {
    "ticker_lists": (".json", read_list_file),
    "bar_files": (".csv", read_download_files),
}
BAR_SOURCES = ("price_bars", "korean_bars")
# Sort order for deduplicating fetched versions of a bar or close. The latest is kept.
FETCH_ORDER = ("fetched_at", "row_id")


class StoredBars(Protocol):
    """A table of cleaned bars that can be read for a lookback window."""

    def read(
        self, spark: SparkSession, as_of: dt.date, lookback: Lookback
    ) -> DataFrame: ...


@dataclass(frozen=True)
class Inputs:
    """Reads input tables from ``<folder>/<table>.parquet``, unless overridden in ``paths``.

    A path of None marks a source as unavailable, and reads as an empty DataFrame.
    ``fetched_by`` filters out rows fetched after that timestamp, for point-in-time reads.
    ``stored_bars`` makes the forecast jobs use those bars instead of cleaning price_bars themselves.
    ``store`` makes them load new feed files into the ``FeedStore`` in that folder and read from it.
    ``quarantine_files`` makes a corrupt bar file exclude only its group's tickers, not the whole source.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str | None] = field(default_factory=dict)
    fetched_by: dt.datetime | None = None
    stored_bars: StoredBars | None = None
    store: str | None = None
    quarantine_files: bool = False

    def __post_init__(self) -> None:
        if unknown_tables := sorted(self.paths.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        if (self.stored_bars or self.store) and self.fetched_by:
            raise ValueError(
                "stored bars have no earlier versions, so they cannot be read as of the past"
            )
        if self.stored_bars and self.store:
            raise ValueError("bars come either from stored_bars or from a store")

    def path(self, table: str) -> str | None:
        return self.paths.get(table, f"{self.folder}/{table}.parquet")

    def no_rows(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet()

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        suffix, read_text_files = TEXT_READERS.get(table, (None, None))
        if path and suffix and path.endswith(suffix):
            df = read_text_files(self.spark, path)
        else:
            df = (
                self.spark.read.schema(SCHEMAS[table]).parquet(path)
                if path
                else self.no_rows(table)
            )
        if self.fetched_by is None or "fetched_at" not in df.columns:
            return df
        return df.filter(col("fetched_at") <= timestamp_literal(self.fetched_by))
