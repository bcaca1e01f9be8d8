"""Load raw inputs into clean tables and quarantine the rows that fail validation."""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barcast.functions.dates import Lookback, timestamp_literal
from barcast.runtime import materialize, run_concurrently
from barcast.sinks.keyed_table import KeyedTable
from barcast.sinks.layout import quarter_partition
from barcast.sinks.parquet import replace_table
from barcast.sources import bar_files, korean, prices, uploads
from barcast.sources.bar_folders import PARTITION_COLUMN, with_folder_columns
from barcast.sources.prices import BAR_KEY, BAR_VALUES
from barcast.sources.tables import FETCH_ORDER, Inputs


class CleaningSpec(NamedTuple):
    clean: Callable[[DataFrame], DataFrame]
    invalid: Callable[[DataFrame], DataFrame]
    is_bar_folder: bool = False


class LoadResult(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


CLEANING_SPECS = {
    "price_bars": CleaningSpec(
        prices.full_bars, prices.invalid_rows, is_bar_folder=True
    ),
    "korean_bars": CleaningSpec(korean.clean_korean_bars, korean.invalid_korean_rows),
    "bar_files": CleaningSpec(
        bar_files.clean_file_bars, bar_files.invalid_file_lines, is_bar_folder=True
    ),
    "past_uploads": CleaningSpec(uploads.published_forecasts, uploads.invalid_uploads),
}


def load_table(inputs: Inputs, table: str, folder: str) -> LoadResult:
    """Overwrite ``<folder>/clean`` and ``<folder>/quarantine``, and return both stored tables.

    price_bars and bar_files are written as a ``BarFolder``, which the forecast jobs can read instead of the feed.
    """
    raw_df = inputs.read(table)
    spec = CLEANING_SPECS[table]
    clean_df, partition_by = spec.clean(raw_df), []
    if spec.is_bar_folder:
        clean_df, partition_by = with_folder_columns(clean_df), [PARTITION_COLUMN]
    stored_tables = run_concurrently(
        inputs.spark,
        lambda: replace_table(clean_df, folder, "clean", partition_by),
        lambda: replace_table(spec.invalid(raw_df), folder, "quarantine"),
    )
    return LoadResult(*stored_tables)


class BarTable:
    """A bar table that downloads are upserted into. ``outcome`` marks each row as kept, inserted or updated."""

    SCHEMA = (
        "ticker string, bar_date date, open_px double, close_px double, volume bigint, "
        "fetched_at timestamp_ntz, outcome string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, BAR_KEY, date="bar_date")

    def start_with(self, bars: DataFrame) -> None:
        """Write the initial rows, unless the table is already initialized."""
        self.table.upsert(bars.withColumn("outcome", lit("kept")), batch=0)

    def merge(self, bars: DataFrame) -> None:
        """Insert new bars and update stored bars that have a strictly earlier ``fetched_at``.

        Only those rows are written, so the merge is idempotent. Only the partitions that
        overlap ``bars`` are read.
        """
        stored_at = col("stored_at")
        matches = (
            self.table.history(self.table.around(bars))
            .join(bars, list(BAR_KEY), "left_semi")
            .groupBy(*BAR_KEY)
            .agg(F.max("fetched_at").alias("stored_at"))
        )
        self.table.upsert(
            bars.join(matches, list(BAR_KEY), "left")
            .filter(stored_at.isNull() | (col("fetched_at") > stored_at))
            .withColumn(
                "outcome", when(stored_at.isNull(), "inserted").otherwise("updated")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


def live_bar_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of clean bars, versioned by fetch order rather than arrival order."""
    schema = (
        "ticker string, bar_date date, row_id bigint, open_px double, close_px double, "
        "volume bigint, fetched_at timestamp_ntz"
    )
    return KeyedTable(
        spark, path, schema, BAR_KEY, version=FETCH_ORDER, date="bar_date"
    )


@dataclass(frozen=True)
class UpsertedBars:
    """Exposes a ``BarTable`` or a stream's bar table as stored bars for the forecast jobs."""

    path: str

    def read(
        self, spark: SparkSession, as_of: dt.date, lookback: Lookback
    ) -> DataFrame:
        """Read the bars within ``lookback``, pruning the quarter partitions outside it."""
        first = quarter_partition(
            spark.range(1).select(lookback.start(as_of)).first()[0]
        )
        last = quarter_partition(as_of)
        bars = live_bar_table(spark, self.path).read(
            lambda partition: first <= partition.quarter <= last
        )
        return bars.filter(lookback.covers("bar_date", as_of))


def merge_vendor_bars(
    vendor_df: DataFrame,
    column_mapping: Mapping[str, str],
    timezone: str | None,
    fetched_at: dt.datetime,
    path: str,
) -> DataFrame:
    """Merge another vendor's table (see ``normalize_bars``) into the ``BarTable`` at ``path``."""
    table = BarTable(vendor_df.sparkSession, path)
    bars = prices.normalize_bars(vendor_df, column_mapping, timezone)
    table.merge(
        materialize(bars.withColumn("fetched_at", timestamp_literal(fetched_at)))
    )
    return table.read()


def merge_bar_files(inputs: Inputs, path: str) -> DataFrame:
    """Merge the downloaded files into the table at ``path``, initializing it from the feed if needed."""
    table = BarTable(inputs.spark, path)
    feed_bars = prices.clean_bars(
        inputs.read("price_bars"), [*BAR_VALUES, "fetched_at"]
    )
    downloaded_bars, _ = run_concurrently(
        inputs.spark,
        lambda: materialize(bar_files.clean_file_bars(inputs.read("bar_files"))),
        lambda: table.start_with(feed_bars),
    )
    table.merge(downloaded_bars)
    return table.read()
