"""Store the price feeds as incrementally loaded catalog tables, partitioned by month.

Raw feeds keep growing, and Spark cannot prune them by date. The store ingests each delivered file once,
and catalog partition pruning then limits each job to the months in its lookback.
"""

import datetime as dt
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, pmod, trunc, xxhash64

from barcast import files
from barcast.functions.dates import Lookback
from barcast.operators.latest import latest_per_key
from barcast.operators.screens import reduce_for_tickers
from barcast.runtime import materialize, run_concurrently
from barcast.sinks.catalog import CatalogTable
from barcast.sinks.layout import FIRST_DAY, LAST_DAY
from barcast.sinks.parquet import read_table, write_table
from barcast.sources import indices, korean, prices
from barcast.sources.outages import source_has_files, run_if_readable
from barcast.sources.source_files import (
    MAX_FILES_PER_BATCH,
    Damage,
    SourceFiles,
    group_from_path,
)
from barcast.sources.tables import FETCH_ORDER, SCHEMAS, Inputs

MONTH_COLUMN = "bar_month"
DELIVERY_SCHEMA = "path string, bytes bigint, modified bigint, load_id string"


class FeedSpec(NamedTuple):
    """A feed's series key column, value schema, and filters for valid and invalid raw rows."""

    name: str
    values: str
    valid: Callable[[DataFrame], DataFrame]
    invalid: Callable[[DataFrame], DataFrame]

    def last_versions(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, [self.name, "bar_date"], FETCH_ORDER)


_BAR_VALUES_SCHEMA = "open_px double, close_px double, volume bigint"
FEED_SPECS = {
    "price_bars": FeedSpec(
        "ticker", _BAR_VALUES_SCHEMA, prices.valid_rows, prices.invalid_rows
    ),
    "korean_bars": FeedSpec(
        "symbol",
        _BAR_VALUES_SCHEMA,
        korean.valid_korean_rows,
        korean.invalid_korean_rows,
    ),
    "index_closes": FeedSpec(
        "series", "close_px double", indices.valid_closes, indices.invalid_closes
    ),
}


class FeedLoadResult(NamedTuple):
    """Result of a feed load. If ``is_readable`` is false, the store may be missing source rows."""

    is_readable: bool
    new_files: int = 0
    damage: Damage = Damage()


@dataclass(frozen=True)
class FeedStore:
    """Stores each feed's cleaned bars, quarantined rows and log of loaded files under ``folder``.

    Loads are append-only and write one cleaned bar per series and date in the new files. Overlapping loads
    are deduplicated on read, keeping the most recently fetched version. Loads are therefore idempotent
    and can be rerun after an interruption at any point. Loads of the same feed must not run concurrently.
    """

    spark: SparkSession
    folder: str
    files_per_step: int = MAX_FILES_PER_BATCH

    def table(self, source: str) -> CatalogTable:
        spec = FEED_SPECS[source]
        schema = f"{spec.name} string, bar_date date, {spec.values}, fetched_at timestamp_ntz, row_id bigint"
        path = f"{self.folder}/{source}"
        return CatalogTable(
            self.spark,
            path,
            f"{schema}, {MONTH_COLUMN} date",
            f"PARTITIONED BY ({MONTH_COLUMN})",
        )

    def deliveries(self, source: str) -> DataFrame:
        """Return the files loaded so far, each with its load ID."""
        return read_table(
            self.spark, f"{self.folder}/deliveries/{source}", DELIVERY_SCHEMA
        )

    def quarantine(self, source: str) -> DataFrame:
        """Return the invalid raw rows with their reason and load ID, excluding interrupted loads."""
        schema = f"{SCHEMAS[source]}, reason string, load_id string"
        quarantined_rows = read_table(
            self.spark, f"{self.folder}/quarantine/{source}", schema
        )
        return quarantined_rows.join(
            self.deliveries(source).select("load_id").distinct(), "load_id", "left_semi"
        )

    def bars(self, source: str) -> DataFrame:
        """Return the full history, deduplicated to one row per series and date."""
        return FEED_SPECS[source].last_versions(
            self.table(source).read().drop(MONTH_COLUMN)
        )

    def recent_bars(
        self, source: str, as_of: dt.date, lookback: Lookback, series_keys: DataFrame
    ) -> DataFrame:
        """Return deduplicated bars for ``series_keys`` within ``lookback``. Other partitions are never listed."""
        spec = FEED_SPECS[source]
        start = _month_partition(lookback.start(as_of))
        end = _month_partition(lit(as_of))
        pruned_bars = (
            self.table(source).read().filter(col(MONTH_COLUMN).between(start, end))
        )
        versions = pruned_bars.filter(lookback.covers("bar_date", as_of)).drop(
            MONTH_COLUMN
        )
        return reduce_for_tickers(versions, series_keys, spec.last_versions, spec.name)

    def load(self, inputs: Inputs, source: str) -> FeedLoadResult:
        """Ingest a feed's new or modified files without opening the others.

        A file is marked as loaded only after its rows are stored, so files in a damaged group stay pending
        until the first load after the repair. Deleting a source file does not remove its stored bars.
        """
        self.table(source).refresh()
        if not source_has_files(inputs, source):
            return FeedLoadResult(is_readable=False)
        listing = SourceFiles(inputs, source).listing()
        new_files = materialize(
            listing.join(self.deliveries(source), listing.columns, "left_anti")
        )
        file_count, damage = new_files.count(), Damage()
        batch_count = math.ceil(file_count / self.files_per_step)
        for batch_index in range(batch_count):
            batch_files = new_files.filter(
                pmod(xxhash64("path"), lit(batch_count)) == batch_index
            )
            is_readable, batch_damage = self._load_files(inputs, source, batch_files)
            damage |= batch_damage
            if not is_readable:
                return FeedLoadResult(False, file_count, damage)
        return FeedLoadResult(True, file_count, damage)

    def compact_into(self, folder: str) -> "FeedStore":
        """Copy the store and its log of loaded files, dropping superseded versions. The original is unchanged."""
        compacted = FeedStore(
            self.spark, files.create_new_directory(self.spark, folder)
        )
        for source in FEED_SPECS:
            compacted._append(source, self.table(source).read())
            self.quarantine(source).write.partitionBy("load_id").parquet(
                f"{folder}/quarantine/{source}"
            )
            compacted._record(source, self.deliveries(source))
        return compacted

    def _load_files(
        self, inputs: Inputs, source: str, listing: DataFrame
    ) -> tuple[bool, Damage]:
        if not (paths := [row.path for row in listing.collect()]):
            return True, Damage()

        def write_batch(rows: DataFrame) -> str:
            spec = FEED_SPECS[source]
            new_load_id = str(uuid.uuid4())
            run_concurrently(
                self.spark,
                partial(self._append, source, spec.valid(rows)),
                partial(
                    write_table,
                    spec.invalid(rows),
                    f"{self.folder}/quarantine/{source}/load_id={new_load_id}",
                ),
            )
            return new_load_id

        load_id, damage = run_if_readable(
            SourceFiles(inputs, source, paths), write_batch
        )
        if load_id:
            self._record(
                source,
                listing.filter(~damage.covers(group_from_path("path"))).withColumn(
                    "load_id", lit(load_id)
                ),
            )
        return load_id is not None, damage

    def _append(self, source: str, versions: DataFrame) -> None:
        """Deduplicate and append bars. Duplicates are reduced map-side, and large months are split across tasks."""
        table = self.table(source)
        bars = FEED_SPECS[source].last_versions(
            versions.select(*table.read().drop(MONTH_COLUMN).columns)
        )
        table.append(
            bars.withColumn(MONTH_COLUMN, _month_partition(col("bar_date"))).hint(
                "rebalance", MONTH_COLUMN
            )
        )

    def _record(self, source: str, loaded_files: DataFrame) -> None:
        loaded_files.hint("rebalance").write.mode("append").parquet(
            f"{self.folder}/deliveries/{source}"
        )


def _month_partition(date: Column) -> Column:
    """Truncate a date to its month, clamping outliers so they cannot create thousands of partitions."""
    return trunc(least(greatest(date, lit(FIRST_DAY)), lit(LAST_DAY)), "month")
