"""Merge-on-read upserts for partitioned Parquet: append each batch and deduplicate by key when reading."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from barcast import files
from barcast.operators.bloom import with_bloom_filter_flag
from barcast.runtime import partition_count_for_rows
from barcast.sinks import layout
from barcast.sinks.layout import (
    PARTITION_GLOB,
    Partition,
    iter_writes_newest_first,
    partition_of,
)

PartitionFilter = Callable[[Partition], bool]
# The task ID column added by ``spread``, and the minimum row count that justifies another task's files.
WRITER = "_writer"
MIN_WRITER_ROWS = 50_000
# Above this many changed keys, broadcast a Bloom filter instead of the keys themselves.
MAX_BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per ``key``, partitioned on ``date`` and the first key column.

    The current row for a key has the highest ``version``, with ties broken by the latest batch. Each batch
    adds a folder to the affected partitions and is committed once its marker file exists, so an interrupted
    write leaves the table unchanged and a replayed batch is ignored. A partition with more than
    ``compact_after`` folders is compacted into a snapshot, from which later reads start.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    date: str | None = None
    compact_after: int = 30

    def upsert(
        self,
        rows: DataFrame,
        batch: int | None = None,
        delete_if: Column | bool = False,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, deleting the keys that match ``delete_if``."""
        next_batch = self.next_batch()
        batch = next_batch if batch is None else batch
        if batch >= next_batch:
            self._write(rows, batch, "changes", delete_if)
            affected = self._live(
                set(map(partition_of, self._folders_of(batch))).__contains__
            )
            if to_compact := {
                part
                for part, folders in affected.items()
                if len(folders) > self.compact_after
            }:
                self._write(
                    self.read(to_compact.__contains__), batch, "snapshot", deleted=False
                )

    def spread(self, rows: DataFrame, count: int) -> DataFrame:
        """Repartition about ``count`` rows by the first key column so that each task writes to one bucket.

        Windows partitioned by that column and ``WRITER`` need no further shuffle, and neither does ``upsert``.
        """
        num_buckets = layout.bucket_count(self.spark, self.path)
        target_tasks = min(
            partition_count_for_rows(self.spark, count),
            max(count // MIN_WRITER_ROWS, 1),
        )
        num_tasks = num_buckets * math.ceil(target_tasks / num_buckets)
        return rows.withColumn(
            WRITER, layout.bucket_of(self.key[0], num_tasks).cast("int")
        ).repartitionById(num_tasks, WRITER)

    def read(self, partition_filter: PartitionFilter = lambda _: True) -> DataFrame:
        """Return the current rows of matching partitions. Only partitions with multiple folders are shuffled."""
        partition_folders = self._live(partition_filter).values()
        unchanged = self._scan(
            folders[0] for folders in partition_folders if len(folders) == 1
        )
        base = self._scan(
            folders[0] for folders in partition_folders if len(folders) > 1
        )
        deltas = self._scan(
            folder for folders in partition_folders for folder in folders[1:]
        )
        if self.version:
            deltas = deltas.union(base)
        elif any(len(folders) > 1 for folders in partition_folders):
            unchanged = unchanged.unionByName(self._not_replaced(base, deltas))
        newest_first = Window.partitionBy(*self.key).orderBy(
            *map(desc, (*self.version, "batch"))
        )
        deduplicated = deltas.withColumn(
            "rank", row_number().over(newest_first)
        ).filter("rank = 1")
        return (
            unchanged.union(deduplicated.drop("rank"))
            .filter(~col("deleted"))
            .drop("batch", "deleted")
        )

    def history(self, partition_filter: PartitionFilter) -> DataFrame:
        """Return the rows of matching partitions, including superseded ones, without a shuffle."""
        return self._scan(
            folder
            for folders in self._live(partition_filter).values()
            for folder in folders
        )

    def changes(self, batch: int) -> DataFrame:
        """Return the rows written by ``batch``."""
        return self._scan(self._folders_of(batch))

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the partitions that ``rows`` map to. The result is bounded by the quarter and bucket counts."""
        return {
            Partition(*part)
            for part in self._placed(rows)
            .select(*Partition._fields)
            .distinct()
            .collect()
        }

    def around(self, rows: DataFrame) -> PartitionFilter:
        return self.partitions_of(rows).__contains__

    def batches_from(self, first: int) -> list[int]:
        return sorted({batch for batch, _ in self._writes(first)})

    def next_batch(self) -> int:
        return next((batch + 1 for batch, _ in self._writes(0)), 0)

    def _not_replaced(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        """Anti-join ``base`` with ``deltas``, avoiding a full shuffle of the large base to drop a few rows."""
        keys = deltas.select(*self.key)
        if keys.count() <= MAX_BROADCAST_KEYS:
            return base.join(broadcast(keys), keys.columns, "left_anti")
        hashed = (df.withColumn("_key", xxhash64(*self.key)) for df in (base, keys))
        flagged = with_bloom_filter_flag(*hashed, "_key", "_doubtful")
        false_positives = flagged.filter("_doubtful").join(
            keys, keys.columns, "left_anti"
        )
        return (
            flagged.filter("NOT _doubtful")
            .unionByName(false_positives)
            .select(*base.columns)
        )

    def _write(
        self, rows: DataFrame, batch: int, kind: str, deleted: Column | bool
    ) -> None:
        folders = layout.batch_folder_levels(batch, f"{kind}-{uuid.uuid4().hex[:12]}")
        metadata_cols = [
            lit(batch).cast("bigint").alias("batch"),
            lit(deleted).eqNullSafe(True).alias("deleted"),
        ]
        output = self._placed(
            rows.select(*StructType.fromDDL(self.schema).names, *metadata_cols)
        )
        output = (
            output
            if WRITER in rows.columns
            else output.hint("rebalance", *Partition._fields)
        )
        writer = output.withColumns(
            {name: lit(folder) for name, folder in folders.items()}
        ).write
        writer.mode("append").partitionBy(*Partition._fields, *folders).parquet(
            self.path
        )
        files.write_text(
            self.spark,
            "/".join([self.path, "_writes", *map("=".join, folders.items())]),
            "",
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            layout.partition_columns(self.spark, self.path, self.key[0], self.date)
        )

    def _writes(self, first: int) -> Iterator[tuple[int, str]]:
        return takewhile(
            lambda write: write[0] >= first,
            iter_writes_newest_first(self.spark, f"{self.path}/_writes"),
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(
            f"{self.schema}, batch bigint, deleted boolean"
        ).parquet(*folders)

    def _folders_of(self, batch: int) -> list[str]:
        (write_path,) = (
            path
            for batch_id, path in self._writes(batch)
            if batch_id == batch and "changes" in path
        )
        return files.glob(self.spark, self.path, f"{PARTITION_GLOB}/{write_path}")

    def _live(self, partition_filter: PartitionFilter) -> dict[Partition, list[str]]:
        """List the committed folders of each matching partition, from its latest snapshot onward."""
        live_folders = {}
        is_committed = cache(
            lambda write: files.exists(self.spark, f"{self.path}/_writes/{write[1]}")
        )
        for folder in filter(
            lambda p: partition_filter(partition_of(p)),
            files.glob(self.spark, self.path, PARTITION_GLOB),
        ):
            for _, path in filter(
                is_committed, iter_writes_newest_first(self.spark, folder)
            ):
                live_folders.setdefault(partition_of(folder), []).insert(
                    0, f"{folder}/{path}"
                )
                if "snapshot" in path:
                    break
        return live_folders
