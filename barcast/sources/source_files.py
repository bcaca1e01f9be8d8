"""List a feed's files, detect corrupt ones, and determine which tickers they may affect.

A corrupt file's contents are inferred from its path. A partition ``initial=<code point>`` contains only
tickers or symbols with that first character. A file outside such a partition may contain any of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    unix_millis,
    when,
)

from barcast import files
from barcast.functions.numeric import as_column
from barcast.runtime import materialize, shuffle_partitions
from barcast.sources.tables import SCHEMAS, Inputs

GROUP_COLUMN = "initial"
NO_INITIAL_GROUP = -1
# Maximum number of paths passed to a reader at once.
MAX_FILES_PER_BATCH = 20_000
# An empty Parquet file is only a footer, so a larger file that yields no rows is flagged without being reopened.
MAX_EMPTY_FILE_BYTES = 1 << 18


def group_from_name(name: Column | str) -> Column:
    """Return the partition group of a ticker or symbol. A numeric code is unambiguous on any file system."""
    return when(as_column(name) != "", F.ascii(name)).otherwise(NO_INITIAL_GROUP)


def group_from_path(path: Column | str) -> Column:
    """Extract the partition group from a file path, or null if it has none."""
    return regexp_extract(path, rf".*/{GROUP_COLUMN}=(-?\d+)/", 1).try_cast("int")


def write_grouped(df: DataFrame, key_col: str, path: str) -> None:
    """Append a batch to the feed at ``path``, partitioned by the first character of ``key_col``."""
    grouped = df.withColumn(GROUP_COLUMN, group_from_name(key_col)).hint(
        "rebalance", GROUP_COLUMN
    )
    grouped.write.mode("append").partitionBy(GROUP_COLUMN).parquet(path)


@dataclass(frozen=True)
class Damage:
    """Corrupt file reports (source, path, initial, reason) and the affected groups; None means all groups."""

    reports: tuple[DataFrame, ...] = ()
    groups: frozenset[int | None] = frozenset()

    def __or__(self, other: "Damage") -> "Damage":
        return Damage(self.reports + other.reports, self.groups | other.groups)

    def covers(self, group: Column) -> Column:
        return (
            lit(True)
            if None in self.groups
            else group.isin(list(self.groups)).eqNullSafe(True)
        )


@dataclass(frozen=True)
class SourceFiles:
    """The Parquet files of an input table, optionally limited to the ``chosen`` paths from its ``listing``."""

    inputs: Inputs
    table: str
    chosen: Sequence[str] | None = None

    def rows(self) -> DataFrame:
        return (
            self.inputs.read(self.table)
            if self.chosen is None
            else self._load(self._parquet_reader())
        )

    def rows_outside(self, damage: Damage) -> DataFrame:
        """Return the rows of unaffected groups. Spark prunes by file path, so excluded files are never opened."""
        return self.rows().filter(
            ~damage.covers(group_from_path("_metadata.file_path"))
        )

    def listing(self) -> DataFrame:
        """Return each file's URI, size in bytes and modification time, without opening it."""
        stat_cols = [
            col("length").alias("bytes"),
            unix_millis("modificationTime").alias("modified"),
        ]
        stats = (
            self._whole_files()
            .select(_normalize_file_uri(), *stat_cols)
            .coalesce(shuffle_partitions(self.inputs.spark))
        )
        # Scans skip zero-byte files, so list all paths separately.
        all_paths = files.list_input_files(self.rows()).select(
            _normalize_file_uri("path")
        )
        return all_paths.join(stats, "path", "left").na.fill(0)

    def damage(self, full_scan: bool) -> Damage:
        """Find files with an invalid footer and, if ``full_scan``, those with fewer readable rows than it declares.

        The first check reads only footers, while the second reads all data. Both run on the executors, so the
        number of Spark jobs does not grow with the number of corrupt files.
        """
        df = self._load(self._parquet_reader().option("ignoreCorruptFiles", True))
        footer_counts = materialize(
            df.groupBy(_normalize_file_uri()).agg(count("*").alias("promised"))
        )
        zero_row_files = (
            self.listing()
            .join(footer_counts, "path", "left_anti")
            .select("path")
            .toLocalIterator()
        )
        errors = [
            self._footer_faults([row.path for row in batch])
            for batch in batched(zero_row_files, MAX_FILES_PER_BATCH)
        ]
        if full_scan:
            # Count through every column to force Spark to decode them all.
            row_count = least(
                *(count(name) + count_if(isnull(name)) for name in df.columns)
            )
            decoded_counts = df.groupBy(_normalize_file_uri()).agg(
                row_count.alias("decoded")
            )
            incomplete_files = (
                footer_counts.join(decoded_counts, "path", "left")
                .na.fill(0)
                .filter("decoded < promised")
            )
            reason = format_string(
                "only %d of its %d rows can be read", "decoded", "promised"
            )
            errors.append(incomplete_files.select("path", reason.alias("reason")))
        if not errors:
            return Damage()
        report_cols = [
            lit(self.table).alias("source"),
            "path",
            group_from_path("path").alias(GROUP_COLUMN),
            "reason",
        ]
        report = materialize(reduce(DataFrame.union, errors).select(*report_cols))
        return Damage(
            (report,),
            frozenset(
                row[GROUP_COLUMN]
                for row in report.select(GROUP_COLUMN).distinct().collect()
            ),
        )

    def _footer_faults(self, zero_row_paths: Sequence[str]) -> DataFrame:
        """Return the zero-row files that are corrupt rather than just empty, with the failure reason."""

        @arrow_udf("string")
        def check_footers(contents: pa.Array) -> pa.Array:
            def get_failure_reason(content: pa.Scalar) -> str:
                try:
                    row_count = pq.read_metadata(
                        pa.BufferReader(content.as_buffer())
                    ).num_rows
                except (pa.ArrowException, OSError):
                    return "it has no sound Parquet footer"
                return f"none of its {row_count} rows can be read" if row_count else ""

            return pa.array(map(get_failure_reason, contents), pa.string())

        candidates = replace(self, chosen=zero_row_paths)
        small_files = candidates._whole_files().filter(
            col("length") <= MAX_EMPTY_FILE_BYTES
        )
        footer_results = small_files.select(
            _normalize_file_uri(), check_footers("content").alias("reason")
        )
        reason = coalesce(
            "reason", format_string("its %d bytes yield no row", "bytes")
        ).alias("reason")
        return (
            candidates.listing()
            .join(footer_results, "path", "left")
            .select("path", reason)
            .filter("reason != ''")
        )

    def _parquet_reader(self) -> DataFrameReader:
        return self.inputs.spark.read.format("parquet").schema(SCHEMAS[self.table])

    def _whole_files(self) -> DataFrame:
        return self._load(
            self.inputs.spark.read.format("binaryFile").option(
                "ignoreCorruptFiles", True
            )
        )

    def _load(self, reader: DataFrameReader) -> DataFrame:
        root = self.inputs.path(self.table)
        if self.chosen is None:
            return reader.load(root)
        if files.is_directory(self.inputs.spark, root):
            reader = reader.option("basePath", root)
        return reader.load([files.literal(unquote(path)) for path in self.chosen])


def _normalize_file_uri(uri_col: str = "_metadata.file_path") -> Column:
    """Normalize URIs without a host to a single slash, since Spark may emit either one or three."""
    return regexp_replace(uri_col, r"^(\w+):///", "$1:/").alias("path")
