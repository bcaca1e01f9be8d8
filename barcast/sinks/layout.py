"""Partition layout for upsert tables: by calendar quarter and hash bucket."""

import datetime as dt
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from barcast import files
from barcast.runtime import shuffle_partitions
from barcast.sources.bar_folders import FIRST_YEAR, LAST_YEAR

PARTITION_GLOB = "quarter=*/bucket=*"
# Shuffle partitions per bucket for a new table. The bucket count is clamped to the bounds below.
PARTITIONS_PER_BUCKET = 8
MIN_BUCKETS, MAX_BUCKETS = 2, 256
FIRST_DAY = dt.date(FIRST_YEAR, 1, 1)
LAST_DAY = dt.date(LAST_YEAR, 12, 31)


class Partition(NamedTuple):
    """A partition key. ``quarter`` is encoded as YYYYQ (e.g. 20262), or 0 if the table has no date column."""

    quarter: int
    bucket: int


def partition_of(folder: str) -> Partition:
    return Partition(*map(int, re.findall(r"quarter=(\d+)/bucket=(\d+)", folder)[-1]))


def quarter_partition(date: dt.date) -> int:
    """Return the quarter as YYYYQ, clamping out-of-range dates to avoid creating thousands of partitions."""
    date = min(max(date, FIRST_DAY), LAST_DAY)
    return date.year * 10 + (date.month + 2) // 3


def batch_folder_levels(batch: int, label: str) -> dict[str, str]:
    """Return the nested folder levels for a write. For example, batch 1234 is nested under 1000, 1200 and 1230."""
    sizes = [10**power for power in range(len(str(batch)) - 1, 0, -1)]
    return {f"from{size}": f"{batch - batch % size:010d}" for size in sizes} | {
        "write": f"{batch:010d}-{label}"
    }


def iter_writes_newest_first(
    spark: SparkSession, folder: str
) -> Iterator[tuple[int, str]]:
    """Yield each write's batch ID and path relative to ``folder``, newest first. Older folders are listed lazily."""
    for name in sorted(
        files.list_names(spark, folder),
        key=lambda name: name.partition("=")[2],
        reverse=True,
    ):
        if match := re.match(r"write=(\d+)", name):
            yield int(match[1]), name
        elif name.startswith("from"):
            yield from (
                (batch, f"{name}/{path}")
                for batch, path in iter_writes_newest_first(spark, f"{folder}/{name}")
            )


def bucket_count(spark: SparkSession, path: str) -> int:
    """Return the bucket count of the table at ``path``, computing and persisting it on first use."""
    num_buckets = files.read_text(spark, f"{path}/_buckets")
    if not num_buckets:
        num_buckets = min(
            max(shuffle_partitions(spark) // PARTITIONS_PER_BUCKET, MIN_BUCKETS),
            MAX_BUCKETS,
        )
        files.write_text(spark, f"{path}/_buckets", str(num_buckets))
    return int(num_buckets)


def bucket_of(col_name: str, num_buckets: int) -> Column:
    return expr(f"pmod(xxhash64({col_name}), {num_buckets})")


def partition_columns(
    spark: SparkSession, path: str, bucket_col: str, date_col: str | None
) -> dict[str, Column]:
    """Return the partition column expressions for the table at ``path``."""
    clamped_date = (
        f"least(greatest(date({date_col}), DATE '{FIRST_DAY}'), DATE '{LAST_DAY}')"
    )
    return {
        "quarter": expr(
            f"year({clamped_date}) * 10 + quarter({clamped_date})" if date_col else "0"
        ),
        "bucket": bucket_of(bucket_col, bucket_count(spark, path)),
    }
