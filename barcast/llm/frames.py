"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from barcast.runtime import new_work_folder
from barcast.sinks.parquet import write_table

# Maximum number of salt buckets per key. Adaptive query execution splits them further.
SALTS = 256
MAX_BROADCAST_BYTES = 16 << 20
# Estimated size of a broadcast table row with a few numeric columns.
ROW_BYTES = 64


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(col(name).cast("string").cast("binary"), lit(b""))


def store(frame: DataFrame, name: str) -> DataFrame:
    """Materialize ``frame`` as a table in shared storage so that it survives executor loss."""
    return write_table(frame, new_work_folder(frame.sparkSession, name))


def unique_column_name(frame: DataFrame, prefix: str) -> str:
    """Return a column name that is longer than every column name in ``frame``, so it cannot collide."""
    return prefix + "_" * max(map(len, frame.columns))


def fits_broadcast(table: DataFrame, extra_bytes: Column | int = 0) -> bool:
    """Check whether a materialized table is small enough to broadcast, adding ``extra_bytes`` to each row's size."""
    total_bytes = table.agg(
        F.sum(coalesce(lit(extra_bytes), lit(0)) + ROW_BYTES)
    ).first()[0]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def salt(*cols: Column | str) -> Column:
    return pmod(xxhash64(*cols), lit(SALTS)).cast("int")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "left",
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if small to avoid a shuffle, else using ``salted_join``."""
    if fits_broadcast(table, extra_bytes):
        return rows.join(broadcast(table), key, how)
    return salted_join(rows, table, key, salt_by, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``table`` to ``rows``, which may be arbitrarily skewed on ``key``.

    Rows are salted by ``salt_by`` and the table is replicated only to the salts in use for each key, so hot
    keys are split without needlessly replicating rare ones.
    """
    salt_col = unique_column_name(rows, "salt")
    salted = rows.withColumn(salt_col, salt(salt_by))
    replicated = salted.select(key, salt_col).distinct().join(table, key)
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def with_group_min(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as column ``name``. The key must not be null.

    To handle skew, rows are salted by value and pre-aggregated, so the per-key window sees one row per salt.
    """
    salted = rows.withColumn("_salt", salt(value))
    per_salt = salted.groupBy(key, "_salt").agg(F.min(value).alias(name))
    group_min = per_salt.withColumn(name, F.min(name).over(Window.partitionBy(key)))
    return salted.join(group_min, [key, "_salt"]).drop("_salt")
