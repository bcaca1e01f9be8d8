"""Helpers for reading and writing plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barcast import files


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a table to ``path``, which must not exist, and read it back, truncating the lineage."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def replace_table(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` and read it back. Intended for tables that a job rewrites on every run."""
    path = f"{folder}/{name}"
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, returning an empty DataFrame if it does not exist yet."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths)


def dynamic_overwrite_writer(
    frame: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that fully overwrites only the partitions present in ``frame``.

    Old files are kept until all new ones are written, and an interrupted write is recovered by retrying it.
    """
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)
