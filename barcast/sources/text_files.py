"""Readers for input tables supplied as text files: a single watch list or a folder of downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, regexp_extract, xxhash64

from barcast.functions.dates import to_utc_ntz


def read_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file containing one JSON array as a single-row ticker_lists table.

    Spark skips empty files, so an empty file yields a null body and is treated as a failed list.
    """
    bodies_df = _read_whole_files(spark, path).select("body")
    if len(bodies_df.inputFiles()) > 1:
        raise ValueError(
            f"{path} must name one file; several lists need a table with their order"
        )
    return bodies_df.agg(
        lit(0).cast("bigint").alias("list_id"), first("body").alias("body")
    )


def read_download_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ``<ticker>.csv`` files as bar_files rows, using the modification time as fetched_at."""
    return _read_whole_files(spark, pattern).select(
        xxhash64("path").alias("file_id"),
        regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("ticker"),
        to_utc_ntz("modificationTime").alias("fetched_at"),
        "body",
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("body", col("content").cast("string"))
    )
