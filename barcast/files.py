"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that every executor and library resolves identically."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_new_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raise if ``path`` exists and is not empty."""
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    make_directory(spark, path)
    return qualify_path(spark, path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def has_input_files(frame: DataFrame) -> bool:
    """Check for input files without copying a large table's file list to Python, as ``inputFiles`` would."""
    return len(frame._jdf.inputFiles()) > 0


def list_input_files(frame: DataFrame) -> DataFrame:
    """Return ``inputFiles`` as a DataFrame with a ``path`` column.

    The URIs are transferred as one string to avoid a Py4J call per file.
    """
    spark = frame.sparkSession
    string_utils = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
    paths = string_utils.getStringCollection(
        string_utils.join(" ", frame._jdf.inputFiles()), " "
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: float) -> None:
    """Set a file's modification time, if the file system supports it."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, int(epoch_seconds * 1000), -1)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
