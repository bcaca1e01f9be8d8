"""Spark session setup, shared working storage and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Share cores between concurrent jobs so that long training jobs do not block short ones.
    "spark.scheduler.mode": "FAIR",
    # Recording a Python call site for every column accounts for half of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single chain of window functions generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up this application's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let window functions reuse the sort order of a bucketed table with one file per bucket.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state never expires, so use RocksDB to let it grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Chained window functions buffer all of a task's rows once per sort, totalling about 1 KB per row.
ROWS_PER_TASK = 500_000


def build_session(app_name: str = "barcast") -> SparkSession:
    """Get or create the SparkSession. Master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="barcast-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, capped at the default parallelism in local mode."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if _is_local(spark)
        else configured
    )


def partition_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the smallest multiple of the shuffle partition count that keeps tasks within ``ROWS_PER_TASK``."""
    base_partitions = shuffle_partitions(spark)
    return base_partitions * max(1, math.ceil(rows / (base_partitions * ROWS_PER_TASK)))


def repartition_by_key(frame: DataFrame, *key: str, rows: int = 0) -> DataFrame:
    """Repartition by ``key`` for compute-intensive work, such as a long chain of window functions.

    An explicit partition count prevents AQE from coalescing partitions by size and leaving cores idle.
    The count scales with ``rows``, an optional row count estimate.
    """
    return frame.repartition(partition_count_for_rows(frame.sparkSession, rows), *key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. A failure is raised only after all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
