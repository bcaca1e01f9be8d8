"""Base class for streaming jobs with an output folder, a checkpoint and idempotent micro-batches.

No job sets a watermark, because corrections must be applied however late they arrive.
"""

import math
import time
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barcast import files
from barcast.runtime import shuffle_partitions
from barcast.sinks.parquet import read_table, replace_table
from barcast.sources.tables import SCHEMAS, Inputs

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """Maintains tables under ``folder``. Restarting with the same folder resumes from the checkpoint."""

    source: ClassVar[str]

    def __init__(self, inputs: Inputs, folder: str):
        self.inputs = inputs
        self.spark = inputs.spark
        self.folder = folder

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to ``apply``."""
        return rows

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently. After a restart, Spark redelivers the same batch and ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, rows: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any streaming DataFrame with the source table's columns."""
        writer = (
            self.prepare(rows).writeStream.outputMode("update").foreachBatch(self.apply)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def watch(
        self, path: str, files_per_batch: int, **trigger: str | bool
    ) -> StreamingQuery:
        """Consume the Parquet files that arrive in the folder ``path``."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        return self.start(stream_df, **trigger)

    def replay(self, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the stored source table in about ``batches`` micro-batches and return the result.

        A table with enough files is streamed in place. Otherwise it is first repartitioned into more files.
        """
        source_df = self.inputs.read(self.source)
        path = self.inputs.path(self.source)
        if len(source_df.inputFiles()) < max(batches, 2):
            source_df = self._cut_into_files(source_df, batches)
            path = f"{self.folder}/replay"
        self.watch(
            path, math.ceil(len(source_df.inputFiles()) / batches), availableNow=True
        ).awaitTermination()
        return self.read()

    def quarantine(self, rows: DataFrame, batch_id: int) -> None:
        replace_table(rows, self.folder, f"quarantine/batch={batch_id}")

    def _cut_into_files(self, source_df: DataFrame, batches: int) -> DataFrame:
        """Write or reuse a copy range-partitioned by ingestion ID, with file modification times in ID order."""
        path = f"{self.folder}/replay"
        if files.exists(self.spark, f"{path}/_SUCCESS"):
            return read_table(self.spark, path, SCHEMAS[self.source])
        partitioned_df = source_df.repartitionByRange(
            batches * shuffle_partitions(self.spark), source_df.columns[0]
        )
        replay_df = replace_table(partitioned_df, self.folder, "replay")
        for age_seconds, file_uri in enumerate(
            sorted(replay_df.inputFiles(), reverse=True)
        ):
            files.set_modification_time(
                self.spark,
                f"{path}/{file_uri.rpartition('/')[2]}",
                time.time() - age_seconds,
            )
        return replay_df
