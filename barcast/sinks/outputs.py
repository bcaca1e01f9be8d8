"""The output directory that the forecast jobs publish to.

Each attempt for a version and date writes all its tables to its own partitions, then commits by creating an
empty marker file. Readers only see the latest committed attempt. File creation is atomic on every file
system and nothing is overwritten, so readers see one complete run even if a write is interrupted. This also
allows a run to be validated before it is visible, and released or withdrawn with one more marker.
"""

import datetime as dt
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from barcast import files
from barcast.models.store import STORED_SCHEMA
from barcast.runtime import run_concurrently
from barcast.sinks.parquet import dynamic_overwrite_writer, read_table, replace_table
from barcast.sinks.payloads import (
    fragment_files,
    parse_records,
    read_fragments,
    read_payloads,
    write_payloads,
)

RUN_KEY = ("job_version", "as_of")
ATTEMPT_KEY = (*RUN_KEY, "attempt")
RUN_SCHEMA = "job_version string, as_of date"
# Union of the columns of all job versions. Columns that a version does not produce are null.
FORECAST_SCHEMA = (
    "symbol string, ticker string, last_date date, last_close double, members array<double>, "
    "spread double, prob_up double, direction string, up_mean double, down_mean double, "
    "in_pullback boolean, trend_ok boolean, predicted_return double, predicted_price double, "
    f"score double, pred string, expected_return string, confidence string, {RUN_SCHEMA}"
)
REJECT_SCHEMA = f"ticker string, bars bigint, stage string, reason string, {RUN_SCHEMA}"
LINEAGE_SCHEMA = (
    "ticker string, input_digest bigint, sample_digest bigint, last_close double, predicted_return double, "
    f"samples bigint, {RUN_SCHEMA}"
)
DAMAGED_FILES = "quarantine/files"
DAMAGED_FILE_SCHEMA = (
    f"source string, path string, initial int, reason string, {RUN_SCHEMA}"
)
FINDING_SCHEMA = f"{RUN_SCHEMA}, rule string, detail string"


class RunStatus(StrEnum):
    """Attempt states in lifecycle order. Attempts only move forward, so the furthest marker is the status."""

    WEEKEND = "weekend"
    WRITING = "writing"
    HELD = "held"
    PUBLISHED = "published"
    EMPTY = "empty"
    WITHDRAWN = "withdrawn"


class Attempt(NamedTuple):
    """A single run attempt for a version and date. Names sort in start order."""

    job_version: str
    as_of: dt.date
    name: str
    status: RunStatus = RunStatus.WRITING

    def partition(self, table: str) -> str:
        return f"{_partition_name(table, self.job_version, self.as_of)}/attempt={self.name}"


class JobResults(NamedTuple):
    """The DataFrames that a job publishes; see the matching ``RunSnapshot`` methods."""

    forecasts: DataFrame
    rejects: DataFrame
    lineage: DataFrame


def write_forecasts(
    forecasts: DataFrame, path: str, key: Sequence[str] = RUN_KEY
) -> None:
    """Write ``forecasts`` partitioned by ``key``, overwriting only the partitions it has rows for."""
    # Rebalancing writes a small partition as one file and still splits a large one across tasks.
    dynamic_overwrite_writer(forecasts.hint("rebalance", *RUN_KEY), key).parquet(path)


@dataclass(frozen=True)
class RunSnapshot:
    """A consistent snapshot of the tables of a set of finished attempts, unaffected by later publishes."""

    spark: SparkSession
    folder: str
    attempts: Sequence[Attempt]

    def forecasts(self) -> DataFrame:
        return self._read("forecasts", FORECAST_SCHEMA, self._folders("forecasts"))

    def rejects(self) -> DataFrame:
        """Return every listed ticker without a forecast, with the rejecting stage and the reason."""
        return self._read("rejects", REJECT_SCHEMA, self._folders("rejects"))

    def lineage(self) -> DataFrame:
        """Return the input digests and result of every ticker that passed the checks, published or not.

        ``samples`` is the number of training samples, and is null where saved models were used.
        """
        return self._read("lineage", LINEAGE_SCHEMA, self._folders("lineage"))

    def damaged_files(self) -> DataFrame:
        """Return the corrupt files that were skipped, with their source, group and reason."""
        return self._read(
            DAMAGED_FILES, DAMAGED_FILE_SCHEMA, self._folders(DAMAGED_FILES)
        )

    def payloads(self) -> DataFrame:
        """Return each run's JSON payload as a single value; see ``read_payloads``."""
        path = f"{self.folder}/payloads"
        schema = f"{RUN_SCHEMA}, attempt string"
        return read_payloads(self.spark, path, schema, self._folders("payloads")).drop(
            "attempt"
        )

    def payload_fragments(self) -> DataFrame:
        """Return the JSON payloads with one row per file; see ``read_fragments``."""
        path = f"{self.folder}/payloads"
        schema = f"{RUN_SCHEMA}, attempt string"
        return read_fragments(self.spark, path, schema, self._folders("payloads")).drop(
            "attempt"
        )

    def payload_records(self) -> DataFrame:
        """Return the JSON payloads with one row per symbol, read in parallel."""
        lines = self._read(
            "payloads",
            f"line string, {RUN_SCHEMA}, attempt string",
            self._folders("payloads"),
            "text",
        )
        return parse_records(lines.drop("attempt"))

    def findings(self) -> DataFrame:
        """Return the quality gate findings for these attempts."""
        return self._read("findings", FINDING_SCHEMA, self._folders("findings"))

    def payload_files(self) -> list[str]:
        """List the payload fragment files in concatenation order."""
        return [
            path
            for folder in self._folders("payloads")
            for path in fragment_files(self.spark, folder)
        ]

    def models(self) -> DataFrame:
        """Return the models that these runs trained or reused, with the columns of the stored_models input."""
        model_paths = self._existing(
            [
                _partition_name("models", run.job_version, run.as_of)
                for run in self.attempts
            ]
        )
        join_keys = [*RUN_KEY, "ticker", "sample_digest"]
        used = self._read("models", f"{STORED_SCHEMA}, {RUN_SCHEMA}", model_paths).join(
            self.lineage(), join_keys, "left_semi"
        )
        return used.dropDuplicates([*join_keys, "member_no"])

    def _folders(self, table: str) -> list[str]:
        return self._existing([attempt.partition(table) for attempt in self.attempts])

    def _existing(self, names: Sequence[str]) -> list[str]:
        return [
            path
            for name in names
            if files.exists(self.spark, path := f"{self.folder}/{name}")
        ]

    def _read(
        self,
        table: str,
        schema: str,
        folders: Sequence[str],
        file_format: str = "parquet",
    ) -> DataFrame:
        options = {"basePath": f"{self.folder}/{table}"} if folders else {}
        df = (
            self.spark.read.schema(schema)
            .options(**options)
            .load(list(map(files.literal, folders)), file_format)
        )
        return df.select(*StructType.fromDDL(schema).names)


@dataclass(frozen=True)
class Outputs:
    """Manages the forecasts, payloads, rejects, lineage, models and quarantine/<source> tables and run status.

    All tables are partitioned by version and date, so different runs never write to the same path. The optional
    quality ``gate`` validates each run after it is written, and blocks publication by returning findings.
    """

    spark: SparkSession
    folder: str
    gate: Callable[[RunSnapshot, "Outputs"], DataFrame] | None = None

    def current(
        self, version: str | None = None, as_of: dt.date | None = None
    ) -> RunSnapshot:
        """Return the snapshot currently visible to readers, optionally filtered by version and date.

        Each run resolves to its latest published attempt or, if none had forecasts, its latest finished one.
        Held and withdrawn attempts are excluded.
        """
        visible_statuses = (RunStatus.PUBLISHED, RunStatus.EMPTY)
        finished = [
            attempt
            for attempt in self.attempts(version, as_of)
            if attempt.status in visible_statuses
        ]
        published_last = sorted(
            finished, key=lambda attempt: attempt.status is RunStatus.PUBLISHED
        )
        return self.runs(_latest_attempt_per_run(published_last))

    def runs(self, attempts: Sequence[Attempt]) -> RunSnapshot:
        return RunSnapshot(self.spark, self.folder, attempts)

    def forecasts(self) -> DataFrame:
        return self.current().forecasts()

    def rejects(self) -> DataFrame:
        return self.current().rejects()

    def damaged_files(self) -> DataFrame:
        """Return the corrupt files found by the latest attempt per version and date, published or not."""
        return self.runs(_latest_attempt_per_run(self.attempts())).damaged_files()

    def findings(self) -> DataFrame:
        """Return the quality gate findings for the latest attempt per version and date."""
        return self.runs(_latest_attempt_per_run(self.attempts())).findings()

    def baseline(self, attempt: Attempt) -> Attempt | None:
        """Return the published run for the same version and date, falling back to the nearest earlier date."""
        names = files.list_names(
            self.spark, self.version_folder("status", attempt.job_version)
        )
        dates = [
            dt.date.fromisoformat(name.removeprefix("as_of="))
            for name in names
            if name.startswith("as_of=")
        ]
        candidates = (
            self._published(attempt.job_version, date)
            for date in reversed(dates)
            if date <= attempt.as_of
        )
        return next(filter(None, candidates), None)

    def attempts(
        self, version: str | None = None, as_of: dt.date | None = None
    ) -> list[Attempt]:
        """List attempts oldest first, optionally filtered by version and date."""
        statuses = {}
        for marker in files.glob(
            self.spark,
            self.folder,
            f"{_partition_name('status', version, as_of)}/attempt=*",
        ):
            job_version, date, name, status = re.findall(
                r"=([^/]+)/as_of=([^/]+)/attempt=(.+)\.(\w+)$", marker
            )[0]
            attempt = Attempt(job_version, dt.date.fromisoformat(date), name)
            statuses[attempt] = max(
                RunStatus(status),
                statuses.get(attempt, attempt.status),
                key=list(RunStatus).index,
            )
        return sorted(
            attempt._replace(status=status) for attempt, status in statuses.items()
        )

    def status(self, version: str, as_of: dt.date) -> RunStatus | None:
        """Return the latest attempt's status, if any; 'published' if it is empty but an earlier one is published."""
        if not (attempts := self.attempts(version, as_of)):
            return None
        if attempts[-1].status is RunStatus.EMPTY and any(
            a.status is RunStatus.PUBLISHED for a in attempts
        ):
            return RunStatus.PUBLISHED
        return attempts[-1].status

    def partition(self, table: str, version: str, as_of: dt.date) -> str:
        return f"{self.folder}/{_partition_name(table, version, as_of)}"

    def version_folder(self, table: str, version: str) -> str:
        """Return the directory containing all date partitions of a version."""
        return f"{self.folder}/{table}/job_version={version}"

    def replace(
        self, table: str, version: str, as_of: dt.date, rows: DataFrame
    ) -> DataFrame:
        """Overwrite one run's partition of an auxiliary table, even if ``rows`` is empty, and read it back."""
        return replace_table(rows, self.folder, _partition_name(table, version, as_of))

    def quarantine(
        self, source: str, version: str, as_of: dt.date, invalid_rows: DataFrame
    ) -> None:
        """Quarantine a source's invalid rows under this run, skipping those already quarantined by other runs."""
        table = f"quarantine/{source}"
        quarantined = read_table(
            self.spark, f"{self.folder}/{table}", f"row_id bigint, {RUN_SCHEMA}"
        )
        other_run_rows = quarantined.filter(
            (col("job_version") != version) | (col("as_of") != as_of)
        )
        self.replace(
            table,
            version,
            as_of,
            invalid_rows.join(other_run_rows, "row_id", "left_anti"),
        )

    def quarantine_files(self, attempt: Attempt, corrupt_files: DataFrame) -> None:
        corrupt_files.write.parquet(f"{self.folder}/{attempt.partition(DAMAGED_FILES)}")

    def begin(self, version: str, dates: Sequence[dt.date]) -> list[Attempt]:
        """Mark a new attempt as in progress for each date, so that a restart can detect unfinished runs."""
        attempt_no = 1 + max(
            (int(a.name[:6]) for as_of in dates for a in self.attempts(version, as_of)),
            default=0,
        )
        name = f"{attempt_no:06d}-{uuid.uuid4().hex[:8]}"
        return [self._mark(Attempt(version, as_of, name)) for as_of in dates]

    def publish(
        self, attempts: Sequence[Attempt], results: JobResults
    ) -> list[RunStatus]:
        """Write the results for the attempts from one ``begin`` call, and only then mark each as finished.

        Results spanning several dates must include as_of. A date without forecasts is marked 'empty'. Both
        empty attempts and those held by the quality gate leave any earlier published run visible.
        """
        key_cols = {
            "job_version": lit(attempts[0].job_version),
            "attempt": lit(attempts[0].name),
        }
        key_cols |= {"as_of": lit(attempts[0].as_of)} if len(attempts) == 1 else {}
        tables = {
            table: df.withColumns(key_cols).to(
                StructType.fromDDL(f"{schema}, attempt string")
            )
            for table, df, schema in zip(
                results._fields,
                results,
                (FORECAST_SCHEMA, REJECT_SCHEMA, LINEAGE_SCHEMA),
            )
        }
        run_concurrently(
            self.spark,
            partial(
                write_payloads,
                tables["forecasts"],
                f"{self.folder}/payloads",
                ATTEMPT_KEY,
            ),
            *(
                partial(write_forecasts, df, f"{self.folder}/{table}", ATTEMPT_KEY)
                for table, df in tables.items()
            ),
        )
        non_empty = [
            attempt for attempt in attempts if self._has_rows(attempt, "forecasts")
        ]
        if self.gate and non_empty:
            findings = self.gate(self.runs(non_empty), self).withColumn(
                "attempt", key_cols["attempt"]
            )
            write_forecasts(findings, f"{self.folder}/findings", ATTEMPT_KEY)
        statuses = {
            a: RunStatus.HELD if self._has_rows(a, "findings") else RunStatus.PUBLISHED
            for a in non_empty
        }
        return [
            self._mark(a._replace(status=statuses.get(a, RunStatus.EMPTY))).status
            for a in attempts
        ]

    def release(self, version: str, as_of: dt.date) -> Attempt:
        """Override the quality gate and publish a date's latest attempt, which must be held."""
        if self.status(version, as_of) is not RunStatus.HELD:
            raise LookupError(f"the last attempt of {version} at {as_of} is not held")
        return self._mark(
            self.attempts(version, as_of)[-1]._replace(status=RunStatus.PUBLISHED)
        )

    def withdraw(self, version: str, as_of: dt.date) -> Attempt:
        """Roll back a date's published run so that the previous one becomes visible. No files are deleted."""
        if not (attempt := self._published(version, as_of)):
            raise LookupError(f"{version} has no published run at {as_of}")
        return self._mark(attempt._replace(status=RunStatus.WITHDRAWN))

    def _published(self, version: str, as_of: dt.date) -> Attempt | None:
        return max(
            (
                a
                for a in self.attempts(version, as_of)
                if a.status is RunStatus.PUBLISHED
            ),
            default=None,
        )

    def _has_rows(self, attempt: Attempt, table: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{attempt.partition(table)}")

    def _mark(self, attempt: Attempt) -> Attempt:
        files.write_text(
            self.spark,
            f"{self.folder}/{attempt.partition('status')}.{attempt.status}",
            "",
        )
        return attempt


def _latest_attempt_per_run(attempts: Sequence[Attempt]) -> list[Attempt]:
    return sorted(
        {(attempt.job_version, attempt.as_of): attempt for attempt in attempts}.values()
    )


def _partition_name(table: str, version: str | None, as_of: dt.date | None) -> str:
    return f"{table}/job_version={version or '*'}/as_of={as_of or '*'}"
