"""Distinguish source outages and corrupt input files from job failures."""

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from barcast import files
from barcast.runtime import materialize
from barcast.sources.source_files import Damage, SourceFiles
from barcast.sources.tables import BAR_SOURCES, Inputs

log = logging.getLogger(__name__)


def source_has_files(inputs: Inputs, table: str) -> bool:
    """Return whether a source exists and has files."""
    return _try_open_source(inputs, table) is not None


def load_if_readable(
    inputs: Inputs,
    table: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame | None:
    """Apply ``transform`` and materialize the result. Return None if the source is missing, corrupt or has no files.

    The source is read eagerly, so that a corrupt file is detected here rather than mid-job.
    Failures unrelated to the source, such as a cancelled job, are re-raised.
    """
    df = _try_open_source(inputs, table)
    return (
        None
        if df is None
        else _catch_read_failure(table, lambda: materialize(transform(df)))
    )


def run_if_readable[T](
    source: SourceFiles, action: Callable[[DataFrame], T]
) -> tuple[T | None, Damage]:
    """Run ``action`` on the rows of existing source files. The result is None if any file is corrupt.

    With file quarantine enabled, a bar source instead skips only the groups containing corrupt files. Data
    is checked for corruption only after a read fails, so a healthy source is still scanned only once.
    """
    if not (source.inputs.quarantine_files and source.table in BAR_SOURCES):
        return (
            _catch_read_failure(source.table, partial(action, source.rows())),
            Damage(),
        )
    for full_scan in (False, True):
        damage = source.damage(full_scan)
        if (
            result := _catch_read_failure(
                source.table, partial(action, source.rows_outside(damage))
            )
        ) is not None:
            break
    return result, damage


def _try_open_source(inputs: Inputs, table: str) -> DataFrame | None:
    try:
        df = inputs.read(table)
    except (PySparkException, Py4JJavaError) as error:
        return _log_unreadable_source(table, error)
    return (
        df
        if files.has_input_files(df)
        else _log_unreadable_source(table, "it has no files")
    )


def _catch_read_failure[T](table: str, action: Callable[[], T]) -> T | None:
    try:
        return action()
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return _log_unreadable_source(table, error)


def _log_unreadable_source(table: str, cause: Exception | str) -> None:
    log.warning("Cannot read all of %s: %s", table, cause)
