"""Helpers for writing feed files to landing directories and deliberately corrupting them."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from barcast.plans.feed_store import FEED_SPECS
from barcast.sources.tables import Inputs
from tests.builders import next_id


def make_landing_inputs(source: Inputs, landing_dir: Path, **options) -> Inputs:
    """Return a copy of ``source`` with its feeds pointing to empty landing directories."""
    return replace(
        source,
        paths={feed: str(landing_dir / f"{feed}.parquet") for feed in FEED_SPECS},
        **options,
    )


def write_feed_file(
    inputs: Inputs, feed: str, table: pa.Table, subdir: str = ""
) -> Path:
    path = Path(inputs.path(feed), subdir, f"delivery [{next_id()}] 5%+.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(table, file, row_group_size=100)
    return path


def write_grouped_feed_files(
    source: Inputs, target: Inputs
) -> dict[tuple[str, str], list[Path]]:
    """Copy each feed to ``target``, partitioned by the identifier's first character, two files per partition."""
    paths = {}
    for feed in FEED_SPECS:
        table = pq.read_table(source.path(feed))
        initials = pc.utf8_slice_codeunits(
            table[FEED_SPECS[feed].name], 0, 1
        ).fill_null("")
        for initial in initials.unique().to_pylist():
            partition, subdir = (
                table.filter(pc.equal(initials, initial)),
                f"initial={ord(initial) if initial else -1}",
            )
            halves = (
                partition[: len(partition) // 2],
                partition[len(partition) // 2 :],
            )
            paths[feed, initial] = [
                write_feed_file(target, feed, half, subdir) for half in halves
            ]
    return paths


def corrupt_file(path: Path, offset: int = 0, length: int | None = None) -> None:
    """Overwrite some or all bytes of a file, preserving its size and modification time."""
    content = bytearray(path.read_bytes())
    original_stat = path.stat()
    content[offset : offset + (length or len(content))] = b"\xff" * (
        length or len(content)
    )
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def corrupt_last_row_group_closes(path: Path) -> None:
    """Corrupt ``close_px`` in the last row group, leaving the footer and earlier row groups intact."""
    with path.open("rb") as file:
        footer = pq.read_metadata(file)
    column_chunk = footer.row_group(footer.num_row_groups - 1).column(
        footer.schema.names.index("close_px")
    )
    corrupt_file(path, column_chunk.data_page_offset, 20)
