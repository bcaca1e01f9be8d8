"""Files that tasks read and write themselves, on a shared mount or any store that PyArrow reaches."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A file that appears only once it is whole, so that a task can be lost and run again."""
    file_system, location = _resolve_path(folder)
    file_system.create_dir(location)
    draft = f"{location}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, f"{location}/{name}")


def open_stream(path: str) -> pa.NativeFile:
    file_system, location = _resolve_path(path)
    return file_system.open_input_stream(location, compression=None)


def read_bytes(path: str) -> bytes:
    with open_stream(path) as stream:
        return stream.read()


def open_mapped(path: str) -> pa.NativeFile:
    """A file for reads at any offset: memory-mapped if it is mounted, else fetched by ranges."""
    file_system, location = _resolve_path(path)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(location)
    return file_system.open_input_file(location)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return FileSystem.from_uri(path)
    return LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))
