"""Ragged array helpers: rows are stored as one flat NumPy array plus row offsets (``bounds``)."""

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text a task processes per batch. Temporary arrays take a small multiple of this.
BATCH_BYTES = 4 << 20


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, along with its row offsets."""
    values = as_contiguous_array(values).cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and row offsets of a list array. The lists must be non-null."""
    values = as_contiguous_array(values)
    return values.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        values.value_lengths().to_numpy()
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row's elements into a single binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def columns(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.float64)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slices_by_size(bounds: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_elements`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterable[pa.Array], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split binary arrays into batches of at most ``max_bytes``. An oversized value is yielded whole."""
    for batch in batches:
        for row_slice in slices_by_size(flatten_binary(batch)[1], max_bytes):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy use separate allocators, and both retain freed memory. Workers are reused across
    stages, so their footprint would otherwise grow to the sum of both peaks and never shrink.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], *key: str) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` so that no group spans two tables. Group sizes must be bounded."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([*pending, batch])
            last_group_start = find_run_offsets(*columns(table, *key))[-2]
            pending = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if pending:
        yield pa.Table.from_batches(pending)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ mixed >> 31
