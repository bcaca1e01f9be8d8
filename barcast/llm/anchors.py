"""Content-defined anchors for routing duplicate substrings of a corpus to the same partition.

Each sliding window of a text is anchored by its half-length substring with the lowest hash (a
minimizer; Roberts et al., 2004). Identical windows have identical anchors. A window whose anchor
appears in no other document therefore has no duplicate there, and partitioning the remaining windows
by anchor co-locates all their copies. A hash collision only causes some text to be shuffled needlessly.

Windows with a heavily skewed (CROWDED) anchor, such as boilerplate, are re-anchored at the next level,
where longer anchors include enough context to distinguish them.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.arrays import (
    binary_array,
    columns,
    flatten_binary,
    find_run_offsets,
    splitmix64,
)
from barcast.llm.induced_sorting import uint64_windows

# The two lowest bits of a route encode how the anchor's windows are shuffled: RARE windows are merged
# with adjacent ones into long passages, COMMON ones are grouped by anchor, CROWDED ones go to the next level.
RARE, COMMON, CROWDED = range(3)
KIND_BITS = 3
# A document's rare anchors share a route if they fall within the same tile of this many bytes.
TILE_BYTES = 1024
WINDOW_BATCH_SIZE = 1 << 15
# Record layouts: a block emits an occurrence per distinct anchor and receives a route per shared anchor.
# The tally field is twice the occurrence count, plus one if the anchor appears in multiple documents.
OCCURRENCE_DTYPE = np.dtype([("anchor", "<u4"), ("tile", "<u2"), ("tally", "<u2")])
ROUTE_DTYPE = np.dtype([("anchor", "<u4"), ("route", "<i8")])
MAX_OCCURRENCE_COUNT = 2**15 - 1
MESSAGE_SCHEMA = "block int, bucket int, level int, records binary"


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, in text order.

    ``[start, stop)`` is the range of window start offsets in each run.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def compute_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    num_buckets: int,
    level: int,
) -> AnchorRuns:
    """Compute anchor runs covering every window that lies within a single text.

    Each anchor packs its bucket ID into the upper bits and a hash into the lower 32 bits.
    """
    anchor_length = window_size - (window_size >> level + 1)
    words = uint64_windows(data)
    starts, positions = _find_minimizers(
        words,
        len(data) - window_size + 1,
        window_size - anchor_length + 1,
        anchor_length,
    )
    stops = np.append(starts, len(data) - window_size + 1)[1:]
    rows = np.searchsorted(offsets, stops - 1, "right") - 1
    starts = np.maximum(starts, offsets[rows])
    stops = np.minimum(stops, offsets[rows + 1] - window_size + 1)
    hashes = np.zeros(len(positions), np.uint64)
    for byte_offset in range(0, anchor_length, 8):
        hashes = splitmix64(
            hashes
            ^ words[positions + byte_offset]
            & _low_bytes_mask(anchor_length - byte_offset)
        )
    anchors = ((hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
    is_nonempty = starts < stops
    return AnchorRuns(
        rows[is_nonempty], starts[is_nonempty], stops[is_nonempty], anchors[is_nonempty]
    )


def build_occurrence_messages(block: int, level: int, runs: AnchorRuns) -> pa.Table:
    """Count the occurrences of a block's distinct anchors and pack them into one message per bucket."""
    order = np.argsort(runs.anchor)
    offsets = find_run_offsets(runs.anchor[order])
    first, last = (
        ufunc.reduceat(order, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    records = np.empty(len(first), OCCURRENCE_DTYPE)
    records["anchor"] = runs.anchor[first]
    records["tile"] = runs.start[first] // TILE_BYTES
    records["tally"] = 2 * np.minimum(np.diff(offsets), MAX_OCCURRENCE_COUNT) + (
        runs.row[first] != runs.row[last]
    )
    return _pack_messages(
        np.full(len(first), block), runs.anchor[first] >> 32, level, records
    )


def build_route_messages(
    common_threshold: int, crowded_threshold: int, min_kind: int, messages: pa.Table
) -> pa.Table:
    """Aggregate one bucket's occurrence messages into per-block routes for anchors shared across documents.

    Anchors whose kind is below ``min_kind`` are omitted.
    """
    records, blocks, buckets = _unpack_messages(messages, OCCURRENCE_DTYPE)
    order = np.argsort(records["anchor"])
    records = records[order]
    blocks = blocks[order]
    buckets = buckets[order]
    offsets = find_run_offsets(records["anchor"])

    def reduce_by_anchor(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            ufunc.reduceat(values.astype(np.int64), offsets[:-1]), np.diff(offsets)
        )

    occurrences = reduce_by_anchor(np.add, records["tally"] >> 1)
    kinds = np.select(
        [occurrences > crowded_threshold, occurrences > common_threshold],
        [CROWDED, COMMON],
        RARE,
    )
    first_tiles = reduce_by_anchor(np.minimum, blocks << 16 | records["tile"])
    level = messages["level"][0].as_py()
    # Anchors still crowded after the first level share one route, so their passages are not split further.
    is_still_crowded = (kinds == CROWDED) & (level > 0)
    route_keys = np.select(
        [kinds == RARE, is_still_crowded],
        [first_tiles, 0],
        buckets << 32 | records["anchor"],
    )
    shared_indices = np.flatnonzero(
        (reduce_by_anchor(np.add, 1 + (records["tally"] & 1)) > 1) & (kinds >= min_kind)
    )
    shared_indices = shared_indices[np.argsort(blocks[shared_indices], kind="stable")]
    route_records = np.empty(len(shared_indices), ROUTE_DTYPE)
    route_records["anchor"] = records["anchor"][shared_indices]
    route_records["route"] = route_keys[shared_indices] << 2 | kinds[shared_indices]
    return _pack_messages(
        blocks[shared_indices], buckets[shared_indices], level, route_records
    )


def assign_routes(
    runs: AnchorRuns, messages: pa.Table
) -> tuple[AnchorRuns, np.ndarray]:
    """Return the runs with shared anchors and their routes, merging adjacent runs with the same route."""
    records, _, buckets = _unpack_messages(messages, ROUTE_DTYPE)
    shared_anchors = pa.array(buckets << 32 | records["anchor"])
    route_indices = pc.index_in(runs.anchor, shared_anchors).fill_null(-1).to_numpy()
    row, start, stop, anchor = (values[route_indices >= 0] for values in runs)
    routes = records["route"][route_indices[route_indices >= 0]]
    segment_ids = np.cumsum(start != np.roll(stop, 1))
    offsets = find_run_offsets(row, routes, segment_ids)
    first, last = offsets[:-1], offsets[1:] - 1
    return (
        AnchorRuns(row[first], start[first], stop[last], anchor[first]),
        routes[first],
    )


def _find_minimizers(
    words: np.ndarray, num_windows: int, num_candidates: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes and its positions. Ties go to the leftmost."""
    starts = [np.zeros(0, np.int64)]
    positions = [np.zeros(0, np.int64)]
    for batch_start in range(0, num_windows, WINDOW_BATCH_SIZE):
        prefixes = words[
            batch_start : min(batch_start + WINDOW_BATCH_SIZE, num_windows)
            + num_candidates
            - 1
        ] & _low_bytes_mask(anchor_length)
        min_keys = splitmix64(prefixes) << 32 | np.arange(
            len(prefixes), dtype=np.uint64
        )
        span = 1
        while step := min(span, num_candidates - span):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span += step
        run_starts = find_run_offsets(min_keys)[:-1]
        starts.append(batch_start + run_starts)
        positions.append(
            batch_start + (min_keys[run_starts] & 0xFFFFFFFF).astype(np.int64)
        )
    return np.concatenate(starts), np.concatenate(positions)


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    return np.uint64(256 ** min(num_bytes, 8) - 1)


def _pack_messages(
    blocks: np.ndarray, buckets: np.ndarray, level: int, records: np.ndarray
) -> pa.Table:
    offsets = find_run_offsets(blocks, buckets)
    block, bucket = (
        values[offsets[:-1]].astype(np.int32) for values in (blocks, buckets)
    )
    levels = np.full_like(block, level)
    return pa.table(
        {
            "block": block,
            "bucket": bucket,
            "level": levels,
            "records": binary_array(records, offsets),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(messages["records"])
    counts = np.diff(offsets) // dtype.itemsize
    blocks, buckets = (
        ids.astype(np.int64).repeat(counts)
        for ids in columns(messages, "block", "bucket")
    )
    return data.view(dtype), blocks, buckets
