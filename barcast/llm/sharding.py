"""Assign documents to shards of nearly equal byte size using contiguous minimax partitioning.

Rows are processed only by built-in DataFrame functions. The capacity search runs on bounded-size
summaries and queries Spark for finer ones only where a shard boundary may fall.
"""

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    desc,
    lit,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from barcast.llm.frames import salt, store, text_bytes
from barcast.runtime import shuffle_partitions

# Approximate number of summary cells collected per Spark query.
CELLS_PER_SPLIT = 8192


def assign_shards(
    docs: DataFrame, num_shards: int, cells_per_split: int = CELLS_PER_SPLIT
) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot (0-based index in the shard) for each row of ``docs``.

    A row's size is the UTF-8 byte length of its text plus one. Identical texts form a group that is
    never split, and null text is treated as empty. Groups are ordered by their minimum doc_id, nulls
    first, and packed greedily at the smallest capacity that needs at most ``num_shards`` shards.
    A group above that capacity gets its own shard, so one huge group does not determine the size of
    all other shards. No contiguous partitioning has a smaller maximum shard size. With few groups,
    trailing shards may be empty. Duplicate rows each get a slot. Other columns are ignored, and empty
    input returns no rows.
    """
    if num_shards < 1 or cells_per_split < 2:
        raise ValueError("at least one shard and two cells per split are needed")
    text = text_bytes("text")
    doc_sizes = docs.select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
        salt("doc_id").alias("salt"),
    )
    rows = store(doc_sizes, "sizes")
    # Salt each group so that row numbering for a skewed group is spread across many tasks.
    salted_counts = rows.groupBy("digest", "salt").agg(count("*").alias("rows"))
    groups = _with_group_offsets(rows)
    boundaries = _BoundaryIndex(groups, num_shards, cells_per_split)
    shard_starts = lit([start.rows for start in _find_minimax_starts(boundaries)]).cast(
        "array<bigint>"
    )

    offset_in_group = _exclusive_prefix_sum(
        "rows", Window.partitionBy("digest").orderBy("salt")
    )
    salt_offsets = salted_counts.select(
        "digest", "salt", offset_in_group.alias("in_group")
    ).join(groups, "digest")
    base_offsets = salt_offsets.select(
        "digest", "salt", (col("rows_before") + col("in_group")).alias("base")
    )
    offset_in_salt = (
        row_number().over(Window.partitionBy("digest", "salt").orderBy("doc_id")) - 1
    )
    numbered = rows.join(base_offsets, ["digest", "salt"]).withColumn(
        "place", col("base") + offset_in_salt
    )
    sharded = numbered.withColumn(
        "shard", F.size(F.filter(shard_starts, lambda start: start <= col("place"))) - 1
    )
    slot = col("place") - shard_starts[col("shard")]
    return sharded.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


class _Boundary(NamedTuple):
    """A position between two groups, given as the cumulative bytes and rows before it."""

    bytes: int
    rows: int


class _BoundaryRange(NamedTuple):
    """A cell of consecutive boundaries, summarized by the first, the last and their count."""

    first: _Boundary
    last: _Boundary
    size: int


class _BoundaryIndex:
    """An index of all group start offsets, summarized as cells that are split on demand."""

    def __init__(
        self, groups: DataFrame, num_shards: int, cells_per_split: int
    ) -> None:
        self.groups = groups
        self.shards = num_shards
        self.cells_per_split = cells_per_split
        self.total, self.largest = (
            size or 0 for size in groups.agg(F.sum("bytes"), F.max("bytes")).first()
        )
        # At most num_shards groups can get a dedicated shard.
        largest_groups = (
            groups.orderBy(desc("bytes"), "bytes_before").limit(num_shards).collect()
        )
        self.large_spans = sorted(
            (group.bytes_before, group.bytes_before + group.bytes)
            for group in largest_groups
        )
        self.cells = self._summaries(lit(True), self.total)

    def reach(self, start: _Boundary, capacity: int) -> int:
        """Return a shard's maximum end offset: start plus capacity, or the end of its first group if that is oversized."""
        num_started = bisect_right(self.large_spans, (start.bytes, self.total))
        return max(
            start.bytes + capacity,
            self.large_spans[num_started - 1][1] if num_started else 0,
        )

    def greedy(
        self, capacity: int, hopeful: bool
    ) -> tuple[list[_Boundary], set[_BoundaryRange]]:
        """Fill shards greedily and return their starts, plus the cells too coarse to locate an exact boundary.

        In such a cell the shard ends at the cell's first boundary (a lower bound) or, if ``hopeful``,
        at full capacity (an upper bound).
        """
        starts, ambiguous_cells = [_Boundary(0, 0)], set()
        while (
            len(starts) < self.shards
            and (limit := self.reach(starts[-1], capacity)) < self.total
        ):
            cell = self.cells[
                bisect_right(self.cells, limit, key=lambda cell: cell.first.bytes) - 1
            ]
            if cell.last.bytes <= limit:
                starts.append(cell.last)
            elif cell.size == 2:
                starts.append(cell.first)
            else:
                ambiguous_cells.add(cell)
                starts.append(
                    cell.first._replace(bytes=limit) if hopeful else cell.first
                )
        return starts, ambiguous_cells

    def fits(self, capacity: int) -> bool:
        """Return whether greedy packing fits all groups. Cells are split only while the bounds are inconclusive."""
        while True:
            lower_starts, lower_ambiguous = self.greedy(capacity, hopeful=False)
            if self.reach(lower_starts[-1], capacity) >= self.total:
                return True
            upper_starts, upper_ambiguous = self.greedy(capacity, hopeful=True)
            if self.reach(upper_starts[-1], capacity) < self.total:
                return False
            self.split(lower_ambiguous | upper_ambiguous)

    def split(self, cells: set[_BoundaryRange]) -> None:
        range_filters = [
            col("bytes_before").between(cell.first.bytes, cell.last.bytes)
            for cell in cells
        ]
        subcells = self._summaries(
            _any_of(range_filters),
            max(cell.last.bytes - cell.first.bytes for cell in cells),
            cells,
        )
        self.cells = sorted([*(set(self.cells) - cells), *subcells])

    def _summaries(
        self, condition: Column, width: int, parents: set[_BoundaryRange] = frozenset()
    ) -> list[_BoundaryRange]:
        offset = col("bytes_before")
        boundary = struct("bytes_before", "rows_before")
        parent_starts = lit([cell.first.bytes for cell in parents]).cast(
            "array<bigint>"
        )
        parent_key = F.size(F.filter(parent_starts, lambda start: start <= offset))
        cell_key = offset - offset % max(
            1, width // max(2, self.cells_per_split // max(1, len(parents)))
        )
        cells = (
            self.groups.filter(condition)
            .groupBy(parent_key, cell_key)
            .agg(F.min(boundary), F.max(boundary), count("*"))
        )
        return sorted(
            _BoundaryRange(_Boundary(*first), _Boundary(*last), size)
            for *_, first, last, size in cells.collect()
        )


def _find_minimax_starts(boundaries: _BoundaryIndex) -> list[_Boundary]:
    """Binary-search for the smallest feasible capacity and return the resulting shard starts.

    The capacity is at most the mean shard size plus the size of the largest group.
    """
    low = 0
    high = -(-boundaries.total // boundaries.shards) + boundaries.largest
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if boundaries.fits(middle) else (middle + 1, high)
    while True:
        starts, ambiguous_cells = boundaries.greedy(low, hopeful=False)
        if not ambiguous_cells:
            return starts
        boundaries.split(ambiguous_cells)


def _with_group_offsets(rows: DataFrame) -> DataFrame:
    """Return each group's byte and row offsets, using prefix sums within and across range partitions."""
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
    )
    partitioned = groups.repartitionByRange(
        shuffle_partitions(rows.sparkSession), "first_id", "digest"
    )
    partitioned = store(
        partitioned.withColumn("range_no", spark_partition_id()), "groups"
    )
    totals = partitioned.groupBy("range_no").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    global_window = Window.partitionBy(lit(0)).orderBy("range_no")
    range_window = Window.partitionBy("range_no").orderBy("first_id", "digest")
    # There is one row per shuffle partition, which keeps both the global window and the broadcast small.
    base_offsets = totals.select(
        "range_no",
        *[
            _exclusive_prefix_sum(unit, global_window).alias(f"base_{unit}")
            for unit in _Boundary._fields
        ],
    )
    offset_cols = [
        (col(f"base_{unit}") + _exclusive_prefix_sum(unit, range_window)).alias(
            f"{unit}_before"
        )
        for unit in _Boundary._fields
    ]
    return store(
        partitioned.join(broadcast(base_offsets), "range_no").select(
            "digest", "bytes", *offset_cols
        ),
        "boundaries",
    )


def _exclusive_prefix_sum(col_name: str, window: Window) -> Column:
    return F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        col_name
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, so the expression stays shallow with thousands of them."""
    half = len(conditions) // 2
    return (
        _any_of(conditions[:half]) | _any_of(conditions[half:])
        if half
        else conditions[0]
    )
