"""Exact counts of all frequent phrases, using a vertically partitioned suffix tree (ERA; Mansour et al., 2011).

The tree for a whole corpus does not fit on one machine, but subtrees under different prefixes are independent:

1. A scan estimates the memory needed by the suffixes under each first word. Prefixes over the budget are
   extended by one word and estimated again until all fit.
2. Prefixes are bin-packed into groups within the budget.
3. Suffixes are truncated to the maximum phrase length, pre-aggregated and shuffled once to their groups.
4. Each group builds its subtrees and computes each phrase's count from the leaves under its node.

Prefixes are hashed into buckets (``cells``), so the size of the plan is bounded regardless of vocabulary size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, xxhash64

from barcast.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    flatten_binary,
    flatten_lists,
    list_array,
    find_run_offsets,
    splitmix64,
    slices_by_size,
)
from barcast.llm.frames import text_bytes
from barcast.llm.word_suffixes import (
    SUFFIX_BUNDLE_SCHEMA,
    Words,
    build_subtree,
    pack_suffixes,
)
from barcast.runtime import shuffle_partitions

NO_LANGUAGE = "und"
COUNT_SCHEMA = "lang string, phrase binary, words int, count bigint"
STRIPE_SCHEMA = "stripe bigint, cells array<bigint>, sizes array<bigint>"
STRIPE_CELLS = 1 << 10
# Memory per suffix during subtree construction: copies of its text plus a fixed overhead for numeric arrays.
TEXT_COPIES, LEAF_BYTES = 4, 128
# Each level has about CELLS_PER_GROUP cells per group, based on the estimated tree memory per byte of text.
CELLS_PER_GROUP, TREE_BYTES_PER_BYTE = 32, 36
MIN_CELLS, MAX_CELLS = 1 << 12, 1 << 24
SUFFIXES_AT_ONCE = 1 << 19
MAX_WORDS = 16
EXTEND = -1


@dataclass(frozen=True)
class PrefixPlan:
    """A partitioning plan in which ``levels[d]`` maps each cell of (d + 1)-word prefixes to a group or EXTEND.

    ``ends[d]`` is the exclusive upper bound of level d's group IDs. Prefixes that no level assigns are hot keys
    even at full length. They are salted by document across the ``spare`` groups, whose partial counts are summed.
    """

    cells: int
    levels: tuple[np.ndarray, ...] = ()
    ends: tuple[int, ...] = ()
    spare: int = 0

    @property
    def placed(self) -> int:
        return self.ends[-1] if self.ends else 0

    def with_level(self, sizes: np.ndarray, budget: int, capacity: int) -> "PrefixPlan":
        """Add a level that packs cells within ``budget`` into groups of ``capacity``. A cell over capacity gets its own group."""
        fitting_sizes = np.where(sizes <= budget, sizes, 0)
        cell_counts = [
            chunk.stop - chunk.start
            for chunk in slices_by_size(lengths_to_offsets(fitting_sizes), capacity)
        ]
        group_ids = np.where(
            sizes <= budget,
            self.placed + np.arange(len(cell_counts)).repeat(cell_counts),
            EXTEND,
        )
        return replace(
            self,
            levels=(*self.levels, group_ids.astype(np.int32)),
            ends=(*self.ends, self.placed + len(cell_counts)),
            spare=math.ceil(2 * (sizes - fitting_sizes).sum() / capacity),
        )

    def route(
        self, words: Words, starts: np.ndarray, root_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group ID (EXTEND if unassigned) and the prefix hashes of the unassigned suffixes."""
        group_ids = np.full(len(starts), EXTEND, np.int32)
        unassigned = np.arange(len(starts))
        prefix_hashes = root_hashes
        for depth, level in enumerate(self.levels):
            prefix_hashes = words.extended(prefix_hashes, starts[unassigned], depth)
            group_ids[unassigned] = level_groups = level[prefix_hashes % self.cells]
            unassigned = unassigned[level_groups == EXTEND]
            prefix_hashes = prefix_hashes[level_groups == EXTEND]
        return group_ids, prefix_hashes

    def own_depth(self, group: int) -> int:
        """Return the minimum phrase length, in words, at which the group holds every occurrence of its phrases."""
        return int(np.searchsorted(self.ends, group, "right")) + 1


@dataclass(frozen=True)
class PhraseCounter:
    """Counts phrases of up to ``max_words`` words. The subtree budget, ``memory_bytes``, never affects the result.

    A to Z are lowercased. Words are split on spaces and tabs, and phrases never span ``.,;:!?`` or a line break.
    """

    max_words: int = 5
    min_count: int = 100
    memory_bytes: int = 192 << 20

    def __post_init__(self) -> None:
        if (
            not 1 <= self.max_words <= MAX_WORDS
            or min(self.min_count, self.memory_bytes) < 1
        ):
            raise ValueError(
                f"max_words must be 1 to {MAX_WORDS}, and min_count and memory_bytes positive"
            )

    def counts(self, docs: DataFrame) -> DataFrame:
        """Return lang, phrase, words and count for phrases occurring at least ``min_count`` times, including overlaps.

        The empty phrase (zero words) holds its language's total word count. ``docs`` must have doc_id, text and lang;
        other columns are ignored. A null lang is treated as 'und' and a null text as empty. Every row is counted,
        including duplicates and rows with a null doc_id, and texts are never truncated.
        """
        lang = coalesce(col("lang").cast("string"), lit(NO_LANGUAGE))
        rows = docs.select(
            lang.alias("lang"),
            xxhash64(lang).alias("root"),
            xxhash64("doc_id", text_bytes("text")).alias("salt"),
            concat(text_bytes("text"), lit(b"\n")).alias("text"),
        )
        broadcast_plan = docs.sparkSession.sparkContext.broadcast(self._plan(rows))
        bundles_df = rows.mapInArrow(
            partial(self._parcels, broadcast_plan), SUFFIX_BUNDLE_SCHEMA
        )
        groups = bundles_df.repartitionById(
            shuffle_partitions(docs.sparkSession), "group"
        ).groupBy("group")
        partial_counts_df = groups.applyInArrow(
            lambda group: self._read_subtrees(broadcast_plan.value, group), COUNT_SCHEMA
        )
        return (
            partial_counts_df.groupBy(
                "lang", col("phrase").cast("string").alias("phrase"), "words"
            )
            .agg(F.sum("count").alias("count"))
            .filter(col("count") >= self.min_count)
        )

    def _plan(self, rows: DataFrame) -> PrefixPlan:
        """Build the plan with one scan per required prefix length, shrinking groups if tasks would otherwise be idle."""
        spark = rows.sparkSession
        estimated_bytes = TREE_BYTES_PER_BYTE * (
            rows.agg(F.sum(octet_length("text"))).first()[0] or 1
        )
        capacity = min(
            self.memory_bytes,
            math.ceil(estimated_bytes / shuffle_partitions(spark) / 2),
        )
        plan = PrefixPlan(
            min(
                max(CELLS_PER_GROUP * estimated_bytes // capacity, MIN_CELLS), MAX_CELLS
            )
        )
        for _ in range(self.max_words):
            broadcast_plan = spark.sparkContext.broadcast(plan)
            partial_sizes_df = rows.select("root", "text").mapInArrow(
                partial(self._measure, broadcast_plan), STRIPE_SCHEMA
            )
            stripes = (
                partial_sizes_df.groupBy("stripe")
                .applyInArrow(_sum_stripes, STRIPE_SCHEMA)
                .toArrow()
            )
            broadcast_plan.destroy()
            sizes = np.zeros(plan.cells, np.int64)
            sizes[flatten_lists(stripes["cells"])[0]] = flatten_lists(stripes["sizes"])[
                0
            ]
            plan = plan.with_level(sizes, self.memory_bytes, capacity)
            if not plan.spare:
                break
        return plan

    def _measure(
        self, broadcast_plan: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Estimate the memory needed by a partition's unassigned suffixes, per cell of the next prefix length."""
        plan = broadcast_plan.value
        sizes = np.zeros(plan.cells, np.int64)
        for rows, words, starts, row_indices in _iter_suffix_batches(batches):
            group_ids, prefix_hashes = plan.route(
                words, starts, _to_uint64(rows["root"])[row_indices]
            )
            starts = starts[group_ids == EXTEND]
            cells = words.extended(prefix_hashes, starts, len(plan.levels)) % plan.cells
            lengths = (
                words.bounds[starts + np.minimum(words.left[starts], self.max_words)]
                - words.bounds[starts]
            )
            np.add.at(sizes, cells.astype(np.int64), TEXT_COPIES * lengths + LEAF_BYTES)
        yield _pack_stripes(np.flatnonzero(sizes), sizes[sizes > 0])

    def _parcels(
        self, broadcast_plan: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        plan = broadcast_plan.value
        for rows, words, starts, row_indices in _iter_suffix_batches(batches):
            group_ids, prefix_hashes = plan.route(
                words, starts, _to_uint64(rows["root"])[row_indices]
            )
            if len(hot_indices := np.flatnonzero(group_ids == EXTEND)):
                group_ids[hot_indices] = (
                    plan.placed
                    + splitmix64(
                        prefix_hashes
                        + _to_uint64(rows["salt"])[row_indices[hot_indices]]
                    )
                    % plan.spare
                )
            langs = rows["lang"].dictionary_encode().take(row_indices)
            yield from pack_suffixes(
                words, starts, self.max_words, group_ids, langs
            ).to_batches()

    def _read_subtrees(self, plan: PrefixPlan, bundles: pa.Table) -> pa.Table:
        levels = build_subtree(
            bundles, plan.own_depth(bundles["group"][0].as_py()), self.min_count
        )
        return pa.concat_tables(
            pa.table(
                {
                    "lang": bundles["lang"].take(level.parcels),
                    "phrase": level.phrases,
                    "words": np.full(len(level.totals), depth, np.int32),
                    "count": level.totals,
                }
            )
            for depth, level in enumerate(levels)
        )


def _iter_suffix_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray, np.ndarray]]:
    """Yield bounded batches of suffixes as (rows, their words, start word per suffix, row index per suffix)."""
    for batch in batches:
        for chunk in slices_by_size(flatten_binary(batch["text"])[1], BATCH_BYTES // 2):
            words = Words.of(batch["text"][chunk])
            for batch_start in range(0, len(words.text), SUFFIXES_AT_ONCE):
                starts = np.arange(
                    batch_start, min(batch_start + SUFFIXES_AT_ONCE, len(words.text))
                )
                yield batch[chunk], words, starts, np.searchsorted(
                    words.rows, starts, "right"
                ) - 1


def _pack_stripes(cells: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """Pack sorted cells and their sizes into one row per stripe (a range of cells) instead of one per cell."""
    stripes = cells // STRIPE_CELLS
    offsets = find_run_offsets(stripes)
    list_columns = {
        "cells": list_array(cells, offsets),
        "sizes": list_array(sizes, offsets),
    }
    return pa.record_batch({"stripe": stripes[offsets[:-1]]} | list_columns)


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum all tasks' size estimates for one stripe in a single streaming pass."""
    totals = np.zeros(STRIPE_CELLS, np.int64)
    first_cell = 0
    for batch in batches:
        first_cell = batch["stripe"][0].as_py() * STRIPE_CELLS
        np.add.at(
            totals,
            flatten_lists(batch["cells"])[0] - first_cell,
            flatten_lists(batch["sizes"])[0],
        )
    yield _pack_stripes(first_cell + np.flatnonzero(totals), totals[totals > 0])


def _to_uint64(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)
