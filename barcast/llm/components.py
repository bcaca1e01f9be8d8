"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from barcast.llm.arrays import columns, splitmix64
from barcast.llm.frames import lookup_join, store

LINKS_PER_TASK = 100_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` that identifies its component.

    Each pass hash-partitions the edges on both endpoints, about ``links_per_task`` per partition,
    so high-degree nodes do not cause skew. Each node is relabelled to the lowest-ranked node it can
    reach within any partition, and edges between different labels carry over to the next pass.
    Ranks are re-randomised each pass, which roughly halves even a long chain. Every pass is materialised.
    """
    root_mappings = []
    while True:
        canonical_df = edges_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges_df = store(canonical_df.filter("a != b").distinct(), "links")
        num_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
        grouped_edges = edges_df.withColumn(
            "part", pmod(xxhash64("a", "b"), lit(num_partitions))
        ).groupBy("part")
        local_roots_df = grouped_edges.applyInArrow(
            _make_contraction_pass(len(root_mappings)),
            "node bigint, root bigint, rank bigint",
        )
        root_mappings.append(
            store(
                local_roots_df.groupBy("node").agg(
                    min_by("root", "rank").alias("root")
                ),
                "roots",
            )
        )
        if num_partitions == 1:
            break
        edges_df = _moved(
            _moved(edges_df, "a", root_mappings[-1]), "b", root_mappings[-1]
        )
    roots_df = root_mappings.pop()
    for mapping_df in reversed(root_mappings):
        roots_df = store(_moved(mapping_df, "root", roots_df), "roots")
    return roots_df


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find on the (left, right) pairs and return the smallest index in each element's set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents


def _make_contraction_pass(pass_index: int):
    def contract_partition(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(columns(edges, "a", "b"))
        hashes = splitmix64(splitmix64(endpoints) + np.uint64(pass_index)).view(
            np.int64
        )
        ranks, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = union_find(np.arange(len(ranks)), *inverse.reshape(2, -1))
        return pa.table(
            {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices][roots],
                "rank": ranks[roots],
            }
        )

    return contract_partition


def _moved(df: DataFrame, node_col: str, mapping_df: DataFrame) -> DataFrame:
    lookup_df = mapping_df.select(
        col("node").alias(node_col), col("root").alias("target")
    )
    joined_df = lookup_join(df, lookup_df, node_col, salt_by=struct(*df.columns))
    return joined_df.withColumn(node_col, coalesce("target", node_col)).drop("target")
