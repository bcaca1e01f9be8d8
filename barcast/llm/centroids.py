"""k-means on quantised embeddings, using exact integer arithmetic.

Integer sums are order-independent, so results are deterministic across partitionings and task
retries. Each iteration is a single scan: the centroids are broadcast as a vantage-point tree, and
each task returns one partial sum per cluster. Vectors are never shuffled.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    broadcast,
    col,
    concat,
    forall,
    isnotnull,
    lit,
    sha2,
    size,
    try_sum,
    when,
)

from barcast.llm.arrays import columns, flatten_lists, find_run_offsets
from barcast.llm.frames import store
from barcast.llm.vantage_tree import VantageTree, is_overflow_safe

# Limits the size of the broadcast tree and of the sums collected to the driver.
MAX_COMPONENTS = 1 << 22
VECTOR_BATCH_SIZE = 2048
# Sums are split into digits of this many bits so that Spark can add arbitrary-precision integers.
DIGIT_BITS = 32
SUM_SCHEMA = "cell bigint, place int, digit bigint"
CLUSTER_SCHEMA = (
    "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
)


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` (one row of Python integers per cluster) and the materialised ``assignments``."""

    centroids: np.ndarray
    assignments: DataFrame

    def report(self) -> DataFrame:
        """Return the assignments with cluster_inertia, inertia and centroid_sha256 columns added.

        Inertia is the sum of squared distances, or null if it overflows 64 bits. The hash is computed
        over the centroid's components as comma-separated decimal integers.
        """
        inertia_expr = when(bool_and(isnotnull("distance")), try_sum("distance"))
        inertias = dict(self.assignments.groupBy("cluster").agg(inertia_expr).collect())
        total_inertia = sum(
            math.inf if inertia is None else inertia for inertia in inertias.values()
        )
        rows = [
            (
                cluster,
                inertia,
                total_inertia if total_inertia < 2**63 else None,
                _hash_centroid(self.centroids[cluster]),
            )
            for cluster, inertia in inertias.items()
        ]
        stats_df = broadcast(
            self.assignments.sparkSession.createDataFrame(rows, CLUSTER_SCHEMA)
        )
        return self.assignments.join(stats_df, "cluster").select(
            *self.assignments.columns, *stats_df.columns[1:]
        )


@dataclass(frozen=True)
class KMeansClustering:
    """Lloyd's algorithm on vectors of length ``dimensions``, with each x quantised to floor(2**scale_bits * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    """

    clusters: int = 8
    iterations: int = 10
    dimensions: int = 64
    scale_bits: int = 10
    seed: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions) < 1
            or min(self.iterations, self.scale_bits) < 0
        ):
            raise ValueError(
                "clusters and dimensions must be positive, iterations and scale_bits not negative"
            )
        if self.clusters * self.dimensions > MAX_COMPONENTS:
            raise ValueError(
                f"the centroids may have {MAX_COMPONENTS} components together"
            )

    def fit(self, embeddings: DataFrame) -> ClusteringResult:
        """Cluster (vec_id, embedding) rows. Assignments contain vec_id, cluster and squared ``distance``.

        Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped.
        Arithmetic is exact for all finite components; a distance that overflows 64 bits is null. Ties go to
        the lowest cluster id. Each centroid is updated to the floor of its cluster's mean, or left unchanged
        if the cluster is empty. Duplicate rows are all counted and can each be an initial centroid: equal
        ids are ordered by vector, and null ids sort last. The number of clusters is capped at the number
        of vectors, so empty input yields no clusters. Other columns are ignored.
        """
        vectors_df = store(self._usable(embeddings), "vectors")
        centroids = self._first_centroids(vectors_df)
        for _ in range(self.iterations):
            centroids, previous = self._moved(vectors_df, centroids), centroids
            if np.array_equal(centroids, previous):
                break
        tree = vectors_df.sparkSession.sparkContext.broadcast(
            VantageTree.build(centroids)
        )
        assignments_df = vectors_df.mapInArrow(
            partial(self._assign, tree), "vec_id bigint, cluster int, distance bigint"
        )
        return ClusteringResult(centroids, store(assignments_df, "assignments"))

    def _usable(self, embeddings: DataFrame) -> DataFrame:
        vector = col("embedding")
        if dict(embeddings.dtypes)["embedding"] != "array<float>":
            vector = vector.cast("array<double>")
        vectors_df = embeddings.select(
            col("vec_id").cast("bigint"), vector.alias("vector")
        )
        return vectors_df.filter(
            (size("vector") == self.dimensions)
            & forall("vector", lambda x: F.abs(x) < math.inf)
        )

    def _first_centroids(self, vectors_df: DataFrame) -> np.ndarray:
        seeded_hash = sha2(
            concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256
        )
        sample_df = (
            vectors_df.withColumn("draw", seeded_hash)
            .orderBy(asc_nulls_last("draw"), "vector")
            .limit(self.clusters)
        )
        initial_vectors = [row.vector for row in sample_df.collect()]
        return self._exact_integers(
            np.array(initial_vectors, np.float64).reshape(-1, self.dimensions)
        )

    def _moved(self, vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
        tree = vectors_df.sparkSession.sparkContext.broadcast(
            VantageTree.build(centroids)
        )
        partial_sums_df = vectors_df.select("vector").mapInArrow(
            partial(self._sum_clusters, tree), SUM_SCHEMA
        )
        digit_sums = (
            partial_sums_df.groupBy("cell", "place")
            .agg(F.sum("digit").alias("digit"))
            .toArrow()
        )
        tree.destroy()
        cells, places, values = columns(digit_sums, "cell", "place", "digit")
        totals = np.zeros(len(centroids) * (self.dimensions + 1), object)
        np.add.at(
            totals, cells, values.astype(object) << DIGIT_BITS * places.astype(object)
        )
        sums, counts = np.hsplit(
            totals.reshape(-1, self.dimensions + 1), [self.dimensions]
        )
        return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)

    def _sum_clusters(
        self, tree: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's matrix of per-cluster sums (counts in the last column) as (cell, place, digit) rows."""
        totals = np.zeros((len(tree.value.points), self.dimensions + 1), object)
        for _, points in self._quantised(batches):
            labels = tree.value.nearest(points)[0]
            order = np.argsort(labels)
            offsets = find_run_offsets(labels[order])
            sums = np.column_stack(
                (np.add.reduceat(points[order], offsets[:-1]), np.diff(offsets))
            )
            totals[labels[order[offsets[:-1]]]] += sums.astype(object)
        remaining = totals.ravel()
        for place in itertools.count():
            if not len(cells := np.flatnonzero(remaining)):
                return
            digits = np.sign(remaining[cells]) * (
                np.abs(remaining[cells]) % 2**DIGIT_BITS
            )
            remaining[cells] = (remaining[cells] - digits) >> DIGIT_BITS
            places = np.full(len(cells), place, np.int32)
            yield pa.record_batch(
                {"cell": cells, "place": places, "digit": digits.astype(np.int64)}
            )

    def _assign(
        self, tree: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, points in self._quantised(batches):
            labels, squared_distances = tree.value.nearest(points)
            overflows = squared_distances >= 2**63
            distances = pa.array(
                np.where(overflows, 0, squared_distances).astype(np.int64),
                mask=overflows,
            )
            yield pa.record_batch(
                {
                    "vec_id": rows["vec_id"],
                    "cluster": np.int32(labels),
                    "distance": distances,
                }
            )

    def _quantised(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield (rows, quantised vectors) batches. Overflow-prone vectors are batched separately to keep the rest fast."""
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                rows = batch.slice(start, VECTOR_BATCH_SIZE)
                values = (
                    flatten_lists(rows["vector"])[0]
                    .reshape(-1, self.dimensions)
                    .astype(np.float64)
                )
                with np.errstate(over="ignore"):
                    scaled = np.floor(np.ldexp(values, self.scale_bits))
                safe_mask = is_overflow_safe(scaled)
                if safe_mask.any():
                    yield rows.filter(safe_mask), scaled[safe_mask].astype(np.int64)
                if not safe_mask.all():
                    yield rows.filter(~safe_mask), self._exact_integers(
                        values[~safe_mask]
                    )

    def _exact_integers(self, values: np.ndarray) -> np.ndarray:
        return np.frompyfunc(
            lambda value: math.floor(Fraction(value) * 2**self.scale_bits), 1, 1
        )(values)


def _hash_centroid(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
