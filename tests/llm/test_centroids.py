import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import queries, vantage_tree
from barcast.llm.centroids import KMeansClustering
from barcast.llm.vantage_tree import VantageTree
from tests.llm.prose import make_documents_df, ordered

SCHEMA = "vec_id bigint, embedding array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_nearest_centroid(vector, centroids) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_clusters(rows, model: KMeansClustering) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(Fraction(x) * 2**model.scale_bits) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == model.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_sorted = sorted(
        ("~" if vec_id is None else sha256(f"{model.seed}:{vec_id}"), vector)
        for vec_id, vector in quantized
    )
    centroids = [vector for _, vector in hash_sorted[: model.clusters]]
    for _ in range(model.iterations):
        labels = [
            reference_nearest_centroid(vector, centroids)[1] for _, vector in quantized
        ]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        reference_nearest_centroid(vector, centroids) for _, vector in quantized
    ]
    inertias = [
        sum(distance for distance, label in assignments if label == cluster_id)
        for cluster_id in range(len(centroids))
    ]
    return ordered(
        (
            vec_id,
            label,
            *(
                value if value < 2**63 else None
                for value in (distance, inertias[label], sum(inertias))
            ),
            sha256(",".join(map(str, centroids[label]))),
        )
        for (vec_id, _), (distance, label) in zip(quantized, assignments)
    )


def assert_matches_reference(spark, rows, model: KMeansClustering) -> None:
    assert ordered(
        model.fit(make_documents_df(spark, rows, SCHEMA)).report().collect()
    ) == reference_clusters(rows, model)


GRID_VECTORS = st.lists(
    st.lists(st.integers(-4, 4), min_size=2, max_size=2), min_size=1, max_size=40
)


@given(
    GRID_VECTORS,
    GRID_VECTORS,
    st.integers(1, 4),
    st.sampled_from([1, 7, 2**27 - 1, 10**200]),
)
@settings(deadline=None, max_examples=400)
def test_vantage_tree_matches_brute_force_with_ties(
    points, query_points, leaf_size, scale
):
    points, query_points = (
        np.array(rows, object) * scale for rows in (points, query_points)
    )
    actual = VantageTree.build(points, leaf_size).nearest(
        query_points if scale > 2**63 else query_points.astype(np.int64)
    )
    assert list(zip(*actual[::-1])) == [
        reference_nearest_centroid(vector, points) for vector in query_points
    ]


def test_vantage_tree_prunes_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(0)
    points, query_points = rng.integers(-(10**6), 10**6, (2, 2000, 3))
    tree = VantageTree.build(points)
    batch_sizes = []
    distance_fn = vantage_tree._squared_distances
    monkeypatch.setattr(
        vantage_tree,
        "_squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or distance_fn(a, b),
    )
    assert (
        tree.nearest(query_points)[0]
        == ((query_points[:, None] - points) ** 2).sum(axis=2).argmin(axis=1)
    ).all()
    assert sum(batch_sizes) < 0.02 * len(points) * len(query_points)


@pytest.mark.parametrize(
    "model",
    [KMeansClustering(dimensions=4), KMeansClustering(60, 3, 4, 0, 1)],
    ids=repr,
)
def test_clusters_match_reference_kmeans(spark, model):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(400, 4)).tolist(), -50))
    invalid_vectors = [
        None,
        [],
        [1.0] * 3,
        [1.0] * 5,
        *([value, 0.0, 0.0, 0.0] for value in (None, math.nan, -math.inf)),
    ]
    rows += [
        *rows[:100],
        (3, [-0.0, -1e-300, 0.0, 5e-324]),
        (None, [1.0] * 4),
        *enumerate(invalid_vectors, 1000),
    ]
    assert_matches_reference(spark, rows, model)


@pytest.mark.parametrize("size", [3e5, 4e6, 3e38, 1.7e308])
def test_clustering_is_exact_for_large_magnitudes(spark, size):
    vectors = [
        [size, -size],
        [size, -size],
        [-size, 1.0],
        [size / 3, 0.5],
        *([x, -x] for x in (0.1, 0.7, 2.0, 5.0)),
    ]
    assert_matches_reference(spark, list(enumerate(vectors)), KMeansClustering(3, 4, 2))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(None, [2.0]), (1, [4.0]), (1, [3.0])],
        [(vec_id, [0.5]) for vec_id in range(12)],
    ],
    ids=["no rows", "no vector", "fewer than clusters", "all equal"],
)
def test_handles_fewer_distinct_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, KMeansClustering(dimensions=1))


def test_sample_embedding_clusters_match_reference(spark, medium_dir):
    rows = (
        queries.read_input(spark, medium_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = reference_clusters(
        rows,
        KMeansClustering(
            clusters=8, iterations=10, dimensions=64, scale_bits=10, seed=3
        ),
    )
    assert ordered(queries.embedding_clusters(spark, medium_dir).collect()) == expected
