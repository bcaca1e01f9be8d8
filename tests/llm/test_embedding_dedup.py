import math

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from barcast.llm import clusters as routing
from barcast.llm import queries
from barcast.llm.clusters import Clusters
from barcast.llm.embedding_dedup import EmbeddingDedup
from barcast.llm.vamana import NONE, robust_prune
from tests.llm.prose import make_documents_df, ordered, min_id_per_component

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Return randomly oriented vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_near_duplicate_vectors() -> np.ndarray:
    """Generate random vectors, pairs above and below the threshold, chains, exact duplicates and a large cluster."""
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1500, 64)))
    near_duplicates = make_vectors_at_cosines(
        rng, base[:300], rng.uniform(0.9001, 0.93, 300)
    )
    dense_cluster = make_vectors_at_cosines(
        rng, base[[-1] * 700], rng.uniform(0.96, 0.999, 700)
    )
    parts = [
        base,
        near_duplicates,
        make_vectors_at_cosines(rng, near_duplicates[:50], 0.92),
        make_vectors_at_cosines(rng, base[300:400], 0.8999),
        base[:20],
        dense_cluster,
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize(
    "dedup",
    [
        EmbeddingDedup(),
        EmbeddingDedup(shard_size=200, overlap=1, probes=1, beam=8, audit_size=1500),
    ],
    ids=["defaults", "sliced and widened"],
)
def test_edges_have_high_recall_and_no_false_positives(spark, dedup):
    vectors = make_near_duplicate_vectors()
    adjacency = vectors @ vectors.T >= 0.9
    true_degrees = adjacency.sum(axis=1) - 1
    component_ids = np.array(
        min_id_per_component(list(range(len(vectors))), lambda a, b: adjacency[a, b])
    )
    actual = (
        dedup.groups(
            make_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
        )
        .orderBy("vec_id")
        .toPandas()
    )
    assert actual.vec_id.tolist() == list(range(len(vectors)))
    assert (actual.n_links <= true_degrees).all() and (
        component_ids[actual.component_id] == component_ids
    ).all()
    for mask in (true_degrees > 100, (true_degrees > 0) & (true_degrees <= 100)):
        assert actual.n_links[mask].sum() >= 0.9 * true_degrees[mask].sum()
    assert (
        actual.recall[0] >= dedup.min_recall
        and (actual.component_id == component_ids).mean() > 0.99
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_measures_and_meets_recall_target_when_sample_has_no_edges(spark, monkeypatch):
    monkeypatch.setattr(routing, "MAX_CENTRES", 6)
    rng = np.random.default_rng(2)
    dedup = EmbeddingDedup(shard_size=200, overlap=1, probes=1, audit_size=300)
    base = normalize_vectors(rng.normal(size=(3000, 64)))
    vectors = np.vstack([base, make_vectors_at_cosines(rng, base[:400], 0.905)])
    vectors_df = make_documents_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    # Exclude any near-duplicate pair with a member that could appear in the lowest-hash sample.
    sampled_ids = {
        row.vec_id % 3000
        for row in vectors_df.orderBy(xxhash64("embedding")).limit(500).collect()
    }
    ids = np.array(
        [
            vec_id
            for vec_id in range(3400)
            if vec_id % 3000 >= 400 or vec_id % 3000 not in sampled_ids
        ]
    )
    actual = (
        dedup.groups(vectors_df.where(col("vec_id").isin(ids.tolist())))
        .orderBy("vec_id")
        .toPandas()
    )
    is_paired = ids % 3000 < 400
    assert is_paired.sum() > 500 and actual.recall[0] >= dedup.min_recall
    assert (
        actual.n_links <= is_paired
    ).all() and actual.n_links.sum() >= 0.93 * is_paired.sum()
    assert (actual.component_id == np.where(actual.n_links, ids % 3000, ids)).all()


@pytest.mark.usefixtures("either_join")
def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors, 100))
    rows += [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1e300, 1e299]),
        (3, [1e-300, -0.0]),
        (6, [-1.0, 0.0]),
    ]
    rows += [
        (7, [1.0, 0.0, 0.0]),
        (8, [2.0, 0.1, 0.0]),
        (None, [0.0, 1.0]),
        (9, [0.0, 2.0]),
        (None, None),
    ]
    actual = (
        EmbeddingDedup()
        .groups(make_documents_df(spark, rows, SCHEMA))
        .drop("recall")
        .collect()
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 108), 6)]
    expected += [
        (5, 3, 3, False),
        (5, 3, 3, False),
        (4, 3, 3, False),
        (3, 3, 3, True),
        (7, 1, 7, True),
    ]
    expected += [
        (8, 1, 7, False),
        (None, 1, 9, False),
        (9, 1, 9, True),
        (None, 0, None, False),
    ]
    assert ordered(actual) == ordered(expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["none", "one"])
def test_empty_or_single_vector_input(spark, rows):
    actual = EmbeddingDedup().groups(make_documents_df(spark, rows, SCHEMA)).collect()
    assert ordered(actual) == [(1, 0, 1, True, 1.0)] * len(rows)


def test_robust_prune_drops_occluded_candidate_unless_alpha_is_large():
    angles = np.radians([0, 10, 25, -40])
    points = np.column_stack((np.cos(angles), np.sin(angles)))
    candidates = np.array([[3, 2, 1, 0, 1, NONE]])
    assert robust_prune(points, np.array([0]), candidates, 3, 1.2).tolist() == [
        [1, 3, NONE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 3, 2.0).tolist() == [
        [1, 2, 3]
    ]


def test_fits_many_clusters_with_few_centroids():
    rng = np.random.default_rng(0)
    points = normalize_vectors(rng.normal(size=(3000, 16)))
    clusters = Clusters.fit(points, 900)
    assert len(clusters) >= 900 and sum(map(len, clusters.levels)) <= 62
    assigned = clusters.nearest(points, 2)
    probed = clusters.nearest(make_vectors_at_cosines(rng, points, 0.99), 4)
    assert (assigned[:, :, None] == probed[:, None]).any(axis=(1, 2)).mean() > 0.95


def test_sample_embeddings(spark, medium_dir):
    embeddings_pdf = (
        queries.read_input(spark, medium_dir, "embeddings").orderBy("vec_id").toPandas()
    )
    vectors = normalize_vectors(np.vstack(embeddings_pdf.embedding).astype(np.float64))
    actual = (
        queries.embedding_duplicates(spark, medium_dir).orderBy("vec_id").toPandas()
    )
    assert (
        actual.n_links.tolist()
        == ((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()
    )
