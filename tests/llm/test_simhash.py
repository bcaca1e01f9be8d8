import itertools
import random

import numpy as np
import pytest
import xxhash

from barcast.llm import queries
from barcast.llm.components import connected_components
from barcast.llm.simhash import covering_masks, drop_near_duplicates, simhash_groups
from tests.llm.prose import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    ordered,
    generate_text,
    min_id_per_component,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = "".join(
        chr(ord(char) + 32) if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows, max_distance: int = 4) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = min_id_per_component(
        ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return ordered(zip(ids, fingerprints, component_ids))


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = np.array(covering_masks(radius), np.int64).view(np.uint64)
    bits = [1 << position for position in range(64)]
    uncovered = np.array(
        [sum(flipped_bits) for flipped_bits in itertools.combinations(bits, radius)],
        np.uint64,
    )
    for mask in masks:
        uncovered = uncovered[uncovered & mask != 0]
    assert not len(uncovered)
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("distance", "slice_size"), [(4, 2048), (4, 3), (2, 2048)])
def test_groups_match_brute_force_reference(spark, distance, slice_size):
    texts = [
        apply_random_edits(generate_text(seed % 3, 500), seed, seed % 8)
        for seed in range(150)
    ]
    rows = [
        *enumerate([*texts, texts[0].upper(), "Two Words", "two\twords"]),
        *make_edge_case_documents(),
    ]
    actual = simhash_groups(
        make_documents_df(spark, rows), max_distance=distance, slice_size=slice_size
    ).collect()
    expected = reference_groups(rows, distance)
    assert (
        ordered(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) > 10


@pytest.mark.usefixtures("either_join")
def test_keeps_one_document_per_group(spark):
    text = generate_text(1, 900)
    rows = [
        (7, text),
        (3, text + " end"),
        (3, text + " end"),
        (5, generate_text(2, 50)),
        (9, None),
        (8, ""),
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert ordered(deduplicated_df.select("doc_id").collect()) == ordered(
        [(3,), (5,), (8,), (None,)]
    )


def test_keeps_one_row_for_group_with_only_null_ids(spark):
    text_with_id = generate_text(1, 900)
    text_without_id = generate_text(2, 900)
    rows = [
        (4, text_with_id),
        (None, text_with_id),
        (None, text_without_id),
        (None, text_without_id),
        (None, text_without_id + " "),
        (None, None),
    ]
    actual = (
        drop_near_duplicates(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert ordered(actual) == ordered(
        [(4, text_with_id), (None, text_without_id), (None, None)]
    )


@pytest.mark.usefixtures("either_join")
def test_connected_components_of_chain_and_star_graphs_with_small_partitions(spark):
    edges = [(node, node + 1) for node in range(400)] + [
        (-1, -node) for node in range(2, 300)
    ]
    edges += [(1000, 1001), (1001, 1000), (2000, 2000)]
    random.Random(0).shuffle(edges)
    roots = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=40
    ).collect()
    components = {
        frozenset(row.node for row in roots if row.root == root)
        for root in {row.root for row in roots}
    }
    assert components == {
        frozenset(range(401)),
        frozenset(range(-299, 0)),
        frozenset([1000, 1001]),
    }


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_corpus(spark, medium_dir, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(corpus)
    ]
    assert ordered(queries.simhash_duplicates(spark, medium_dir).collect()) == ordered(
        expected
    )
