import functools
import itertools
import random
import zlib
from collections import Counter

import pytest

from barcast.llm import queries
from barcast.llm.sharding import assign_shards
from tests.llm.prose import make_documents_df, make_edge_case_documents, ordered


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Minimize the largest shard size over all contiguous partitionings using dynamic programming."""
    prefix_sums = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def min_capacity(count: int, num_parts: int) -> int:
        if num_parts == 1:
            return prefix_sums[count]
        return min(
            max(
                min_capacity(split, num_parts - 1),
                prefix_sums[count] - prefix_sums[split],
            )
            for split in range(count + 1)
        )

    return min_capacity(len(sizes), num_shards)


def assert_valid_layout(assignments, rows, num_shards: int) -> Counter:
    """Assert each row is assigned once, identical texts share a shard and slots are contiguous. Return shard sizes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert ordered(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == ordered(expected)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in encoded_docs}
    )
    shard_sizes = Counter()
    for shard in {row.shard for row in assignments}:
        shard_rows = [row for row in assignments if row.shard == shard]
        assert shard in range(num_shards) and sorted(
            row.slot for row in shard_rows
        ) == list(range(len(shard_rows)))
        shard_sizes[shard] = sum(row.size for row in shard_rows)
    return shard_sizes


def get_group_sizes(rows) -> list[int]:
    sizes = Counter()
    for _, text in sorted(rows):
        sizes[text] += len(text.encode()) + 1
    return list(sizes.values())


@pytest.mark.parametrize(
    ("shards", "cells"), [(1, 8192), (8, 8192), (5, 4), (8, 16), (300, 8192)]
)
def test_contiguous_partitioning_minimizes_max_shard_size(spark, shards, cells):
    rng = random.Random(shards)
    texts = [
        f"{i} " + "x" * rng.choice([0, 3, 3, 40, 900])
        for i in range(60 if shards > 8 else 150)
    ]
    rows = list(enumerate(rng.choices(texts, k=250)))
    assignments = assign_shards(make_documents_df(spark, rows), shards, cells).collect()
    group_sizes = get_group_sizes(rows)
    assert max(
        assert_valid_layout(assignments, rows, shards).values()
    ) == min_shard_capacity(group_sizes, min(shards, len(group_sizes)))
    texts_in_shard_order = [
        rows[row.doc_id][1]
        for row in sorted(assignments, key=lambda row: (row.shard, row.slot))
    ]
    assert [text for text, _ in itertools.groupby(texts_in_shard_order)] == list(
        dict.fromkeys(text for _, text in rows)
    )


def test_skewed_group_is_not_split_and_other_shards_are_balanced(spark):
    rows = [(i, "same" if i % 3 == 0 else f"{i:04d}") for i in range(3000)]
    shard_sizes = assert_valid_layout(
        assign_shards(make_documents_df(spark, rows), 8).collect(), rows, 8
    )
    assert [shard_sizes[shard] for shard in range(8)] == [5000, *[1430] * 6, 1420]


@pytest.mark.parametrize("cells", [8192, 8])
def test_oversized_middle_groups_do_not_cause_empty_shards(spark, cells):
    rows = [
        (i, f"{i:09d}" + "x" * {100: 9990, 301: 1990}.get(i, 0)) for i in range(602)
    ]
    shard_sizes = assert_valid_layout(
        assign_shards(make_documents_df(spark, rows), 8, cells).collect(), rows, 8
    )
    assert [shard_sizes[shard] for shard in range(8)] == [
        1000,
        10_000,
        1000,
        1000,
        2000,
        1000,
        1000,
        1000,
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "one", "none"]
)
def test_edge_case_rows(spark, rows):
    assert_valid_layout(
        assign_shards(make_documents_df(spark, rows), 8).collect(), rows, 8
    )


def test_sample_corpus(spark, medium_dir, corpus):
    assignments_df = queries.document_shards(spark, medium_dir)
    assert (
        "Python" not in assignments_df._jdf.queryExecution().executedPlan().toString()
    )
    assignments = assignments_df.collect()
    assert max(
        assert_valid_layout(assignments, corpus, 8).values()
    ) == min_shard_capacity(get_group_sizes(corpus), 8)
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
