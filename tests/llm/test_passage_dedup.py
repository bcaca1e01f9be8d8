import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import queries
from barcast.llm.induced_sorting import permuted_lcp, build_suffix_array
from barcast.llm.passage_dedup import PassageDedup, remove_repeated_passages
from tests.llm.prose import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    ordered,
    generate_text,
)


def reference_passage_dedup(rows, window_size: int) -> list[tuple]:
    """Return (doc_id, removed spans, retained bytes) for each row by indexing every sliding window."""
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[start : start + window_size], rank)
    results = []
    for (doc_id, text), (rank, data) in zip(rows, ranked_docs):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if min_rank_by_window[data[start : start + window_size]] < rank:
                removed_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = (
            None if text is None else bytes(itertools.compress(data, ~removed_mask))
        )
        results.append(
            (doc_id, list(zip(boundaries[::2], boundaries[1::2])), retained_bytes)
        )
    return results


def make_repetitive_documents() -> list[tuple]:
    base = generate_text("base", 400)
    boilerplate = generate_text("notice", 30)
    texts = [base, base, *(apply_random_edits(base, seed, 6) for seed in range(12))]
    texts += [
        f"{generate_text(seed, 20)} {boilerplate} {generate_text(900 + seed, seed % 9)}"
        for seed in range(1, 60)
    ]
    texts += [
        boilerplate * 3,
        "ab" * 400,
        "ba" * 70,
        "a" * 200,
        generate_text("self", 30) * 2,
    ]
    texts += [
        boilerplate.encode()[:size].decode(errors="ignore") for size in (49, 50, 51)
    ]
    # Two halves that would form a duplicate passage if matches could span document boundaries.
    texts += [base[:40], base[40:80], "é" + "q" * 49 + "é", "©" + "q" * 49 + "è"]
    return [
        *zip(range(500, -500, -7), texts),
        *make_edge_case_documents(),
        (None, base),
    ]


@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"banana"]), max_size=30
    ),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=300)
def test_suffix_array_and_lcp_match_naive_sort(chunks, repeats):
    data = b"".join(chunks) * repeats
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert permuted_lcp(text, suffix_array)[suffix_array].tolist() == expected_lcp


@pytest.mark.parametrize(
    "text",
    [generate_text(0, 3000), generate_text(1, 300) * 9, "a" * 5000 + "b" + "ab" * 3000],
    ids=len,
)
def test_batched_suffix_sort_handles_long_texts(text):
    data = text.encode()
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8)).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    assert all(
        data[left:] < data[right:] for left, right in itertools.pairwise(suffix_array)
    )


@pytest.mark.parametrize(
    "dedup",
    [
        PassageDedup(),
        PassageDedup(block_bytes=4000, shard_bytes=3000, common=3, crowded=20),
        PassageDedup(common=0, crowded=0),
        PassageDedup(min_bytes=17, common=5, crowded=40),
        PassageDedup(common=3, crowded=20, levels=1),
    ],
    ids=["defaults", "all kinds of anchor", "all crowded", "short window", "one level"],
)
def test_passage_dedup_matches_reference(spark, dedup):
    rows = make_repetitive_documents()
    actual = dedup.cut(make_documents_df(spark, rows)).collect()
    spans = [
        (row.doc_id, [tuple(span) for span in row.removed], row.kept) for row in actual
    ]
    assert ordered(spans) == ordered(reference_passage_dedup(rows, dedup.min_bytes))


def test_removal_produces_valid_utf8_and_preserves_columns(spark):
    rows = [
        (1, "é" + "q" * 49 + "é"),
        (2, "x©" + "q" * 49 + "èy"),
        (3, "é" + "q" * 49),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert ordered(cleaned_df.select("doc_id", "text").collect()) == [
        rows[0],
        (2, "xy"),
        (4, None),
        (5, ""),
    ]
    assert cleaned_df.filter("kept != 'kept' OR others != 'others'").isEmpty()


def test_texts_are_shuffled_once(spark, small_dir):
    result_df = queries.repeated_passages(spark, small_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_shuffle_size_is_bounded_for_common_phrases_between_unique_ids(spark, tmp_path):
    rng = random.Random(0)
    phrases = ["".join(rng.choices("abcdefghij klmnop", k=34)) for _ in range(8)]
    rows = [
        (
            n,
            "".join(
                f"{rng.choice(phrases)}{rng.getrandbits(64):016x}" for _ in range(22)
            ),
        )
        for n in range(5000)
    ]
    docs_df = make_documents_df(spark, rows).select("doc_id", "text")
    baseline_bytes = get_shuffle_write_bytes(spark)
    actual = PassageDedup().cut(docs_df).collect()
    assert get_shuffle_write_bytes(spark) - baseline_bytes < 4 * sum(
        len(text) for _, text in rows
    )
    spans = [
        (row.doc_id, [tuple(span) for span in row.removed], row.kept) for row in actual
    ]
    assert ordered(spans) == ordered(reference_passage_dedup(rows, 50))


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_sample_corpus(spark, medium_dir, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            corpus, reference_passage_dedup(corpus, 50)
        )
    ]
    assert ordered(queries.repeated_passages(spark, medium_dir).collect()) == ordered(
        expected
    )
