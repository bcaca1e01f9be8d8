import re
from functools import lru_cache
from pathlib import Path

import pytest

from barcast.llm import decontamination, queries
from barcast.llm.decontamination import ContaminationDetector
from barcast.runtime import shared_folder
from tests.llm.prose import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    ordered,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\W_]+",
        re.sub("([\u3041-\u3096\u4e00-\u9fff])", r" \1 ", (text or "").casefold()),
    )


@lru_cache(1024)
def shingles(text: str | None, length: int) -> set[tuple]:
    tokens = reference_tokenize(text)
    return {tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)}


def reference_matches(rows, items) -> list[tuple]:
    sized_items = [
        (item_id, text, min(5, len(reference_tokenize(text))))
        for item_id, text in set(items)
    ]
    item_ngrams = [
        (item_id, length, shingles(text, length))
        for item_id, text, length in sized_items
        if length
    ]
    containment_scores = [
        (
            doc_id,
            [
                (item_id, len(ngrams & shingles(text, length)) / len(ngrams))
                for item_id, length, ngrams in item_ngrams
            ],
        )
        for doc_id, text in rows
    ]
    return ordered(
        (doc_id, ordered(pair for pair in pairs if pair[1] >= 0.8))
        for doc_id, pairs in containment_scores
    )


def test_detects_short_and_unsegmented_items(spark):
    # These questions are synthetic test data.
    cjk_text = "请问山谷里那座没有名字的小桥是在哪一年由哪些村民合力修建起来的"
    items = [
        (1, "Who tamed the zorble?"),
        (2, cjk_text),
        (3, "Quuxification"),
        (4, "ねこの名前"),
        (5, "?!"),
    ]
    texts = [
        f"{generate_text(0, 300)} who tamed the Zorble {generate_text(1, 300)}",
        "who tamed the old zorble",
        "quuxification",
    ]
    texts += [
        f"从前有人问{cjk_text}大家都不知道",
        cjk_text[:15],
        "このねこの名前は",
        "?!",
        "quuxifications",
    ]
    rows = list(enumerate(texts))
    actual = (
        ContaminationDetector()
        .find(
            make_documents_df(spark, rows),
            make_documents_df(spark, items, ITEMS_SCHEMA),
        )
        .collect()
    )
    assert {row.doc_id: row.matches[0].item_id for row in actual if row.matches} == {
        0: 1,
        2: 3,
        3: 2,
        5: 4,
    }
    assert ordered(
        (row.doc_id, ordered(row.matches)) for row in actual
    ) == reference_matches(rows, items)


@pytest.mark.parametrize(
    "search",
    [ContaminationDetector(), ContaminationDetector(index_bytes=6000)],
    ids=["one index", "three"],
)
def test_detection_matches_brute_force_reference(spark, search):
    items = [
        (size, generate_text(f"item {size}", size))
        for size in (4, 5, 6, 9, 14, 21, 37, 60, 150, 700)
    ]
    items += [
        items[-2],
        (1, None),
        (2, ""),
        (None, generate_text("no id", 20)),
        (3, "la la la la la la la"),
    ]
    items += [(-size, generate_text(f"short {size}", size)) for size in (1, 2, 3)]
    texts = [generate_text("huge", 40_000) + " " + items[4][1], "la la la la la"]
    for size, text in items[:10]:
        tokens = words(f"item {size}", size)
        tokens_with_gap = [
            *tokens[: size // 2],
            generate_text("between", 500),
            *tokens[size // 2 :],
        ]
        variants = [
            text,
            text.upper().replace(" ", ",\n"),
            " ".join(tokens_with_gap),
            apply_random_edits(text, 1, 1),
            apply_random_edits(text, 2, 4),
        ]
        variants += [
            " ".join(tokens[: 4 + round(fraction * (size - 4))])
            for fraction in (0.5, 0.75, 0.8, 0.9)
        ]
        texts += [
            text,
            *(
                f"{generate_text(variant, len(variant) % 300)} {variant} {generate_text(size, 200)}"
                for variant in variants
            ),
        ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(spark, items, ITEMS_SCHEMA)
    expected = reference_matches(rows, items)
    assert (
        ordered(
            (row.doc_id, ordered(row.matches))
            for row in search.find(docs_df, benchmark_df).collect()
        )
        == expected
    )

    cleaned_df = search.drop(docs_df, benchmark_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert ordered(cleaned_df.select("doc_id").collect()) == ordered(
        (doc_id,) for doc_id, matches in expected if not matches
    )


def test_shared_prefix_causes_no_false_positives(spark):
    prefix = generate_text("opening", 12)
    items = [(i, f"{prefix} {generate_text(i, 20)}") for i in range(2000)]
    rows = [
        (i, f"{generate_text(9000 + i, 50)} {prefix} {generate_text(i, 3)}")
        for i in range(1, 200)
    ]
    result_df = ContaminationDetector().find(
        make_documents_df(spark, [*rows, (0, items[7][1])]),
        make_documents_df(spark, items, ITEMS_SCHEMA),
    )
    assert ordered(result_df.filter("size(matches) > 0").collect())[0][1] == [(7, 1.0)]
    assert result_df.filter("size(matches) = 0").count() == len(rows)


@pytest.mark.usefixtures("either_join")
def test_partitioned_benchmark_does_not_materialize_corpus(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    items = [(i, generate_text(f"item {i}", 20)) for i in range(6)]
    all_items_text = " ".join(text for _, text in items)
    rows = [(i, generate_text(i, 30) if i % 3 else all_items_text) for i in range(300)]
    result_df = ContaminationDetector(index_bytes=1200).find(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    assert ordered(
        (row.doc_id, ordered(row.matches)) for row in result_df.collect()
    ) == reference_matches(rows, items)
    materialized_dfs = [
        spark.read.parquet(str(path))
        for path in set(shared_dir.iterdir()) - existing_paths
    ]
    assert len(materialized_dfs) > 2 and all(
        "text" not in df.columns and df.count() <= len(items) for df in materialized_dfs
    )


def test_corpus_scan_count_is_independent_of_index_partition_count(spark):
    items = [(i, generate_text(f"item {i}", 20)) for i in range(40)]
    rows = [
        (i, f"{generate_text(i, 30)} {items[i][1] if i % 3 else ''}") for i in range(40)
    ]
    docs_df = make_documents_df(spark, rows).select("doc_id", "text")
    scan_counts = []
    for index_bytes in (10_000, 400):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches, rows_read=rows_read):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        detector = ContaminationDetector(index_bytes=index_bytes)
        actual = detector.find(
            docs_df.mapInArrow(count_rows, docs_df.schema),
            make_documents_df(spark, items, ITEMS_SCHEMA),
        ).collect()
        assert ordered(
            (row.doc_id, ordered(row.matches)) for row in actual
        ) == reference_matches(rows, items)
        scan_counts.append(rows_read.value / len(rows))
    assert scan_counts == [3, 3]


def test_saturated_filter_and_shared_prefix_do_not_affect_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", 1)
    prefix = generate_text("opening", 12)
    items = [(i, f"{prefix} {generate_text(f'item {i}', 20)}") for i in range(60)]
    rows = [
        (i, f"{generate_text(i, 40)} {prefix if i % 7 else items[i][1]}")
        for i in range(60)
    ]
    actual = (
        ContaminationDetector(index_bytes=4000)
        .find(
            make_documents_df(spark, rows),
            make_documents_df(spark, items, ITEMS_SCHEMA),
        )
        .collect()
    )
    assert ordered(
        (row.doc_id, ordered(row.matches)) for row in actual
    ) == reference_matches(rows, items)


def test_partitioned_index_handles_empty_corpus_and_items_without_tokens(spark):
    detector = ContaminationDetector(index_bytes=300)
    rows = [(i, generate_text(i, 20)) for i in range(3)]
    assert (
        detector.find(
            make_documents_df(spark, []), make_documents_df(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        detector.drop(
            make_documents_df(spark, rows),
            make_documents_df(spark, [(1, None), (2, "?!")], ITEMS_SCHEMA),
        ).count()
        == 3
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert ordered(
        ContaminationDetector()
        .find(
            make_documents_df(spark, rows), make_documents_df(spark, [], ITEMS_SCHEMA)
        )
        .collect()
    ) == [(1, [])]
    assert (
        ContaminationDetector()
        .drop(
            make_documents_df(spark, rows),
            make_documents_df(spark, [(1, None)], ITEMS_SCHEMA),
        )
        .count()
        == 1
    )
    assert (
        ContaminationDetector()
        .find(
            make_documents_df(spark, []), make_documents_df(spark, rows, ITEMS_SCHEMA)
        )
        .count()
        == 0
    )


def test_sample_corpus(spark, medium_dir, corpus):
    items = [
        tuple(item)
        for item in queries.read_input(spark, medium_dir, "benchmark").collect()
    ]
    expected = [
        (doc_id, bool(matches), sorted(item_id for item_id, _ in matches))
        for doc_id, matches in reference_matches(corpus, items)
    ]
    result_df = queries.benchmark_contamination(spark, medium_dir).drop("containment")
    assert ordered(result_df.collect()) == ordered(expected)
    assert any(row[1] for row in expected)
