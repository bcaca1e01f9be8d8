import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr

from barcast.llm import queries
from barcast.llm.line_dedup import LineDedup
from tests.llm.prose import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    generate_text,
    fetch_sql_rows,
)


def reference_line_dedup(rows, dedup: LineDedup) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    ranked_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    ranks_by_line = defaultdict(set)
    for rank, lines in ranked_docs:
        for line in lines:
            ranks_by_line[normalize(line)].add(rank)

    def should_remove(line: str, rank: float) -> bool:
        is_duplicate = (
            len(normalize(line)) >= dedup.min_chars
            and len(ranks_by_line[normalize(line)]) >= dedup.min_documents
        )
        return is_duplicate and not (
            dedup.keep_first and rank == min(ranks_by_line[normalize(line)])
        )

    return [
        (
            doc_id,
            len(lines),
            [index for index, line in enumerate(lines) if should_remove(line, rank)],
            text and "\n".join(line for line in lines if not should_remove(line, rank)),
        )
        for (doc_id, text), (rank, lines) in zip(rows, ranked_docs)
    ]


def make_documents_with_shared_lines() -> list[tuple]:
    boilerplate = "all rights reserved"
    texts = [
        f"{boilerplate}\nown line one\n{boilerplate}",
        f"\n \t{boilerplate.upper()}\r\n\n",
        boilerplate,
        f"{boilerplate}\x0b\x0c\n{boilerplate}",
    ]
    texts += [
        f"\u00a0{boilerplate}",
        f"\x1c{boilerplate}",
        boilerplate.replace(" ", "  "),
        "only here twice\nonly here twice",
    ]
    texts += [
        "Été à la PLAGE",
        "été à la plage",
        "Été à la plage",
        *["123456789\n1234567890", "🙂" * 9, "🙂" * 10] * 2,
    ]
    texts += [
        f"{generate_text(seed, 5)}\n{generate_text(seed % 4, 6)}\n{generate_text(seed % 15, 7)}"
        for seed in range(30)
    ]
    duplicate_id_rows = [
        (7, "held by one id\nfirst"),
        (7, "second\nheld by one id"),
        (8, "held by one id"),
        (8, "held by one id"),
    ]
    null_id_rows = [
        (None, boilerplate),
        (None, "only without an id"),
        (None, "x\nonly without an id"),
    ]
    return [
        *zip(range(-40, 900, 10), texts),
        *duplicate_id_rows,
        *null_id_rows,
        *make_edge_case_documents(),
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    "dedup", [LineDedup(), LineDedup(0, 3), LineDedup(keep_first=False)], ids=repr
)
def test_line_dedup_matches_reference(spark, dedup):
    rows = make_documents_with_shared_lines()
    assert ordered(dedup.cut(make_documents_df(spark, rows)).collect()) == ordered(
        reference_line_dedup(rows, dedup)
    )


def test_remove_preserves_rows_and_columns(spark):
    rows = [
        (1, "a shared line\nfirst"),
        (2, "second\nA SHARED LINE \nthird"),
        (3, "a shared line"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = LineDedup().remove(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert ordered(cleaned_df.select("doc_id", "text").collect()) == [
        rows[0],
        (2, "second\nthird"),
        (3, ""),
        (4, None),
    ]
    assert cleaned_df.where(
        "row != 'row' OR kept != 'kept' OR digest != 'digest'"
    ).isEmpty()


def test_handles_documents_with_many_lines_in_linear_time(spark):
    lines = [f"line number {i}" for i in range(200_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    text_by_id = dict(
        LineDedup()
        .remove(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert text_by_id == {1: rows[0][1], 2: "\n".join(lines[1::2])}


@pytest.mark.usefixtures("nothing_broadcast")
def test_deduplicates_line_shared_by_all_documents_without_python_udfs(spark):
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), expr("'accept all cookies\n' || id AS text")
    )
    result_df = LineDedup().cut(docs_df)
    assert [
        row.doc_id for row in result_df.where("kept != string(doc_id)").collect()
    ] == [0]
    for df in (result_df, LineDedup()._occurrences(docs_df)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            operator in plan
            for operator in ("Python", "Arrow", "Pandas", "Window", "Broadcast")
        )


def test_empty_input_and_untyped_nulls(spark):
    assert LineDedup().remove(make_documents_df(spark, [])).count() == 0
    assert ordered(
        LineDedup().cut(spark.sql("SELECT 1 AS doc_id, NULL AS text")).collect()
    ) == [(1, 1, [], None)]


def test_sample_corpus(spark, medium_dir):
    expected = fetch_sql_rows(queries.REPEATED_LINES_SQL, medium_dir)
    assert ordered(queries.repeated_lines(spark, medium_dir).collect()) == expected
    assert any(row[2] for row in expected)
