import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barcast.llm import phrase_counts, queries
from barcast.llm.collocations import CollocationMiner
from barcast.llm.phrase_counts import EXTEND, PhraseCounter, PrefixPlan
from tests.llm.prose import (
    make_documents_df,
    make_edge_case_documents,
    ordered,
    fetch_sql_rows,
)

SCHEMA = "doc_id bigint, text string, lang string"


def reference_counts(rows, counter: PhraseCounter) -> dict[tuple, int]:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for stop in range(
                    start, min(start + counter.max_words, len(words)) + 1
                ):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= counter.min_count}


def reference_top_collocations(
    rows, miner: CollocationMiner, per_language: int
) -> list[tuple]:
    counts = reference_counts(rows, miner.counter)
    subsumed = set()
    scored = {}
    for (lang, words), count in counts.items():
        subphrases = {
            words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
        } - {words}
        subsumed |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= miner.absorbed_percent * counts[lang, subphrase]
        }
    for (lang, words), freq in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            total, splits = counts[lang, ()], [
                (words[:i], words[i:]) for i in range(1, len(words))
            ]
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in splits
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * freq * total // (pair[0] * pair[1]),
            )
            scored.setdefault(lang, []).append(
                (
                    " ".join(words),
                    freq,
                    left,
                    right,
                    total,
                    1000 * freq * total // (left * right),
                )
            )
    for candidates in scored.values():
        candidates.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return ordered(
        (lang, rank, *row)
        for lang in scored
        for rank, row in enumerate(scored[lang][:per_language], 1)
    )


def make_collocation_documents() -> list[tuple]:
    rng = random.Random(0)
    phrases = ["the"] * 8 + [
        "Of",
        "of the",
        "new YORK",
        "É",
        "é",
        "a\x00b",
        "x y",
        "🙂 ～",
        "～ 🙂",
    ]
    phrases += [
        "one two three four five six seven",
        "same-beginning-1-same-ending",
        "same-beginning-2-same-ending",
    ]
    separators = [" "] * 24 + ["  ", "\t", *".,;:!?\n\x0b\x0c\r", " . "]
    texts = [
        "".join(rng.choice(phrases) + rng.choice(separators) for _ in range(40)).strip()
        for _ in range(240)
    ]
    rows = [
        *enumerate([*texts, "la " * 3000, "la. " * 2000]),
        *make_edge_case_documents(),
    ]
    return [
        (*row, ["en", "en", None, "und", "", "de"][index % 6])
        for index, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "counter",
    [
        PhraseCounter(5, 3),
        PhraseCounter(5, 3, 200_000),
        PhraseCounter(2, 1, 100_000),
        PhraseCounter(1, 9, 100_000),
    ],
    ids=["one level", "extended and salted", "every pair", "words"],
)
def test_phrase_counts_match_reference(spark, counter, monkeypatch):
    monkeypatch.setattr(phrase_counts, "SUFFIXES_AT_ONCE", 7001)
    rows = make_collocation_documents()
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in reference_counts(rows, counter).items()
    ]
    assert ordered(
        counter.counts(make_documents_df(spark, rows, SCHEMA)).collect()
    ) == ordered(expected)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(("percent", "per_language"), [(100, 2000), (60, 15)])
def test_top_collocations_match_reference(spark, percent, per_language):
    rows = make_collocation_documents()
    miner = CollocationMiner(PhraseCounter(min_count=4), percent)
    actual_df = miner.top(make_documents_df(spark, rows, SCHEMA), per_language)
    assert ordered(actual_df.collect()) == reference_top_collocations(
        rows, miner, per_language
    )


def test_prefix_groups_stay_within_size_budget():
    sizes = np.random.default_rng(0).zipf(1.5, 5000)
    plan = PrefixPlan(len(sizes)).with_level(sizes, budget=1000, capacity=1000)
    (groups,) = plan.levels
    assert ((groups == EXTEND) == (sizes > 1000)).all() and plan.spare > 0
    group_sizes = np.bincount(groups[groups != EXTEND], sizes[groups != EXTEND])
    assert (
        len(group_sizes) == plan.placed
        and group_sizes.max() <= 1000
        and group_sizes.mean() > 500
    )


def test_skewed_phrase_is_salted_across_groups(spark, monkeypatch):
    def read_subtrees_with_group_id(counter, plan, group_table):
        nodes = read_subtrees(counter, plan, group_table)
        return nodes.set_column(
            0, "lang", [[str(group_table["group"][0])] * len(nodes)]
        )

    read_subtrees = PhraseCounter._read_subtrees
    monkeypatch.setattr(PhraseCounter, "_read_subtrees", read_subtrees_with_group_id)
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'buy now' AS text", "'en' AS lang"
    )
    partial_counts_df = (
        PhraseCounter(2, 1, 200_000).counts(docs_df).filter("phrase = 'buy now'")
    )
    total_count, max_count = partial_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_count == 6000 and max_count < 600


def test_products_beyond_64_bits_are_exact_and_ties_use_first_split(spark):
    total, freq = 9 * 10**15 + 7, 10**14 + 3
    counts = {
        "": total,
        "x": 3 * freq + 1,
        "y": 7 * freq,
        "z": 3 * freq + 2,
        "x y": 2 * freq + 1,
        "y z": 2 * freq,
        "x y z": freq,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, words int, count bigint"
    )
    expected = [
        (
            "en",
            phrase,
            counts[phrase],
            counts[phrase[0]],
            counts[phrase[2:]],
            total,
            score,
        )
        for phrase in ("x y", "y z", "x y z")
        for score in [
            1000 * counts[phrase] * total // (counts[phrase[0]] * counts[phrase[2:]])
        ]
    ]
    assert ordered(CollocationMiner().score_counts(counts_df).collect()) == ordered(
        expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None, None), (1, " .", "en")], [(1, "too rare", "en")]],
    ids=len,
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert CollocationMiner().top(make_documents_df(spark, rows, SCHEMA)).count() == 0


def test_sample_corpus_collocations_match_sql(spark, medium_dir):
    expected = fetch_sql_rows(queries.PHRASE_COLLOCATIONS_SQL, medium_dir)
    assert (
        expected
        and ordered(queries.phrase_collocations(spark, medium_dir).collect())
        == expected
    )
