import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, rand

from barcast.llm import examples, language, queries, toxicity
from barcast.llm.examples import Counts, TrainingExamples, sample_examples
from barcast.llm.language import LanguageModel, build_codebook, fit_language_model
from barcast.llm.toxicity import drop_toxic, fit_severity_model
from tests.llm.prose import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
GRADES_SCHEMA = "doc_id bigint, grade int"
# Synthetic insults, keyed by severity grade.
INSULTS_BY_GRADE = {0: [], 1: ["grumpish"], 2: ["snarkwit"], 5: ["vexlord"]}


def make_language_syllables(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouklmnprstéßж", k=rng.randint(2, 3))) for _ in range(25)
    ]


def make_toxic_text(seed: int, grade: int) -> str:
    tokens = words(seed, 20 + seed % 200) + INSULTS_BY_GRADE[grade] * 2
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


@pytest.mark.parametrize(
    ("classes", "least"), [(2, 1), (3, 2), (4, 4), (6, 16), (9, 13), (100, 15)]
)
def test_codebook_meets_minimum_hamming_distance(classes, least):
    codebook = build_codebook(classes)
    assert (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(classes, 1)
    ].min() >= least
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decoding_corrects_single_bit_errors_and_applies_bit_weights():
    codebook = build_codebook(4)
    model = LanguageModel(
        list("abcd"), codebook, np.full(codebook.shape, 1 / 7), np.zeros((0, 7))
    )
    for flip_mask in 1 - 2 * np.eye(7):
        assert model.decode(2 * codebook * flip_mask).argmax(axis=1).tolist() == [
            0,
            1,
            2,
            3,
        ]
    differing_bits = np.flatnonzero(codebook[0] != codebook[1])
    equidistant = np.where(
        np.isin(np.arange(7), differing_bits[:2]), codebook[0], codebook[1]
    )[None]
    assert model.decode(equidistant)[0, 0] == pytest.approx(
        model.decode(equidistant)[0, 1]
    )
    model.trust[1] = (equidistant[0] == codebook[1]) / 5
    assert model.decode(equidistant).argmax() == 1


def test_identifies_nine_languages_and_flags_mixed_text_as_ambiguous(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 60, make_language_syllables(doc_id % 9)),
            f"l{doc_id % 9}",
        )
        for doc_id in range(900)
    ]
    docs_df = make_documents_df(spark, rows, LABELLED_SCHEMA)
    model = fit_language_model(docs_df.filter("doc_id < 600"), max_examples=450)
    held_out = (
        docs_df.filter("doc_id >= 600")
        .select("lang", model.identify().alias("found"))
        .collect()
    )
    assert (
        np.mean(
            [row.found.lang == row.lang and not row.found.ambiguous for row in held_out]
        )
        > 0.97
    )
    mixed_rows = [
        (doc_id, f"{rows[doc_id][1]} {rows[doc_id + 1][1]}")
        for doc_id in range(600, 700)
    ]
    assert (
        make_documents_df(spark, mixed_rows)
        .filter(model.identify()["ambiguous"])
        .count()
        > 80
    )


@pytest.mark.parametrize("languages", [[], [None], ["xx"], ["xx", "yy", None]])
def test_language_identification_handles_edge_case_documents(spark, languages):
    rows = [(*row, lang) for row in make_edge_case_documents() for lang in languages]
    model = fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))
    for text, prediction in (
        make_documents_df(spark, make_edge_case_documents())
        .select("text", model.identify())
        .collect()
    ):
        is_identifiable = any(languages) and any(char.isalpha() for char in text or "")
        assert prediction.lang in (
            set(languages) - {None} if is_identifiable else {"und"}
        )
        assert (
            0 < prediction.score <= 1
            if is_identifiable
            else prediction.score == 0 and prediction.ambiguous
        )


def reference_ngram_hash(ngram: str) -> int:
    value = 0
    for char in ngram:
        value ^= ord(char)
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * multiplier % 2**64
    return value % language.NUM_FEATURES


def test_language_scores_match_reference_decoding(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 30, make_language_syllables(doc_id % 4)),
            f"l{doc_id % 4}",
        )
        for doc_id in range(80)
    ]
    model = fit_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))
    texts = [
        f"{generate_text(n, n % 7, make_language_syllables(n % 4))}, {generate_text(n, 3, make_language_syllables(n % 3)).title()} 7"
        for n in range(30)
    ]
    for text, prediction in (
        make_documents_df(spark, list(enumerate(texts)))
        .select("text", model.identify())
        .collect()
    ):
        padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = [
            word[i : i + size]
            for word in padded
            for size in (1, 2, 3, 4)
            for i in range(len(word) - size + 1)
        ]
        margins = sum(
            model.weights[reference_ngram_hash(ngram)].astype(float) for ngram in ngrams
        ) / math.sqrt(len(ngrams))
        inverse_losses = [
            1 / sum(bit_weights * np.exp(-codeword * margins))
            for codeword, bit_weights in zip(model.code, model.trust)
        ]
        *_, (runner_up_score, runner_up), (best_score, lang) = sorted(
            zip(np.divide(inverse_losses, sum(inverse_losses)), model.languages)
        )
        assert prediction == (
            lang,
            pytest.approx(best_score, abs=1e-5),
            runner_up,
            best_score - runner_up_score < 0.5,
        )
    assert make_documents_df(spark, []).select(model.identify()).collect() == []


def test_ties_resolve_to_first_language_and_lower_grade(spark):
    codebook = build_codebook(3)
    language_model = LanguageModel(
        list("abc"),
        codebook,
        np.full(codebook.shape, 1 / 3),
        np.zeros((language.NUM_FEATURES, 3), "f"),
    )
    severity_model = toxicity.SeverityModel(np.array([0, 1]), np.zeros(1), {})
    lang_pred, severity_pred = (
        make_documents_df(spark, [(1, "any words")])
        .select(language_model.identify(), severity_model.score())
        .first()
    )
    assert (lang_pred.lang, lang_pred.runner_up, lang_pred.ambiguous) == (
        "a",
        "b",
        True,
    )
    assert severity_pred == (0.5, 0, [0.5, 0.5], False)


def test_held_out_language_accuracy_on_sample_corpus(spark, medium_dir):
    labels_df = queries.read_input(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(predictions) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.97
    )


def test_sampling_is_bounded_balanced_and_order_independent(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 30) AS label"
    )

    def extract_id_features(texts):
        return np.array([int(text) for text in texts.to_pylist()]), np.arange(
            len(texts) + 1
        )

    sample, shuffled_sample = (
        sample_examples(df, df, extract_id_features, 100)
        for df in (docs_df, docs_df.orderBy(rand(1)))
    )
    assert np.bincount(sample.targets).tolist() == [
        50,
        30,
    ] and sample.class_sizes.tolist() == [2970, 30]
    assert sample.matrix.features.tolist() == shuffled_sample.matrix.features.tolist()


def test_chunking_long_texts_does_not_change_fitted_weights(spark, monkeypatch):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 300) + ", é.", f"l{doc_id % 2}")
            for doc_id in range(6)
        ],
        LABELLED_SCHEMA,
    )
    baseline_model = fit_language_model(docs_df)
    monkeypatch.setattr(examples, "FEATURE_BATCH_BYTES", 100)
    assert np.array_equal(fit_language_model(docs_df).weights, baseline_model.weights)


def reference_probabilities(model: toxicity.SeverityModel, text: str) -> np.ndarray:
    stems = [
        word[:size] + "-"
        for word in text.split()
        for size in (4, 5)
        if size <= len(word)
    ]
    counts = Counter(
        zlib.crc32(term.encode()) % toxicity.FEATURES
        for term in [*text.split(), *stems]
    )
    score = sum(
        model.weights.get(feature, 0) * (1 + math.log(count))
        for feature, count in counts.items()
    )
    return np.diff(
        [
            0,
            *(1 / (1 + math.exp(score - threshold)) for threshold in model.thresholds),
            1,
        ]
    )


def test_loss_matches_reference_and_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(toxicity, "MIN_EVIDENCE", 0)
    rng = np.random.default_rng(0)
    targets = np.arange(40) % 4
    feature_ids = rng.integers(0, 6, (40, 5))
    params = rng.uniform(0.1, 1, 6 + 3)
    matrix = Counts.of(feature_ids.ravel(), 5 * np.arange(41))
    objective = toxicity._NegativeLogLikelihood(
        TrainingExamples([0, 1, 2, 3], np.array([70, 10, 10, 10]), targets, matrix)
    )
    loss, gradient = objective(params)

    scores = [
        sum(params[feature] * (1 + math.log(n)) for feature, n in Counter(row).items())
        for row in feature_ids
    ]
    probabilities = [
        np.diff([0, *(1 / (1 + np.exp(score - np.cumsum(params[6:])))), 1])
        for score in scores
    ]
    class_weights = [2.8, 0.4, 0.4, 0.4]
    assert loss == pytest.approx(
        -sum(
            class_weights[grade] * math.log(probs[grade])
            for probs, grade in zip(probabilities, targets)
        )
    )
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, rel=1e-5)


def test_severity_model_learns_large_insult_vocabulary(spark):
    rng = random.Random(0)
    # Use random strings as synthetic insults.
    insults = ["".join(rng.choices("bcdfgjqwxyzvtr", k=7)) for _ in range(3000)]
    texts = [
        " ".join([generate_text(n, 20), *rng.choices(insults, k=16 * (n % 2))])
        for n in range(6000)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(6000)], GRADES_SCHEMA)
    model = fit_severity_model(
        make_documents_df(spark, list(enumerate(texts))), labels_df
    )
    assert len(model.weights) > 4096
    held_out = [
        (n, " ".join([generate_text(-n, 20), *rng.choices(insults, k=16 * (n % 2))]))
        for n in range(1, 401)
    ]
    retained_labels = [
        row.doc_id % 2
        for row in drop_toxic(make_documents_df(spark, held_out), model).collect()
    ]
    assert retained_labels.count(0) == 200 and retained_labels.count(1) <= 10


def test_ordinal_model_predicts_four_grades_with_ordered_thresholds(spark):
    grades = [(doc_id, [0, 0, 0, 1, 2, 5][doc_id % 6]) for doc_id in range(900)]
    docs_df = make_documents_df(
        spark, [(doc_id, make_toxic_text(doc_id, grade)) for doc_id, grade in grades]
    )
    model = fit_severity_model(
        docs_df, spark.createDataFrame(grades[:600], GRADES_SCHEMA)
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    predictions = dict(
        docs_df.filter("doc_id >= 600")
        .select("doc_id", model.score(toxic_from=2))
        .collect()
    )
    for doc_id, grade in grades[600:]:
        prediction = predictions[doc_id]
        assert (prediction.grade, prediction.toxic) == (grade, grade >= 2)
        assert sum(prediction.probabilities) == pytest.approx(1)
        assert prediction.expected_severity == pytest.approx(
            np.dot(prediction.probabilities, [0, 1, 2, 5])
        )
        assert prediction.expected_severity == pytest.approx(grade, abs=0.3)
        assert prediction.probabilities == pytest.approx(
            reference_probabilities(model, make_toxic_text(doc_id, grade))
        )

    edge_case_df = make_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            (1, "VEXLORDS, vexlord!"),
            (2, generate_text(2, 30_000) + " snarkwit" * 2),
        ],
    )
    filtered_df = drop_toxic(edge_case_df, model)
    assert filtered_df.dtypes == edge_case_df.dtypes
    assert (
        filtered_df.count() == len(make_edge_case_documents())
        and filtered_df.filter("doc_id < 9").isEmpty()
    )


@pytest.mark.parametrize(
    ("grades", "expected"), [([], 0), ([None], 0), ([3, 3], 3), ([0, 1], 0.5)]
)
def test_severity_with_missing_or_uninformative_labels(spark, grades, expected):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    labels_df = make_documents_df(
        spark,
        [
            (doc_id, grade)
            for doc_id, _ in make_edge_case_documents()
            for grade in grades
        ],
        GRADES_SCHEMA,
    )
    scores = docs_df.select(
        fit_severity_model(docs_df, labels_df).score()["expected_severity"]
    ).collect()
    assert [row[0] for row in scores] == pytest.approx(
        [expected] * len(make_edge_case_documents()), abs=0.01
    )


def test_held_out_toxicity_detection_rates_on_sample_corpus(spark, large_dir):
    docs_df, labels_df = (
        queries.read_input(spark, large_dir, table) for table in ("documents", "labels")
    )
    model = fit_severity_model(
        docs_df, labels_df.filter("doc_id % 3 != 0"), grade="toxic"
    )
    scored_df = docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").select(
        "toxic", model.score()["toxic"].alias("found")
    )
    positive_rates = dict(
        scored_df.groupBy("toxic").agg(avg(col("found").cast("int"))).collect()
    )
    # The labels are noisy: 1 in 18 documents labelled toxic contains no insult.
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.005


def test_every_sample_document_is_scored(spark, medium_dir, corpus):
    scored_df = queries.document_toxicity(spark, medium_dir)
    labels_df = queries.read_input(spark, medium_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 AS label"
    )
    rows = scored_df.join(labels_df, "doc_id", "left").collect()
    assert len(rows) == len(corpus)
    assert (
        np.mean([row.toxic == row.label for row in rows if row.label is not None])
        > 0.98
    )
