"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

All grades share one weight per feature: P(grade > k) = sigmoid(weights . x - thresholds[k]).
Features are hashed words and word stems. An elastic-net penalty keeps only the informative ones,
so a long benign text does not accumulate a high score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from barcast.llm.arrays import row_sums, rebatch_by_size
from barcast.llm.examples import Counts, TrainingExamples, sample_examples
from barcast.llm.frames import text_bytes
from barcast.llm.words import CachedWordMapper, cache_per_worker, split_casefolded_words

VERDICT = "struct<expected_severity: double, grade: int, probabilities: array<double>, toxic: boolean>"
FEATURES = 1 << 22
STEM_LETTERS = (4, 5)
# Minimum z-score of a feature's association with the grade for it to be included in the fit.
MIN_EVIDENCE = 3.0
ITERATIONS = 400
LASSO, RIDGE = 0.1, 0.1


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: ascending ``grades``, a threshold between each adjacent pair, and non-zero ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: dict[int, float]

    def score(self, text: str = "text", toxic_from: int = 1) -> Column:
        """Score each full text, returning expected_severity, the most likely grade, per-grade probabilities
        and ``toxic``, which is true if P(grade >= ``toxic_from``) exceeds 0.5.

        A text with no weighted features, including null or empty text, is scored by the thresholds alone.
        Ties resolve to the lower grade. A model trained on a single grade always predicts it, and one
        trained on no examples predicts grade 0. No other column is read, so identical texts score the same.
        """
        feature_index = {feature: index for index, feature in enumerate(self.weights)}

        def lookup_feature_indices(words: list[str]) -> list[list[int]]:
            return [
                [
                    feature_index[feature]
                    for feature in features
                    if feature in feature_index
                ]
                for features in _hash_word_features(words)
            ]

        get_featurizer = cache_per_worker(
            lambda: CachedWordMapper(lookup_feature_indices, pa.int32())
        )

        @arrow_udf(VERDICT)
        def severity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            featurize = get_featurizer()
            weights = np.array(list(self.weights.values()))
            for texts in rebatch_by_size(batches):
                matrix = Counts.of(*featurize(texts))
                scores = row_sums(
                    weights[matrix.features] * _sublinear_tf(matrix.counts),
                    matrix.bounds,
                )
                yield self._verdicts(scores, toxic_from)

        return severity(text_bytes(text))

    def _verdicts(self, scores: np.ndarray, toxic_from: int) -> pa.Array:
        probabilities = np.diff(
            _sigmoid(_pad_thresholds(self.thresholds) - scores[:, None])
        )
        fields = {
            "expected_severity": probabilities @ self.grades,
            "grade": self.grades[probabilities.argmax(axis=1)].astype(np.int32),
            "probabilities": pa.array(list(probabilities), pa.list_(pa.float64())),
            "toxic": probabilities @ (self.grades >= toxic_from) > 0.5,
        }
        return pa.record_batch(fields).to_struct_array()


def fit_severity_model(
    docs: DataFrame, labels: DataFrame, grade: str = "grade", max_examples: int = 6000
) -> SeverityModel:
    """Fit a severity model on the full texts of at most ``max_examples`` labelled documents.

    ``labels`` has doc_id and an integer ``grade`` column with any number of ordinal values. Sampling is
    stratified with an equal quota per grade, then reweighted to the true class distribution. Labels that
    are null or have no text containing words are skipped, and duplicate labels count once in the sample.
    Other columns are ignored.
    """
    grade_labels = labels.select("doc_id", col(grade).cast("int").alias("label"))
    examples = sample_examples(docs, grade_labels, _featurize_texts, max_examples)
    if len(examples.classes) < 2:
        return SeverityModel(np.array(examples.classes or [0]), np.zeros(0), {})
    objective = _NegativeLogLikelihood(examples)
    weights, gaps = np.split(_minimize(objective), [len(objective.features)])
    is_nonzero = weights != 0
    sparse_weights = dict(
        zip(objective.features[is_nonzero].tolist(), weights[is_nonzero].tolist())
    )
    return SeverityModel(np.array(examples.classes), np.cumsum(gaps), sparse_weights)


def drop_toxic(docs: DataFrame, model: SeverityModel, toxic_from: int = 1) -> DataFrame:
    """Filter out the rows that ``model`` classifies as toxic, keeping all columns. Empty input returns no rows."""
    return docs.filter(~model.score("text", toxic_from)["toxic"])


class _NegativeLogLikelihood:
    """Weighted negative log-likelihood, parameterized by the feature weights followed by the threshold gaps.

    The first gap is the first threshold itself. The others are constrained positive to keep the thresholds ordered.
    """

    def __init__(self, examples: TrainingExamples) -> None:
        self.targets = examples.targets
        matrix = examples.matrix
        class_priors = examples.class_sizes / examples.class_sizes.sum()
        self.masses = (class_priors * len(self.targets) / np.bincount(self.targets))[
            self.targets
        ]
        self.features = _select_features(matrix, self.targets)
        selected_entries = np.flatnonzero(
            np.isin(matrix.features, self.features, kind="table")
        )
        self.rows = np.searchsorted(matrix.bounds, selected_entries, "right") - 1
        self.columns = np.searchsorted(self.features, matrix.features[selected_entries])
        self.values = _sublinear_tf(matrix.counts[selected_entries])
        cumulative_priors = np.cumsum(class_priors)[:-1]
        gaps = np.diff(np.log(cumulative_priors / (1 - cumulative_priors)), prepend=0)
        self.start = np.concatenate((np.zeros(len(self.features)), gaps))
        feature_curvature = np.bincount(
            self.columns, self.masses[self.rows] * self.values**2, len(self.features)
        )
        self.curvature = np.concatenate(
            (feature_curvature, np.full(len(gaps), self.masses.sum()))
        )

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = np.split(parameters, [len(self.features)])
        scores = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.targets)
        )
        thresholds = _pad_thresholds(np.cumsum(gaps))
        lower_cdf = _sigmoid(thresholds[self.targets] - scores)
        upper_cdf = _sigmoid(thresholds[self.targets + 1] - scores)
        # For numerical stability, factor upper_cdf - lower_cdf into three terms whose logarithms never overflow.
        exp_neg_gap = np.exp(-np.diff(thresholds))[self.targets]
        losses = np.logaddexp(0, scores - thresholds[self.targets + 1]) + np.logaddexp(
            0, thresholds[self.targets] - scores
        )
        gap_term = exp_neg_gap / (1 - exp_neg_gap)
        grad_thresholds = np.bincount(
            self.targets, self.masses * (lower_cdf + gap_term), len(thresholds)
        )
        grad_thresholds += np.bincount(
            self.targets + 1, self.masses * (upper_cdf - 1 - gap_term), len(thresholds)
        )
        grad_scores = self.masses * (1 - upper_cdf - lower_cdf)
        grad_weights = np.bincount(
            self.columns, self.values * grad_scores[self.rows], len(weights)
        )
        grad_gaps = np.cumsum(grad_thresholds[-2:0:-1])[::-1]
        return self.masses @ (losses - np.log1p(-exp_neg_gap)), np.concatenate(
            (grad_weights, grad_gaps)
        )

    def shrink(self, parameters: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Apply the constrained elastic-net proximal operator. Weights stay non-negative, so no word lowers severity."""
        num_features = len(self.features)
        weights = np.maximum(
            parameters[:num_features] - LASSO * steps[:num_features], 0
        ) / (1 + RIDGE * steps[:num_features])
        return np.concatenate(
            (
                weights,
                parameters[num_features : num_features + 1],
                np.maximum(parameters[num_features + 1 :], 1e-3),
            )
        )


def _minimize(objective: _NegativeLogLikelihood) -> np.ndarray:
    """Run accelerated proximal gradient descent with backtracking (FISTA; Beck and Teboulle, 2009)."""
    current = lookahead = objective.start
    steps = 1 / objective.curvature
    for iteration in range(ITERATIONS):
        loss, gradient = objective(lookahead)
        steps = steps * 1.05
        while True:
            delta = objective.shrink(lookahead - steps * gradient, steps) - lookahead
            if (
                objective(lookahead + delta)[0]
                <= loss + gradient @ delta + (delta / steps) @ delta / 2 + 1e-9
            ):
                break
            steps = steps / 2
        previous, current = current, lookahead + delta
        lookahead = objective.shrink(
            current + iteration / (iteration + 3) * (current - previous), 0 * steps
        )
    return current


def _select_features(matrix: Counts, targets: np.ndarray) -> np.ndarray:
    """Select the features whose presence is significantly associated with grades above some threshold."""
    doc_freq = np.bincount(matrix.features)
    features = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[features]
    z_scores = np.zeros(len(features))
    for grade in range(targets.max()):
        is_above = targets > grade
        freq_above = np.bincount(
            matrix.features[is_above.repeat(np.diff(matrix.bounds))], minlength=FEATURES
        )[features]
        z_scores = np.maximum(
            z_scores,
            (freq_above - doc_freq * is_above.mean())
            / np.sqrt(doc_freq * is_above.var()),
        )
    return features[z_scores >= MIN_EVIDENCE]


def _featurize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return CachedWordMapper(_hash_word_features, pa.int32())(texts)


def _hash_word_features(words: list[str]) -> list[list[int]]:
    return [
        [crc32(term.encode()) % FEATURES for term in _words_and_prefixes(word)]
        for word in words
    ]


def _words_and_prefixes(text: str) -> list[str]:
    """Return the words plus their fixed-length prefixes, which approximate stems shared by inflected forms."""
    words = split_casefolded_words(text)
    return words + [
        word[:size] + "-"
        for word in words
        for size in STEM_LETTERS
        if size <= len(word)
    ]


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate(([-np.inf], thresholds, [np.inf]))
