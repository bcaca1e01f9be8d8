"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. One logistic classifier per bit is trained on character n-grams, and
loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the nearest codeword.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from barcast.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    list_array,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
    slices_by_size,
    rebatch_by_size,
)
from barcast.llm.examples import Counts, sample_examples
from barcast.llm.frames import text_bytes
from barcast.llm.words import CachedWordMapper, cache_per_worker

UNDETERMINED = "und"
LETTER_RUN_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 18
EPOCHS = 6
BATCH_SIZE = 32
LEARNING_RATE = 0.1
WEIGHT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` is the codebook, with one row of -1 and 1 per language, and ``weights`` has one column per bit.
    ``trust`` holds the decoding weights: each bit's normalized training accuracy for each language.
    """

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def identify(self, text: str = "text", min_score_gap: float = 0.5) -> Column:
        """Classify each full text, returning a struct of lang, score, runner_up and ambiguous.

        The score is the normalized similarity to the nearest codeword, from 0 to 1. A text is ambiguous if
        its score exceeds the runner-up's by less than ``min_score_gap``. Ties are broken by language name.
        Null texts and texts without letters are 'und' with score 0 and marked ambiguous, as is every text
        if the model had no training examples. No other column is read, so duplicate texts get the same result.
        """
        get_word_mapper = cache_per_worker(
            lambda: CachedWordMapper(self._word_evidence, pa.float32())
        )

        @arrow_udf(
            "struct<lang: string, score: double, runner_up: string, ambiguous: boolean>"
        )
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            width = self.weights.shape[1] + 1
            word_mapper = get_word_mapper()
            for texts in rebatch_by_size(batches, BATCH_BYTES * 8 // max(width, 8)):
                values, offsets = word_mapper(texts)
                totals = row_sums(values.reshape(-1, width), offsets // width)
                yield self._verdicts(totals[:, :-1], totals[:, -1], min_score_gap)

        return identify_language(text_bytes(text))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's score: the inverse of its weighted exponential loss, normalized to sum to 1."""
        margins = np.clip(margins, -300, 300)
        losses = np.exp(-margins) @ (self.trust * (self.code > 0)).T
        losses += np.exp(margins) @ (self.trust * (self.code < 0)).T
        return 1 / losses / (1 / losses).sum(axis=1, keepdims=True)

    def _word_evidence(self, words: list[str]) -> pa.Array:
        """Return, for each word, its summed n-gram weights per bit followed by its n-gram count."""
        width = self.weights.shape[1] + 1
        word_vectors = np.empty((len(words), width), np.float32)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        for rows in slices_by_size(
            word_offsets, WEIGHT_BATCH_SIZE // (MAX_NGRAM_LENGTH * width)
        ):
            ngrams, offsets = _hash_char_ngrams(words[rows])
            word_vectors[rows] = np.column_stack(
                (row_sums(self.weights.take(ngrams, 0), offsets), np.diff(offsets))
            )
        return list_array(word_vectors.ravel(), width * np.arange(len(words) + 1))

    def _verdicts(
        self, weight_sums: np.ndarray, ngram_counts: np.ndarray, min_score_gap: float
    ) -> pa.Array:
        is_scorable = (ngram_counts > 0) & bool(self.languages)
        scores = np.zeros((len(ngram_counts), len(self.languages) + 2))
        if is_scorable.any():
            scores[is_scorable, :-2] = self.decode(
                weight_sums[is_scorable] / np.sqrt(ngram_counts[is_scorable, None])
            )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        top_langs = np.array([*self.languages, None, None], object)[top_indices]
        best_score, second_score = np.take_along_axis(scores, top_indices, 1).T
        fields = {
            "lang": pa.array(
                np.where(is_scorable, top_langs[:, 0], UNDETERMINED), pa.string()
            ),
            "score": best_score.clip(0, 1),
            "runner_up": pa.array(top_langs[:, 1], pa.string(), mask=~is_scorable),
            "ambiguous": ~is_scorable | (best_score - second_score < min_score_gap),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_model(docs: DataFrame, max_examples: int = 4000) -> LanguageModel:
    """Train on the text and lang columns of at most ``max_examples`` rows, balanced across languages.

    doc_id is used only for sampling. Rows with no doc_id, no lang or no letters are skipped, and other
    columns are ignored. Empty input produces a model with no training examples.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    examples = sample_examples(docs, labels, _featurize_texts, max_examples)
    codebook = build_codebook(len(examples.classes))
    target_bits = codebook[examples.targets]
    weights, margins = _fit_binary_classifiers(examples.matrix, target_bits)
    correct_counts = np.ones(codebook.shape)
    np.add.at(correct_counts, examples.targets, margins * target_bits > 0)
    return LanguageModel(
        examples.classes,
        codebook,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def build_codebook(num_classes: int) -> np.ndarray:
    """Build one codeword of -1 and 1 per class, with large pairwise Hamming distances.

    Up to six classes use an exhaustive code, with one bit per binary split. More classes use the best
    separated of many random codes with 10 * log2(num_classes) bits (Allwein, Schapire and Singer, 2000).
    """
    if num_classes <= 6:
        splits = np.arange(1, max(2, 2**num_classes // 2))
        return 2.0 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], num_classes)[:, None],
        math.ceil(10 * math.log2(num_classes)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def _fit_binary_classifiers(
    matrix: Counts, target_bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per target column with AdaGrad, returning the weights and final margins.

    Counts are divided by the square root of their total, so margins grow with text length and short
    texts get low-confidence predictions.
    """
    weights = np.zeros((NUM_FEATURES, target_bits.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 1e-2)
    margins = np.zeros(target_bits.shape)
    feature_to_column = np.zeros(NUM_FEATURES, np.int64)
    for start in list(range(0, len(target_bits), BATCH_SIZE)) * EPOCHS:
        rows = slice(start, start + BATCH_SIZE)
        offsets = matrix.bounds[start : start + BATCH_SIZE + 1]
        features = matrix.features[offsets[0] : offsets[-1]]
        active_features = np.flatnonzero(np.bincount(features))
        feature_to_column[active_features] = np.arange(len(active_features))
        x = np.zeros((len(offsets) - 1, len(active_features)), np.float32)
        x[offsets_to_row_indices(offsets), feature_to_column[features]] = matrix.counts[
            offsets[0] : offsets[-1]
        ]
        x /= np.sqrt(x.sum(axis=1, keepdims=True))
        margins[rows] = x @ weights[active_features]
        gradient = (
            x.T
            @ (np.tanh(margins[rows] / 2) - target_bits[rows]).astype(np.float32)
            / 2
        )
        squared_grad_sums[active_features] += gradient**2
        weights[active_features] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_features])
        )
    return weights, margins


def _featurize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _hash_char_ngrams(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )


def _hash_char_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of each lowercased, space-padded run of letters, with offsets per text."""
    padded_texts = [
        "".join(f" {word} \n" for word in LETTER_RUN_PATTERN.findall(text.lower()))
        for text in texts
    ]
    code_points = np.frombuffer(
        "".join([*padded_texts, "\n" * MAX_NGRAM_LENGTH]).encode("utf-32-le"), np.uint32
    )
    size = len(code_points) - MAX_NGRAM_LENGTH
    ngrams = np.empty((size, MAX_NGRAM_LENGTH), np.int32)
    hashes = np.zeros(size, np.uint64)
    within_word = np.ones(size, bool)
    for shift in range(MAX_NGRAM_LENGTH):
        next_chars = code_points[shift : size + shift]
        hashes = splitmix64(hashes ^ next_chars)
        within_word &= next_chars != ord("\n")
        ngrams[:, shift] = np.where(
            within_word, (hashes % NUM_FEATURES).astype(np.int32), -1
        )
    is_valid = ngrams >= 0
    return (
        ngrams[is_valid],
        lengths_to_offsets(is_valid.sum(axis=1))[
            lengths_to_offsets(np.fromiter(map(len, padded_texts), np.int64))
        ],
    )
