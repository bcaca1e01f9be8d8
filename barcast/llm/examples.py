"""Collect bounded samples of labelled texts as sparse feature counts for classifier training."""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from barcast.llm.arrays import (
    binary_array,
    flatten_binary,
    flatten_lists,
    list_array,
    offsets_to_row_indices,
    slices_by_size,
    rebatch_by_size,
)
from barcast.llm.frames import text_bytes
from barcast.llm.words import find_word_boundaries

MAX_CLASSES = 512
MAX_EXAMPLES = 1_000_000
FEATURE_BATCH_BYTES = 1 << 18

# Maps binary texts to a flat array of their word features (including repeats) and per-text offsets.
Featurizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Counts:
    """Sparse CSR matrix of each row's distinct ``features`` and their ``counts``, with row offsets in ``bounds``."""

    features: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, feature_ids: np.ndarray, offsets: np.ndarray) -> "Counts":
        packed_keys, counts = np.unique(
            offsets_to_row_indices(offsets) << 32 | feature_ids, return_counts=True
        )
        row_offsets = np.searchsorted(packed_keys >> 32, np.arange(len(offsets)))
        return cls(packed_keys.astype(np.int32), counts.astype(np.int32), row_offsets)


@dataclass(frozen=True)
class TrainingExamples:
    """Training set in which ``targets`` index the sorted ``classes``. ``class_sizes`` are counted before sampling."""

    classes: list
    class_sizes: np.ndarray
    targets: np.ndarray
    matrix: Counts


def sample_examples(
    docs: DataFrame, labels: DataFrame, featurize: Featurizer, max_examples: int
) -> TrainingExamples:
    """Sample and featurize at most ``max_examples`` full texts from ``docs``, with an equal quota per label.

    ``labels`` has columns doc_id and label. Sampling uses a hash of doc_id, so it is independent of row order
    and partitioning. Rows with nulls and texts without features are dropped. A doc_id with multiple
    labels or texts yields one example per label, using one of its texts.
    """
    if not 0 < max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must be 1 to {MAX_EXAMPLES}")
    labels = labels.select("doc_id", "label").dropna()
    class_sizes = dict(labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(class_sizes) > min(MAX_CLASSES, max_examples):
        raise ValueError(f"more than {min(MAX_CLASSES, max_examples)} different labels")

    @arrow_udf("struct<features: array<int>, counts: array<int>>")
    def count_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_by_size(batches, FEATURE_BATCH_BYTES):
            matrix = (
                Counts.of(*featurize(texts))
                if len(texts) > 1
                else _count_features_chunked(featurize, texts)
            )
            arrays = [
                list_array(values, matrix.bounds)
                for values in (matrix.features, matrix.counts)
            ]
            yield pa.StructArray.from_arrays(arrays, ["features", "counts"])

    texts = docs.select("doc_id", text_bytes("text").alias("text"))
    sampled = texts.join(
        broadcast(_stratified_sample(labels, class_sizes, max_examples)), "doc_id"
    )
    deduped = sampled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    featurized = deduped.select(
        xxhash64("doc_id", "label").alias("draw"),
        "label",
        count_features("text").alias("x"),
    )
    table = featurized.select("draw", "label", "x.*").toArrow().sort_by("draw")
    table = table.filter(np.diff(flatten_lists(table["features"])[1]) > 0)
    classes, targets = np.unique(table["label"].to_numpy(), return_inverse=True)
    matrix = Counts(
        flatten_lists(table["features"])[0], *flatten_lists(table["counts"])
    )
    return TrainingExamples(
        classes.tolist(),
        np.array([class_sizes[label] for label in classes.tolist()]),
        targets,
        matrix,
    )


def _count_features_chunked(featurize: Featurizer, text: pa.Array) -> Counts:
    """Count the features of a single text in chunks split at word boundaries, to limit memory on long texts."""
    data, totals = flatten_binary(text)[0], Counter()
    boundaries = np.union1d(find_word_boundaries(data), [0, len(data)])
    for chunk in slices_by_size(boundaries, FEATURE_BATCH_BYTES):
        chunk_counts = Counts.of(
            *featurize(binary_array(data, boundaries[[chunk.start, chunk.stop]]))
        )
        totals.update(
            dict(zip(chunk_counts.features.tolist(), chunk_counts.counts.tolist()))
        )
    features, counts = np.array(sorted(totals.items()), np.int32).reshape(-1, 2).T
    return Counts(features, counts, np.array([0, len(totals)]))


def _stratified_sample(labels: DataFrame, sizes: dict, max_examples: int) -> DataFrame:
    """Select each label's quota of rows by lowest doc_id hash. A prefilter limits the sort to about twice the quota."""
    if not sizes:
        return labels
    quota = max_examples // len(sizes)
    fractions = [(2 * quota + 32) / size for size in sizes.values()]
    fraction = map_from_arrays(lit(list(sizes)), lit(fractions))[col("label")]
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    rank = row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
    )
    ranked = (
        labels.filter(uniform_hash <= fraction).distinct().withColumn("place", rank)
    )
    return ranked.filter(col("place") <= quota).drop("place")
