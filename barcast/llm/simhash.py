"""Near-duplicate detection with SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

Covering LSH has no false negatives, so the groups match an all-pairs comparison of the fingerprints.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from barcast.llm.arrays import columns, find_run_offsets, rebatch_by_key
from barcast.llm.components import connected_components, union_find
from barcast.llm.frames import (
    lookup_join,
    store,
    text_bytes,
    unique_column_name,
    with_group_min,
)
from barcast.runtime import repartition_by_key

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SLICE_SIZE = 2048
VOTE_BATCH_SIZE = 1 << 15


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and component_id
    is the minimum doc_id in the connected component. Texts without words, including null, have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. Null doc_ids are
    skipped when choosing component_id, so it is null only if every doc_id in the group is null. Other
    columns are ignored. Texts are never truncated, and empty input returns no rows.

    Fingerprints are deduplicated before the search. ``slice_size`` limits the work a single task does
    on one bucket and does not affect the result.
    """
    return _group_with_roots(docs, shingle_words, max_distance, slice_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum doc_id in each ``simhash_groups`` group, with all its columns.

    If a kept doc_id occurs in several rows, one row per distinct text is kept. Rows with a non-null
    doc_id take precedence, and a group with only null doc_ids keeps one of its rows.
    """
    groups = _group_with_roots(docs, shingle_words, max_distance, SLICE_SIZE)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    deduped = (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema.toNullable())
    )
    null_id_docs = docs.filter(isnull("doc_id"))
    join_key = unique_column_name(docs, "fingerprint")
    if null_id_docs.isEmpty():
        return deduped
    null_id_groups = (
        groups.filter(isnull("component_id"))
        .groupBy("root")
        .agg(F.min("fingerprint").alias(join_key))
    )
    hashed = null_id_docs.select(
        struct("*").alias("row"),
        "text",
        fingerprint("text", shingle_words).alias(join_key),
    )
    representatives = hashed.groupBy(join_key).agg(
        min_by("row", text_bytes("text")).alias("row")
    )
    return deduped.union(
        representatives.join(null_id_groups, join_key, "left_semi").select("row.*")
    )


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_bytes(text_col))


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bit positions are all unset in at least one mask.

    Each position is assigned a non-zero vector of ``radius + 1`` bits, and mask v selects the positions
    whose vector has an odd dot product with v. Any ``radius`` vectors are orthogonal to some non-zero v.
    """
    if not 0 <= radius <= 10:
        raise ValueError(
            "the distance must be 0 to 10 bits, as each further bit doubles the tables"
        )
    num_tables = 2 ** (radius + 1) - 1
    vectors = np.resize(np.random.default_rng(0).permutation(num_tables) + 1, 64)
    mask_bits = np.bitwise_count(np.arange(1, num_tables + 1)[:, None] & vectors) & 1
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def _group_with_roots(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_size: int
) -> DataFrame:
    """Return the ``simhash_groups`` rows plus ``root``, a fingerprint that identifies even groups with no doc_id."""
    hashed = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashed = store(hashed, "fingerprints")
    roots = connected_components(
        _find_edges(hashed.select("fingerprint").distinct(), max_distance, slice_size)
    )
    with_roots = lookup_join(
        hashed,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        salt_by="doc_id",
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    return with_group_min(with_roots, "root", "doc_id", "component_id")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(42)),
        "<u8",
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _find_edges(fingerprints: DataFrame, radius: int, slice_size: int) -> DataFrame:
    """Return edges (a, b) that yield the same connected components as all pairs within ``radius``.

    Buckets larger than ``slice_size`` are split into slices, and each pair of slices is compared in its own tile.
    """
    masks = array(*[lit(mask).cast("bigint") for mask in covering_masks(radius)])
    # Repartition first: Spark would coalesce these narrow rows into a few tasks, ignoring the per-mask explode.
    repartitioned = repartition_by_key(
        fingerprints.withColumn("draw", xxhash64("fingerprint")), "draw"
    )
    masked = repartitioned.withColumn("mask", explode(masks))
    bucketed = masked.select(
        "fingerprint", xxhash64("mask", expr("fingerprint & mask")).alias("bucket")
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / slice_size).alias("slices")
    )
    sliced = lookup_join(
        bucketed,
        store(slice_counts.filter("slices > 1"), "large-buckets"),
        "bucket",
        salt_by="fingerprint",
    )
    num_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    replicated = sliced.withColumn("other", explode(sequence(lit(0), num_slices - 1)))
    tile_key = xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other"))
    tiles = repartition_by_key(
        replicated.select("fingerprint", tile_key.alias("tile")), "tile"
    ).sortWithinPartitions("tile")
    return tiles.mapInArrow(partial(_find_tile_edges, radius), "a bigint, b bigint")


def _find_tile_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each tile and yield a spanning forest instead of every matching pair."""
    for table in rebatch_by_key(batches, "tile"):
        fingerprints, tiles = columns(table, "fingerprint", "tile")
        tile_offsets = find_run_offsets(tiles)
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        rows = roots = np.arange(len(fingerprints))
        for lag in count(1):
            rows = rows[rows + lag < tile_ends[rows]]
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + lag]).view(np.uint64)
                )
                <= radius
            ]
            roots = union_find(roots, matches, matches + lag)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots][is_non_root]}
        )
