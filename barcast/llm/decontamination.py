"""Detect benchmark contamination with size-partitioned MinHash (LSH Ensemble; Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is low between a short item and a long document containing
it. Items are therefore grouped into size classes, and for each class documents are split into windows
of its maximum size. Containment then implies a lower bound on similarity, which determines the class's
number of hashes. A pair that collides on any hash is verified on the exact shingles of the full texts.

A small benchmark is broadcast as a single index. A larger one is split into index-sized shards, and a
join on the shingles that produce the MinHash values routes each text to the shards it may match.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from barcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    columns,
    flatten_binary,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    splitmix64,
    rebatch_by_size,
)
from barcast.llm.frames import (
    lookup_join,
    salted_join,
    store,
    text_bytes,
    unique_column_name,
)
from barcast.llm.words import CachedWordMapper, cache_per_worker

MATCHES = "array<struct<item_id: bigint, containment: double>>"
MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()}))
SIGNED_SCHEMA = "item_id bigint, text binary, hashes binary, length int, window int, signature binary, lowest array<bigint>"
# Index overhead per item in bytes, excluding its text.
ITEM_OVERHEAD = 256
MATCH_BYTES = 32
SHINGLE_BASE = 0x9E3779B97F4A7C15
SHINGLES_AT_ONCE = 1 << 16
# Size of the pre-join Bloom filter in 64-bit words. Each hash sets one bit per shift within a single word.
FILTER_WORDS = 1 << 22
FILTER_SHIFTS = (32, 38, 44)
# Scripts that are written without spaces, in which each character counts as a word.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}\p{Yi}"
WORD = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}\p{{N}}]--[{UNSPACED}]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
)


@dataclass(frozen=True)
class ContaminationDetector:
    """Detect documents that contain at least ``min_containment`` of a benchmark item's distinct shingles.

    Shingles are n-grams of ``shingle_words`` words, ignoring case and punctuation. A shorter item forms a
    single shingle, and in scripts without spaces each character is a word. ``miss_rate`` is the false
    negative rate at the threshold; pairs below the threshold are never reported. Executors hold at
    most about ``index_bytes`` of benchmark text at once.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6
    index_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.min_containment <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and the containment and miss rate fractions"
            )

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return doc_id and ``matches`` (item_id and containment of each matched item) per row of ``docs``.

        Documents and items whose text is null or has no words match nothing. Texts are never truncated.
        Duplicate documents each get a row; duplicate items count once. Null IDs are preserved and other
        columns are ignored. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields no matches.
        """
        return self.with_matches(
            docs.select("doc_id", "text"), benchmark, "matches"
        ).drop("text")

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that match no benchmark item, unchanged."""
        matches_col = unique_column_name(docs, "matches")
        return (
            self.with_matches(docs, benchmark, matches_col)
            .filter(F.size(matches_col) == 0)
            .drop(matches_col)
        )

    def with_matches(
        self, docs: DataFrame, benchmark: DataFrame, name: str
    ) -> DataFrame:
        """Add the matches as column ``name``. Documents are not shuffled if the benchmark fits in one index.

        A larger benchmark is never collected, and the number of ``docs`` scans does not grow with its size.
        """
        items = benchmark.select(
            col("item_id").cast("bigint"), text_bytes("text").alias("text")
        ).distinct()
        total_bytes = (
            items.agg(F.sum(octet_length("text") + ITEM_OVERHEAD)).first()[0] or 0
        )
        signatures = items.mapInArrow(self._sign, SIGNED_SCHEMA)
        num_shards = math.ceil(total_bytes / self.index_bytes)
        if num_shards <= 1:
            index = docs.sparkSession.sparkContext.broadcast(
                signatures.drop("lowest").toArrow().combine_chunks()
            )
            return docs.withColumn(name, sort_array(self._search(index)))

        join_key = unique_column_name(docs, "digest")
        digest = unhex(sha2(text_bytes("text"), 256))
        texts = docs.select(
            "doc_id", digest.alias("digest"), text_bytes("text").alias("text")
        )
        signatures = signatures.withColumn(
            "part", pmod(xxhash64("item_id", "text"), lit(num_shards))
        )
        shard_matches = self._search_parts(
            texts, self._routes(texts, signatures), signatures
        )
        matches = shard_matches.groupBy("digest").agg(
            sort_array(flatten(collect_list("matches")))
        )
        keyed_docs = docs.withColumn(join_key, digest)
        matches = store(matches.toDF(join_key, name), "matches")
        joined = lookup_join(
            keyed_docs,
            matches,
            join_key,
            salt_by="doc_id",
            extra_bytes=MATCH_BYTES * F.size(name),
        )
        return joined.drop(join_key).withColumn(
            name, coalesce(name, array().cast(MATCHES))
        )

    def _routes(self, texts: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return the digest, byte size and candidate shards of each distinct text that may contain an item.

        Equal MinHash values come from the same shingle, so the join key is that shingle's 64-bit hash.
        Texts are joined to shards rather than items, which avoids fan-out when many items share a phrase.
        """
        shard_shingles = signatures.select(
            explode("lowest").alias("shingle"), "part"
        ).distinct()
        sizes = [
            tuple(size)
            for size in signatures.select("length", "window").distinct().collect()
        ]
        min_shingles = self._lowest_shingles(sizes, _build_bloom_filter(shard_shingles))
        probes = texts.select(
            "digest", octet_length("text").alias("bytes"), min_shingles.alias("lowest")
        )
        probes = store(probes.filter(F.size("lowest") > 0).distinct(), "probes")
        text_shingles = probes.select(
            "digest", "bytes", explode("lowest").alias("shingle")
        )
        joined = salted_join(
            text_shingles, shard_shingles, "shingle", salt_by="digest", how="inner"
        )
        return store(
            joined.groupBy("digest", "bytes").agg(collect_set("part").alias("parts")),
            "routes",
        )

    def _lowest_shingles(
        self, sizes: list[tuple[int, int]], bloom: Broadcast
    ) -> Column:
        """Return the hashes of a text's shingles that produce a window's MinHash and pass the Bloom filter."""
        get_word_hasher = cache_per_worker(
            lambda: CachedWordMapper(_hash_words, pa.uint64())
        )

        @arrow_udf("array<bigint>")
        def lowest_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in rebatch_by_size(batches):
                words = get_word_hasher()(texts)
                hits = [np.zeros((2, 0), np.int64)]
                for length, window in sizes:
                    hashes64, offsets = _hash_shingles(*words, length, np.int64)
                    positions = _minhash_positions(
                        hashes64.astype(np.uint32),
                        offsets,
                        window,
                        self.hashes_for(window),
                    )
                    positions = positions[
                        _might_contain(bloom.value, hashes64[positions])
                    ]
                    hits.append(
                        np.stack(
                            [
                                np.searchsorted(offsets, positions, "right") - 1,
                                hashes64[positions],
                            ]
                        )
                    )
                rows, hashes = np.unique(np.concatenate(hits, axis=1), axis=1)
                yield list_array(
                    np.ascontiguousarray(hashes),
                    np.searchsorted(rows, np.arange(len(texts) + 1)),
                )

        # Mark as nondeterministic so that Spark does not evaluate the UDF again for the downstream filter.
        return lowest_shingles.asNondeterministic()("text")

    def _search_parts(
        self, texts: DataFrame, routes: DataFrame, signatures: DataFrame
    ) -> DataFrame:
        """Match each text against its candidate shards, replicating a shard per ``index_bytes`` of routed text."""
        by_shard = routes.select(explode("parts").alias("part"), "bytes").groupBy(
            "part"
        )
        slice_counts = store(
            by_shard.agg(ceil(F.sum("bytes") / self.index_bytes).alias("slices")),
            "slices",
        )
        routed = lookup_join(
            texts,
            routes,
            "digest",
            salt_by="doc_id",
            how="inner",
            extra_bytes=8 * F.size("parts"),
        )
        queries = routed.dropDuplicates(["digest"]).select(
            "digest", "text", explode("parts").alias("part")
        )
        queries = lookup_join(
            queries, slice_counts, "part", salt_by="digest", how="inner"
        )
        queries = queries.selectExpr(
            "digest", "text", "part", "pmod(xxhash64(digest), slices) AS slice"
        )
        replicas = signatures.join(slice_counts, "part").withColumn(
            "slice", expr("explode(sequence(0, slices - 1))")
        )

        def search_shard(docs: pa.Table, items: pa.Table) -> pa.Table:
            items, hasher = items.combine_chunks(), CachedWordMapper(
                _hash_words, pa.uint64()
            )
            indexes = _build_size_class_indexes(items)
            batches = rebatch_by_size(docs["text"].chunks)
            matches = pa.chunked_array(
                [self._matches(batch, hasher, indexes, items) for batch in batches],
                MATCHES_TYPE,
            )
            return pa.table({"digest": docs["digest"], "matches": matches})

        groups = queries.groupBy("part", "slice").cogroup(
            replicas.drop("lowest", "slices").groupBy("part", "slice")
        )
        return groups.applyInArrow(
            search_shard, f"digest binary, matches {MATCHES}"
        ).filter(F.size("matches") > 0)

    def hashes_for(self, window: int) -> int:
        """Return the number of hashes needed for the size class of items with up to ``window`` shingles.

        An item of q shingles collides with some window on a hash if its minimum shingle is in the document
        and is also the minimum of its window. At containment t, the probability is at least t q / (q + window).
        A single-shingle item always collides with its own occurrence.
        """
        if window == 1:
            return 1
        min_size = window // 2 + 1
        collision_prob = self.min_containment * min_size / (min_size + window)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def _sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add shingle hashes, size class and MinHash signature to each item, dropping items without words.

        The size class is the shingle length in words plus a window size. ``lowest`` holds the 64-bit hashes
        of the shingles that produce the MinHash values.
        """
        hasher = CachedWordMapper(_hash_words, pa.uint64())
        for batch in batches:
            lengths = np.minimum(
                np.diff(hasher(batch["text"])[1]), self.shingle_words
            ).astype(np.int32)
            for length in np.unique(lengths[lengths > 0]).tolist():
                items = batch.filter(lengths == length)
                hashes64, offsets = _hash_shingles(
                    *hasher(items["text"]), length, np.int64
                )
                windows, signatures, min_shingles = zip(
                    *map(self._min_hash, np.split(hashes64, offsets[1:-1]))
                )
                yield (
                    items.append_column(
                        "hashes", binary_array(hashes64.astype(np.uint32), offsets)
                    )
                    .append_column("length", pa.array(lengths[lengths == length]))
                    .append_column("window", pa.array(windows, pa.int32()))
                    .append_column("signature", pa.array(signatures, pa.binary()))
                    .append_column(
                        "lowest", pa.array(min_shingles, pa.list_(pa.int64()))
                    )
                )

    def _min_hash(self, hashes64: np.ndarray) -> tuple[int, bytes, np.ndarray]:
        """Return an item's window size, MinHash signature and the shingle hashes that produce the signature."""
        hashes, inverse = np.unique(hashes64.astype(np.uint32), return_inverse=True)
        window = 1 << (len(hashes) - 1).bit_length()
        permuted = np.multiply.outer(
            _permutation_multipliers(self.hashes_for(window)), hashes
        )
        is_min = np.bincount(permuted.argmin(axis=1), minlength=len(hashes)) > 0
        return window, permuted.min(axis=1).tobytes(), hashes64[is_min[inverse]]

    def _search(self, signatures: Broadcast) -> Column:
        get_index = cache_per_worker(
            lambda: (
                CachedWordMapper(_hash_words, pa.uint64()),
                _build_size_class_indexes(signatures.value),
            )
        )

        @arrow_udf(MATCHES)
        def contained_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in rebatch_by_size(batches):
                yield self._matches(texts, *get_index(), signatures.value)

        return contained_items(text_bytes("text"))

    def _matches(
        self,
        texts: pa.Array,
        hasher: CachedWordMapper,
        indexes_by_length: dict[int, list],
        items: pa.Table,
    ) -> pa.Array:
        words = hasher(texts)
        matches = [[] for _ in range(len(texts))]
        for length, indexes in indexes_by_length.items():
            hashes, offsets = _hash_shingles(*words, length, np.uint32)
            for row, item_rows in (
                hit for index in indexes for hit in index.candidates(hashes, offsets)
            ):
                text_hashes = hashes[offsets[row] : offsets[row + 1]]
                matches[row] += self._verify(
                    texts[row], text_hashes, items.take(item_rows), length
                )
        return pa.array(matches, MATCHES_TYPE)

    def _verify(
        self, text: pa.Scalar, hashes: np.ndarray, items: pa.Table, length: int
    ) -> list[tuple[int, float]]:
        """Verify candidates by exact containment, after a hash-based upper bound has pruned most of them."""
        data, offsets = flatten_binary(items["hashes"])
        item_hashes = data.view(np.uint32)
        offsets = offsets // 4
        missing = np.unique(
            (offsets_to_row_indices(offsets) << 32 | item_hashes)[
                ~np.isin(item_hashes, hashes)
            ]
        )
        upper_bound = (
            np.diff(offsets) - np.bincount(missing >> 32, minlength=len(items))
        ) / np.diff(offsets)
        items = items.filter(upper_bound >= self.min_containment)
        shingle_sets = [set(_iter_shingles(item, length)) for item in items["text"]]
        shared = (
            set().union(*shingle_sets).intersection(_iter_shingles(text, length))
            if shingle_sets
            else set()
        )
        containments = (
            len(shingles & shared) / len(shingles) for shingles in shingle_sets
        )
        return [
            pair
            for pair in zip(items["item_id"].to_pylist(), containments)
            if pair[1] >= self.min_containment
        ]


class _SizeClassIndex:
    """Sorted index of the MinHash values of one size class, with a bitmap prefilter."""

    def __init__(self, items: pa.Table, length: int, window: int) -> None:
        item_rows = np.flatnonzero(
            (items["length"].to_numpy() == length)
            & (items["window"].to_numpy() == window)
        )
        signatures = flatten_binary(items["signature"].take(item_rows))[0].view(
            np.uint32
        )
        order = np.argsort(signatures)
        self.window = window
        self.multipliers = _permutation_multipliers(len(signatures) // len(item_rows))
        self.values, self.items = (
            signatures[order],
            item_rows[order // len(self.multipliers)],
        )
        self.mask = np.uint32(2 ** min(len(signatures).bit_length() + 6, 26) - 1)
        self.filter = np.zeros(int(self.mask) + 1, bool)
        self.filter[signatures & self.mask] = True

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's row index and the items that share a MinHash value with one of its windows."""
        hits = np.unique(
            np.concatenate([np.zeros(0, np.int64), *self._hits(hashes, offsets)])
        )
        starts, stops = (
            np.searchsorted(self.values, hits.astype(np.uint32), side)
            for side in ("left", "right")
        )
        text_rows, starts, counts = (
            values[stops > starts] for values in (hits >> 32, starts, stops - starts)
        )
        for start, end in pairwise(find_run_offsets(text_rows)):
            yield text_rows[start], np.unique(
                self.items[concat_ranges(starts[start:end], counts[start:end])]
            )

    def _hits(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the window MinHash values that pass the prefilter, with the text's row index in the high 32 bits."""
        for text_rows, positions in _iter_shingle_windows(offsets, self.window):
            windows = hashes[positions]
            minhashes = np.array(
                [(windows * multiplier).min(axis=0) for multiplier in self.multipliers]
            )
            hash_idx, window_idx = np.nonzero(self.filter.take(minhashes & self.mask))
            yield np.unique(
                text_rows[window_idx] << 32 | minhashes[hash_idx, window_idx]
            )


def _build_size_class_indexes(items: pa.Table) -> dict[int, list[_SizeClassIndex]]:
    """Build an index for each size class, grouped by shingle length."""
    indexes = {}
    for length, window in np.unique(
        columns(items, "length", "window"), axis=1
    ).T.tolist():
        indexes.setdefault(length, []).append(_SizeClassIndex(items, length, window))
    return indexes


def _iter_shingle_windows(
    offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of windows as text row indices and a matrix of shingle positions, one column per window.

    A text's last window is padded with its last shingle.
    """
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // window))
    rows = offsets_to_row_indices(window_offsets)
    starts = offsets[rows] + (np.arange(len(rows)) - window_offsets[rows]) * window
    batch_size = max(1, SHINGLES_AT_ONCE // window)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        yield rows[batch], np.minimum(
            starts[batch] + np.arange(window)[:, None], offsets[rows[batch] + 1] - 1
        )


def _minhash_positions(
    hashes: np.ndarray, offsets: np.ndarray, window: int, count: int
) -> np.ndarray:
    """Return the positions of shingles that are their window's minimum under any of ``count`` permutations."""
    is_min = np.zeros(len(hashes), bool)
    for text_rows, positions in _iter_shingle_windows(offsets, window):
        windows = np.ascontiguousarray(hashes[positions].T)
        for multiplier in _permutation_multipliers(count):
            is_min[
                positions[
                    (windows * multiplier).argmin(axis=1), np.arange(len(text_rows))
                ]
            ] = True
    return np.flatnonzero(is_min)


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter. Saturation adds false positives, never false negatives."""
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in FILTER_SHIFTS
        )
    )
    words = shingles.groupBy(pmod("shingle", lit(FILTER_WORDS)).alias("word")).agg(
        bit_or(bits).alias("bits")
    )
    (positions, values), bloom = columns(words.toArrow(), "word", "bits"), np.zeros(
        FILTER_WORDS, np.int64
    )
    bloom[positions] = values
    return shingles.sparkSession.sparkContext.broadcast(bloom)


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in FILTER_SHIFTS]
    )
    return bloom[hashes % len(bloom)] & bits == bits


def _permutation_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which permutes the 32-bit hash space."""
    return splitmix64(np.arange(1, count + 1)).astype(np.uint32) | 1


def _split_words(text: str) -> list[str]:
    return WORD.findall(text.casefold())


def _iter_shingles(text: pa.Scalar, length: int) -> Iterator[tuple[str, ...]]:
    words = _split_words(text.as_py().decode(errors="replace"))
    return zip(*(islice(words, shift, None) for shift in range(length)))


def _hash_shingles(
    words: np.ndarray, offsets: np.ndarray, length: int, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    hashes = words
    for shift in range(1, length):
        hashes = hashes[:-1] * np.uint64(SHINGLE_BASE) + words[shift:]
    return splitmix64(hashes[concat_ranges(offsets[:-1], counts)]).astype(
        kind
    ), lengths_to_offsets(counts)


def _hash_words(words: list[str]) -> list[list[int]]:
    return [
        [xxhash.xxh3_64_intdigest(token) for token in _split_words(word)]
        for word in words
    ]
