"""Exact substring deduplication with sharded suffix arrays: removes passages found in an earlier document.

A suffix array over the whole corpus does not fit on one machine, and arbitrary sharding misses duplicates
across shards. Text is therefore partitioned by content, so that identical windows land in the same shard:

1. Documents are shuffled once into blocks of a few megabytes.
2. Blocks emit their anchors (see ``anchors``) and receive a route for each shared anchor.
3. The text around shared anchors is shuffled by route, as segments. All other text is unique.
4. Each shard of segments builds its suffix array and LCP array to find the duplicate spans.
5. The spans are shuffled back to their blocks and removed.

To avoid skew, very frequent text is never collected in a single task. Identical segments are first deduplicated
within each block. If an anchor is still too frequent for one shard (a hot anchor, marked ``CROWDED``), step 2 is
repeated on its segments with longer anchors, which spreads them over many shards. Only if an anchor of nearly a
full window is still hot are its segments partitioned by content hash, with the first copy of each exploded into
single windows. The result is always exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from barcast.llm import anchors
from barcast.llm.anchors import CROWDED, KIND_BITS, RARE
from barcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    columns,
    flatten_binary,
    list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    as_contiguous_array,
    slices_by_size,
)
from barcast.llm.frames import text_bytes
from barcast.llm.induced_sorting import permuted_lcp, build_suffix_array
from barcast.runtime import shuffle_partitions

# A segment is bytes ``start`` to ``stop`` of a row in a block. A null text marks it as a span to remove.
SEGMENT_SCHEMA = (
    "route bigint, doc_id bigint, block int, row int, start int, stop int, text binary"
)
REMOVAL_SCHEMA = "removed array<struct<start: int, stop: int>>, kept binary"
MAX_DOC_ID = 2**63 - 1
WINDOW_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PassageDedup:
    """Removes every byte covered by a substring of ``min_bytes`` bytes that also occurs in an earlier document.

    With ``whole_characters``, spans are expanded to UTF-8 character boundaries. The other settings affect
    only performance, never the result: the text size of a block and of a shard, the occurrence counts
    above which an anchor is ``common`` or ``crowded`` (hot), and the number of ``levels`` of increasingly long anchors.
    """

    min_bytes: int = 50
    whole_characters: bool = False
    block_bytes: int = 4 << 20
    shard_bytes: int = 1 << 19
    common: int = 256
    crowded: int = 8192
    levels: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.min_bytes, self.levels) < 1
            or self.crowded >= anchors.MAX_OCCURRENCE_COUNT
        ):
            raise ValueError(
                f"min_bytes and levels must be positive, and crowded below {anchors.MAX_OCCURRENCE_COUNT}"
            )

    def cut(self, docs: DataFrame) -> DataFrame:
        """Return, for each row, doc_id, ``removed`` (maximal byte spans), ``kept`` (the remaining bytes)
        and ``others``, a struct of any additional columns, whatever their names.

        Earlier means a smaller doc_id. Substrings are matched against the original input and never cross
        document boundaries. Duplicates within a document, or between rows sharing a doc_id, are kept. A null
        doc_id sorts last. A null text has no spans and a null ``kept``. Texts are never truncated, and
        empty input returns no rows.
        """
        other_cols = [
            f"`{name.replace('`', '``')}`"
            for name in docs.columns
            if name not in ("doc_id", "text")
        ]
        input_df = docs.select(
            col("doc_id").cast("bigint"),
            text_bytes("text").alias("text"),
            isnull("text").alias("absent"),
            *([struct(*other_cols).alias("others")] if other_cols else []),
        )
        num_partitions = shuffle_partitions(docs.sparkSession)
        total_bytes = input_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        num_blocks = num_partitions * math.ceil(
            total_bytes / self.block_bytes / num_partitions
        )

        def group_by_id(df: DataFrame, id_col: str):
            return df.repartitionById(num_partitions, id_col).groupBy(id_col)

        input_df = input_df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int")
        )
        blocks = group_by_id(input_df, "block")

        def cogroup_with_routes(level_dfs: list[DataFrame], min_kind: int):
            def build_routes(bucket: pa.Table) -> pa.Table:
                return anchors.build_route_messages(
                    self.common, self.crowded, min_kind, bucket
                )

            route_dfs = (
                group_by_id(df, "bucket").applyInArrow(
                    build_routes, anchors.MESSAGE_SCHEMA
                )
                for df in level_dfs
            )
            return blocks.cogroup(
                group_by_id(reduce(DataFrame.union, route_dfs), "block")
            )

        def reanchor_hot_segments(
            level: int, previous_dfs: list[DataFrame]
        ) -> DataFrame:
            return cogroup_with_routes(previous_dfs, CROWDED).applyInArrow(
                lambda block, routes: self._sight_crowded(
                    num_blocks, level, block, routes
                ),
                anchors.MESSAGE_SCHEMA,
            )

        occurrence_dfs = [
            blocks.applyInArrow(
                lambda block: self._sight(num_blocks, 0, _block_to_segments(block)),
                anchors.MESSAGE_SCHEMA,
            )
        ]
        for level in range(1, self.levels):
            occurrence_dfs.append(reanchor_hot_segments(level, occurrence_dfs))
        segments_df = cogroup_with_routes(occurrence_dfs, RARE).applyInArrow(
            lambda block, routes: self._shared_pieces(num_blocks, block, routes),
            SEGMENT_SCHEMA,
        )
        compared_df = _shuffle_by_route(segments_df, num_partitions).mapInArrow(
            self._compare, SEGMENT_SCHEMA
        )
        spans_df = (
            _shuffle_by_route(compared_df, num_partitions)
            .filter("text IS NULL")
            .select("block", "row", "start", "stop")
        )
        schema = StructType(
            [
                *input_df.drop("text", "absent", "block").schema,
                *StructType.fromDDL(REMOVAL_SCHEMA),
            ]
        )
        return blocks.cogroup(group_by_id(spans_df, "block")).applyInArrow(
            lambda block, spans: self._cut_block(block, spans), schema
        )

    def _sight(self, num_buckets: int, level: int, segments: pa.Table) -> pa.Table:
        runs = anchors.compute_anchor_runs(
            *flatten_binary(segments["text"]), self.min_bytes, num_buckets, level
        )
        return anchors.build_occurrence_messages(
            segments["block"][0].as_py(), level, runs
        )

    def _sight_crowded(
        self, num_buckets: int, level: int, block: pa.Table, route_messages: pa.Table
    ) -> pa.Table:
        if not _filter_by_level(route_messages, level - 1):
            return route_messages[:0]
        hot_segments = _block_to_segments(block)
        for previous_level in range(level):
            _, hot_segments = self._route(
                num_buckets, previous_level, hot_segments, route_messages
            )
        return self._sight(num_buckets, level, hot_segments)

    def _shared_pieces(
        self, num_buckets: int, block: pa.Table, route_messages: pa.Table
    ) -> pa.Table:
        routed_tables = []
        hot_segments = _block_to_segments(block)
        for level in range(self.levels):
            segments, hot_segments = self._route(
                num_buckets, level, hot_segments, route_messages
            )
            routed_tables.append(segments)
        return pa.concat_tables([*routed_tables, hot_segments])

    def _route(
        self,
        num_buckets: int,
        level: int,
        input_segments: pa.Table,
        route_messages: pa.Table,
    ) -> tuple[pa.Table, pa.Table]:
        """Extract the text around one level's shared anchors, returning the routed segments and the hot ones."""
        data, offsets = flatten_binary(input_segments["text"])
        runs = anchors.compute_anchor_runs(
            data, offsets, self.min_bytes, num_buckets, level
        )
        runs, routes = anchors.assign_routes(
            runs, _filter_by_level(route_messages, level)
        )
        lengths = runs.stop - runs.start + self.min_bytes - 1
        sliced = _slice_segments(
            input_segments.drop_columns(["route", "text"]),
            runs.row,
            runs.start - offsets[runs.row],
            lengths,
        )
        segments = sliced.add_column(0, "route", [routes]).append_column(
            "text", _extract_substrings(data, runs.start, lengths)
        )
        is_rare = routes & KIND_BITS == RARE
        deduplicated = _deduplicate_segments(segments.filter(~is_rare))
        is_hot = (
            deduplicated["route"].to_numpy() & KIND_BITS == CROWDED
        ) & deduplicated["text"].is_valid().to_numpy()
        return pa.concat_tables(
            [segments.filter(is_rare), deduplicated.filter(~is_hot)]
        ), deduplicated.filter(is_hot)

    def _compare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicate spans in segments and explode hot segments into windows. Existing spans pass through."""
        buffered = None
        for batch in batches:
            yield batch.filter(batch["text"].is_null())
            segments = pa.table(batch.drop_null())
            is_hot = segments["route"].to_numpy() & KIND_BITS == CROWDED
            for windows in _explode_windows(segments.filter(is_hot), self.min_bytes):
                yield from windows.to_batches()
            incoming = segments.filter(~is_hot)
            buffered = (
                incoming if buffered is None else pa.concat_tables([buffered, incoming])
            )
            *shards, buffered = self._shards(buffered)
            for shard in shards:
                yield from _find_repeated_spans(shard, self.min_bytes).to_batches()
        if buffered:
            yield from _find_repeated_spans(buffered, self.min_bytes).to_batches()

    def _shards(self, segments: pa.Table) -> list[pa.Table]:
        """Split sorted segments into shards at route boundaries. The last shard may be incomplete."""
        route_offsets = find_run_offsets(segments["route"].to_numpy())
        byte_offsets = lengths_to_offsets(
            pc.binary_length(segments["text"]).to_numpy()
        )[route_offsets]
        chunks = slices_by_size(byte_offsets, self.shard_bytes)
        return [
            segments[route_offsets[chunk.start] : route_offsets[chunk.stop]]
            for chunk in chunks
        ] or [segments]

    def _cut_block(self, block: pa.Table, spans: pa.Table) -> pa.Table:
        block = _sort_block(block)
        data, offsets = flatten_binary(block["text"])
        if self.whole_characters:
            spans = _expand_to_char_boundaries(spans, data, offsets)
        rows, starts, stops = columns(_merge_spans(spans), "row", "start", "stop")
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(offsets[rows] + starts, stops - starts)] = False
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        kept_texts = binary_array(
            data[keep_mask], offsets - lengths_to_offsets(stops - starts)[span_offsets]
        )
        removed_spans = list_array(
            pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), span_offsets
        )
        result = block.drop_columns(["text", "absent", "block"]).append_column(
            "removed", removed_spans
        )
        return result.append_column(
            "kept", pc.if_else(block["absent"], None, kept_texts)
        )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove duplicate passages from the ``text`` column, keeping it valid UTF-8.

    Documents whose text is removed entirely are dropped. Null and empty texts, and all other columns, are
    unchanged. See ``PassageDedup.cut`` for how ties and null identifiers are handled.
    """
    deduplicated_df = PassageDedup(min_bytes, whole_characters=True).cut(docs)
    remaining_df = deduplicated_df.filter((size("removed") == 0) | (length("kept") > 0))
    other_cols = ["others.*"] if "others" in deduplicated_df.columns else []
    result_df = remaining_df.select(
        "doc_id", col("kept").cast("string").alias("text"), *other_cols
    )
    return result_df.to(docs.schema.toNullable())


def _shuffle_by_route(segments_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and sort segments by route. Copies of a frequent segment in later documents become spans."""
    route_kind = col("route").bitwiseAND(KIND_BITS)
    override_hash = when(isnull("text"), xxhash64("block", "row")).when(
        route_kind == CROWDED, xxhash64("text")
    )
    routed_df = segments_df.withColumn(
        "route", coalesce(shiftleft(override_hash, 2).bitwiseOR(CROWDED), "route")
    )
    duplicates_window = Window.partitionBy("route", "text")
    is_duplicate = (route_kind != RARE) & (
        col("doc_id") > F.min("doc_id").over(duplicates_window)
    )
    deduplicated_df = routed_df.repartition(num_partitions, "route").withColumn(
        "text", when(~is_duplicate, col("text"))
    )
    return deduplicated_df.sortWithinPartitions("route")


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that row numbers are stable across reads."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _block_to_segments(block: pa.Table) -> pa.Table:
    """Convert each row of a block to a segment with no route assigned."""
    block, zeros = _sort_block(block), np.zeros(len(block), np.int32)
    segments = {
        "route": zeros.astype(np.int64),
        "doc_id": block["doc_id"].fill_null(MAX_DOC_ID),
        "block": block["block"],
        "row": np.arange(len(block), dtype=np.int32),
        "start": zeros,
        "stop": pc.binary_length(block["text"]),
        "text": block["text"],
    }
    return pa.table(segments)


def _filter_by_level(messages: pa.Table, level: int) -> pa.Table:
    return messages.filter(messages["level"].to_numpy() == level)


def _find_repeated_spans(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the spans of a shard covered by windows that also occur in an earlier document.

    Suffixes starting with the same window are adjacent in the suffix array, delimited by LCP values
    below the window size. Windows that extend past the end of their segment are ignored.
    """
    data, offsets = flatten_binary(shard["text"])
    suffix_array = build_suffix_array(data)
    group_offsets = np.append(
        np.flatnonzero(permuted_lcp(data, suffix_array)[suffix_array] < window_size),
        len(data),
    )
    segment_indices = offsets_to_row_indices(offsets)
    is_full_window = np.arange(len(data)) + window_size <= offsets[segment_indices + 1]
    doc_ids = np.where(
        is_full_window, shard["doc_id"].to_numpy()[segment_indices], MAX_DOC_ID
    )
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[suffix_array] = np.minimum.reduceat(
        doc_ids[suffix_array], group_offsets[:-1]
    ).repeat(np.diff(group_offsets))
    is_duplicate = is_full_window & (doc_ids > min_doc_ids)
    run_offsets = find_run_offsets(segment_indices, is_duplicate)
    starts = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
    stops = run_offsets[1:][is_duplicate[run_offsets[:-1]]]
    matched_indices = segment_indices[starts]
    return _slice_segments(
        _to_spans(shard),
        matched_indices,
        starts - offsets[matched_indices],
        stops - starts + window_size - 1,
    )


def _explode_windows(segments: pa.Table, window_size: int) -> Iterator[pa.Table]:
    """Yield one segment per window, merging identical windows that overlap, as in periodic text."""
    data, offsets = flatten_binary(segments["text"])
    window_offsets = lengths_to_offsets(np.diff(offsets) - window_size + 1)
    for batch_start in range(0, window_offsets[-1], WINDOW_BATCH_SIZE):
        window_indices = np.arange(
            batch_start, min(batch_start + WINDOW_BATCH_SIZE, window_offsets[-1])
        )
        segment_indices = np.searchsorted(window_offsets, window_indices, "right") - 1
        starts = window_indices - window_offsets[segment_indices]
        lengths = np.full(len(window_indices), window_size)
        texts = _extract_substrings(
            data, offsets[segment_indices] + starts, lengths
        ).dictionary_encode()
        windows = _slice_segments(
            segments.drop_columns("text"), segment_indices, starts, lengths
        )
        merged = _merge_spans(windows.append_column("kind", texts.indices), "kind")
        yield _deduplicate_segments(
            merged.append_column(
                "text", texts.dictionary.take(merged["kind"])
            ).drop_columns("kind")
        )


def _deduplicate_segments(segments: pa.Table) -> pa.Table:
    """Deduplicate locally before a shuffle by converting copies in later documents to spans."""
    text_ids = (
        as_contiguous_array(segments["text"]).dictionary_encode().indices.to_numpy()
    )
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(text_ids), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[text_ids]
    return pa.concat_tables(
        [
            segments.filter(~is_duplicate),
            _merge_spans(_to_spans(segments).filter(is_duplicate)),
        ]
    )


def _merge_spans(spans: pa.Table, *extra_keys: str) -> pa.Table:
    """Sort spans and merge overlapping or adjacent ones that share the same row and ``extra_keys`` values."""
    group_keys = ("block", "row", *extra_keys)
    spans = spans.sort_by([(name, "ascending") for name in (*group_keys, "start")])
    group_bases = (
        offsets_to_row_indices(find_run_offsets(*columns(spans, *group_keys))) << 32
    )
    starts, stops = (group_bases + values for values in columns(spans, "start", "stop"))
    max_stops = np.maximum.accumulate(stops)
    run_offsets = find_run_offsets(np.cumsum(starts > np.roll(max_stops, 1)))
    return _slice_segments(
        spans,
        run_offsets[:-1],
        0,
        max_stops[run_offsets[1:] - 1] - starts[run_offsets[:-1]],
    )


def _expand_to_char_boundaries(
    spans: pa.Table, data: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    is_continuation[offsets] = False
    rows, original_starts, stops = columns(spans, "row", "start", "stop")
    starts = original_starts
    for _ in range(3):
        starts = starts - is_continuation[offsets[rows] + starts]
        stops = stops + is_continuation[offsets[rows] + stops]
    return _slice_segments(
        spans, np.arange(len(rows)), starts - original_starts, stops - starts
    )


def _slice_segments(
    segments: pa.Table,
    indices: np.ndarray,
    offsets: np.ndarray | int,
    lengths: np.ndarray,
) -> pa.Table:
    """Return the rows at ``indices``, with starts shifted by ``offsets`` and stops set from ``lengths``."""
    sliced = segments.take(indices)
    starts = sliced["start"].to_numpy() + offsets
    for name, values in (("start", starts), ("stop", starts + lengths)):
        sliced = sliced.set_column(
            sliced.column_names.index(name), name, pa.array(values, pa.int32())
        )
    return sliced


def _to_spans(segments: pa.Table) -> pa.Table:
    return segments.drop_columns("text").append_column(
        "text", pa.nulls(len(segments), pa.binary())
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    offsets = lengths_to_offsets(lengths)
    chunks = [
        data[concat_ranges(starts[rows], lengths[rows])]
        for rows in slices_by_size(offsets, 1 << 20)
    ]
    return binary_array(np.concatenate([data[:0], *chunks]), offsets)
