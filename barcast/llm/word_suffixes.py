"""Extract word-level suffixes, pack them into bundles, and build their suffix subtrees within a task.

A suffix starts at a word and ends at a maximum word count or at the end of its segment, which is
delimited by punctuation or a line break. Every word is stored with one trailing space, so a phrase is a
contiguous byte range.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    columns,
    flatten_binary,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    as_contiguous_array,
)
from barcast.llm.induced_sorting import uint64_windows

# STOPS delimit segments; BLANKS only delimit words.
STOPS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
SPACE, STOP = b" \n"
NORMALIZATION_TABLE = bytes.maketrans(
    STOPS + BLANKS, bytes([STOP] * len(STOPS) + [SPACE] * len(BLANKS))
).lower()
# The word count and occurrence count that a bundle stores for each distinct suffix.
LEAF_DTYPE = np.dtype([("words", "u1"), ("total", "<u4")])
SUFFIX_BUNDLE_SCHEMA = "group int, lang string, suffixes binary, leaves binary"


@dataclass(frozen=True)
class Words:
    """The lower-cased words of a batch of texts. ``rows`` holds the index of each text's first word, and
    ``left`` holds the number of words from each word (inclusive) to the end of its segment.
    """

    text: pa.Array
    bounds: np.ndarray
    hashes: np.ndarray
    left: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the binary ``texts``, each of which must end with a delimiter from STOPS."""
        raw, text_offsets = flatten_binary(texts)
        data = np.frombuffer(raw.tobytes().translate(NORMALIZATION_TABLE), np.uint8)
        in_word = (data != SPACE) & (data != STOP)
        prev_in_word = np.roll(in_word, 1)
        starts, ends = np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
        word_bytes = data[in_word | prev_in_word]
        offsets = lengths_to_offsets(ends - starts + 1)
        word_bytes[offsets[1:] - 1] = SPACE
        segment_ends = np.searchsorted(starts, np.flatnonzero(data == STOP))
        remaining = segment_ends.repeat(np.diff(segment_ends, prepend=0)) - np.arange(
            len(starts)
        )
        row_offsets = np.searchsorted(starts, text_offsets)
        return cls(
            binary_array(word_bytes, offsets),
            offsets,
            _partition_hashes(word_bytes, offsets),
            remaining,
            row_offsets,
        )

    def extended(
        self, prefix_hashes: np.ndarray, starts: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Extend the hash of each suffix's first ``prefix_length`` words by one more word."""
        next_hashes = self.hashes.take(starts + prefix_length, mode="clip")
        return splitmix64(
            prefix_hashes + np.where(self.left[starts] > prefix_length, next_hashes, 1)
        )


class TreeLevel(NamedTuple):
    """The nodes at one depth of a subtree, each with a source bundle index, its phrase and its occurrence count."""

    parcels: np.ndarray
    phrases: pa.Array
    totals: np.ndarray


def pack_suffixes(
    words: Words,
    starts: np.ndarray,
    depth: int,
    groups: np.ndarray,
    langs: pa.DictionaryArray,
) -> pa.Table:
    """Pack the suffixes at ``starts`` into one bundle per group and language.

    Identical suffixes are aggregated into a single leaf with an occurrence count.
    """
    lengths = np.minimum(words.left[starts], depth)
    key_cols = {
        "group": groups,
        "lang": langs.indices,
        "words": lengths,
        "suffix": _extract_phrases(words.text, starts, lengths),
    }
    counts = (
        pa.table(key_cols)
        .group_by(list(key_cols), use_threads=False)
        .aggregate([([], "count_all")])
    )
    counts = counts.take(np.lexsort(columns(counts, "words", "lang", "group")))
    leaves = np.empty(len(counts), LEAF_DTYPE)
    leaves["words"], leaves["total"] = columns(counts, "words", "count_all")
    bundle_offsets = find_run_offsets(*columns(counts, "group", "lang"))
    data, offsets = flatten_binary(counts["suffix"])
    return pa.table(
        {
            "group": counts["group"].take(bundle_offsets[:-1]),
            "lang": langs.dictionary.take(counts["lang"].take(bundle_offsets[:-1])),
            "suffixes": binary_array(data, offsets[bundle_offsets]),
            "leaves": binary_array(leaves, bundle_offsets),
        }
    )


def build_subtree(
    bundles: pa.Table, prune_depth: int, min_count: int
) -> Iterator[TreeLevel]:
    """Yield the suffix tree of ``bundles`` level by level, starting from one root per language.

    Each iteration moves every leaf to the child node for its next word. From ``prune_depth`` onwards, all
    of a node's leaves are in this group, so branches with a count below ``min_count`` are pruned. Shallower
    nodes also have leaves in other groups and are always kept. Words are compared as bytes, not by hash.
    """
    data, (leaf_bytes, leaf_offsets) = flatten_binary(bundles["suffixes"])[
        0
    ], flatten_binary(bundles["leaves"])
    words = binary_array(data, np.append(0, np.flatnonzero(data == SPACE) + 1))
    leaves = leaf_bytes.view(LEAF_DTYPE)
    word_offsets = lengths_to_offsets(leaves["words"])
    bundle_ids = np.arange(len(bundles), dtype=np.int32).repeat(
        np.diff(leaf_offsets) // LEAF_DTYPE.itemsize
    )
    active = np.arange(len(leaves))
    nodes = _dictionary_indices(as_contiguous_array(bundles["lang"]))[bundle_ids]
    depth = 0
    while len(active):
        totals, sample_leaves = np.zeros((2, nodes.max() + 1), np.int64)
        np.add.at(totals, nodes, leaves["total"][active].astype(np.int64))
        sample_leaves[nodes] = active
        keep_mask = totals >= (min_count if depth >= prune_depth else 1)
        leaf_ids = sample_leaves[keep_mask]
        phrases = _extract_phrases(
            words, word_offsets[leaf_ids], np.full(len(leaf_ids), depth)
        )
        yield TreeLevel(
            bundle_ids[leaf_ids], pc.binary_slice(phrases, 0, -1), totals[keep_mask]
        )

        can_descend = keep_mask[nodes] & (leaves["words"][active] > depth)
        active = active[can_descend]
        edges = _dictionary_indices(words.take(word_offsets[active] + depth))
        nodes = _dictionary_indices(pa.array(nodes[can_descend] << 32 | edges))
        depth = depth + 1


def _extract_phrases(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flatten_binary(words.take(concat_ranges(starts, lengths)))
    return binary_array(data, offsets[lengths_to_offsets(lengths)])


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _partition_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. The hashes are used only for partitioning."""
    lengths = np.diff(offsets)
    windows = uint64_windows(data)
    shifts = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    heads = windows[offsets[:-1]] << shifts
    tails = windows[np.maximum(offsets[:-1], offsets[1:] - 8)] << shifts
    return splitmix64(heads + lengths.astype(np.uint64)) ^ tails
