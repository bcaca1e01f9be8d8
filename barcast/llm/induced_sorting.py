"""Suffix array and longest common prefix (LCP) construction for one shard within a single task.

Suffixes are sorted by induced sorting (SA-IS; Nong, Zhang and Chan, 2009). The permuted LCP array is
computed in text order from the irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np

from barcast.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets

PENDING = -1
# Bounds on how many slots an induction pass looks ahead for the first pending slot.
MIN_STRETCH, MAX_STRETCH = 256, 1 << 15
MIN_VECTORIZED_BATCH = 128
WORD_BATCH_SIZE = 1 << 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    symbols = np.zeros(len(text) + 1, np.int32)
    np.add(text, 1, out=symbols[:-1], dtype=np.int32)
    return _sort_suffixes(symbols)[1:]


def permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the preceding suffix in sorted order.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than the
    value at the previous position. Only irreducible values are computed by direct comparison.
    """
    size = len(text)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (np.roll(text, 1) == text[predecessors - 1])
        & (predecessors > 0)
        & (predecessors < size)
    )
    is_reducible[:1] = False
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def uint64_windows(text: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position, including the end, as a zero-padded little-endian integer."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique zero sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate(([False], is_s_type[1:] & ~is_s_type[:-1]))
    lms_positions = np.flatnonzero(is_lms)
    induce = _InducedSorter(symbols, is_s_type)
    approx_order = induce(lms_positions[_stable_argsort(symbols[lms_positions])])
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        approx_order[is_lms[approx_order]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    all_unique = ranks.max() + 1 == len(ranks)
    return induce(lms_positions[lms_order if all_unique else _sort_suffixes(ranks)])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols has its last suffix's type."""
    run_offsets = find_run_offsets(symbols)
    run_symbols = symbols[run_offsets[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_offsets)
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring from one leftmost S-type (LMS) position to the next."""
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[order]
    is_duplicate = np.concatenate(([False], lengths[1:] == lengths[:-1]))
    candidates = np.flatnonzero(is_duplicate)
    positions = concat_ranges(starts[candidates], lengths[candidates])
    prev_positions = positions + np.repeat(
        starts[candidates - 1] - starts[candidates], lengths[candidates]
    )
    is_duplicate[
        np.repeat(candidates, lengths[candidates])[
            symbols[positions] != symbols[prev_positions]
        ]
    ] = False
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = np.cumsum(~is_duplicate) - 1
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from an ordering of the LMS suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self.symbols = symbols
        bucket_sizes = np.bincount(
            2 * symbols + is_s_type, minlength=2 * symbols.max() + 2
        )
        self.buckets = lengths_to_offsets(bucket_sizes)[::2]
        self.smaller_slots = np.repeat(
            np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes
        )
        self.larger_before = np.roll(np.where(is_s_type, -1, symbols), 1)
        self.smaller_before = np.roll(np.where(is_s_type, symbols, -1), 1)
        self.smaller_before[0] = -1

    def __call__(self, lms_suffixes: np.ndarray) -> np.ndarray:
        # Suffix 0 induces nothing, so it is a safe placeholder for slots that the first pass leaves empty.
        order = np.where(self.smaller_slots, np.int32(0), np.int32(PENDING))
        tail_offsets = len(order) - self.buckets[1:]
        _append(
            order[::-1],
            tail_offsets.copy(),
            self.symbols[lms_suffixes[::-1]],
            lms_suffixes[::-1],
        )
        _scan(order, self.buckets[:-1].copy(), self.larger_before)
        order[1:][self.smaller_slots[1:]] = PENDING
        _scan(order[::-1], tail_offsets, self.smaller_before)
        return order


def _scan(order: np.ndarray, next_free: np.ndarray, prev_symbols: np.ndarray) -> None:
    """Run one induction pass over ``order``, appending each suffix's predecessor to its bucket.

    All slots before the first pending one are final, so they are processed as one vectorized batch. If the
    batch is too small to be worth vectorizing, as in a run of one symbol, the next slots are processed sequentially.
    """
    position, lookahead = 0, MIN_STRETCH
    while position < len(order):
        window = order[position : position + lookahead]
        min_index = window.argmin()
        batch_size = min_index if window[min_index] == PENDING else len(window)
        if batch_size < MIN_VECTORIZED_BATCH:
            batch_size = MIN_STRETCH
            _induce_sequentially(
                memoryview(order),
                position,
                memoryview(next_free),
                memoryview(prev_symbols),
            )
        else:
            symbols = prev_symbols.take(window[:batch_size])
            (active,) = (symbols >= 0).nonzero()
            if len(active):
                active = active[_stable_argsort(symbols[active])]
                _append(order, next_free, symbols[active], window[active] - 1)
        position += batch_size
        lookahead = min(4 * batch_size, MAX_STRETCH)


def _induce_sequentially(
    order: memoryview, start: int, next_free: memoryview, prev_symbols: memoryview
) -> None:
    for suffix in order[start : start + MIN_STRETCH]:
        if (symbol := prev_symbols[suffix]) >= 0:
            order[next_free[symbol]] = suffix - 1
            next_free[symbol] += 1


def _append(
    order: np.ndarray, next_free: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Write suffixes to the next free slots of their buckets. The input must be grouped by symbol."""
    is_boundary = np.ones(len(symbols) + 1, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    (run_offsets,) = is_boundary.nonzero()
    buckets = symbols[run_offsets[:-1]]
    counts = run_offsets[1:] - run_offsets[:-1]
    order[
        (next_free[buckets] - run_offsets[:-1]).repeat(counts) + np.arange(len(symbols))
    ] = suffixes
    next_free[buckets] += counts


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    keys = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    keys.sort()
    return keys & 0xFFFFFFFF


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes. The stride grows as fewer pairs still match."""
    words = uint64_windows(text)
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, stride = np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(stride)
        left_words, right_words = (
            words[np.minimum(starts[active, None] + offsets, len(text))]
            for starts in (left, right)
        )
        mismatches = (left_words ^ right_words).view(np.uint8) != 0
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, 8 * stride)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        stride = min(2 * stride, 1 + WORD_BATCH_SIZE // max(len(active), 1))
    return np.minimum(lengths, max_lengths)
