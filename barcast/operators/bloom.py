"""A DataFrame-backed Bloom filter for key sets too large to broadcast directly.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key hashes to one block and sets one
bit in each of its words. Building it takes one aggregation, and probing it takes one broadcast join.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

WORDS = 8
# This load gives a false positive rate of about 0.1%.
NAMES_PER_BLOCK = 32
# Caps the broadcast at about 100 MB. The false positive rate rises beyond 33 million keys.
MAX_BLOCKS = 1 << 20


def with_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row whose ``key`` is in ``keys_df`` and for a few false positives.

    ``rows`` is not shuffled. ``keys_df`` is read twice and may contain duplicates.
    """
    num_blocks = min(max(math.ceil(keys_df.count() / NAMES_PER_BLOCK), 1), MAX_BLOCKS)
    hashes = {
        "_block": pmod(xxhash64(key), lit(num_blocks)),
        "_picks": xxhash64(lit(WORDS), key),
    }
    masks = {f"_word_{i}": _bit_mask(i) for i in range(WORDS)}
    bloom_df = (
        keys_df.withColumns(hashes)
        .groupBy("_block")
        .agg(*(bit_or(masks[word]).alias(word) for word in masks))
    )
    all_bits_set = reduce(
        operator.and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    joined_df = rows.withColumns(hashes).join(broadcast(bloom_df), "_block", "left")
    return joined_df.withColumn(flag_col, all_bits_set.eqNullSafe(True)).drop(
        *hashes, *masks
    )


def _bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_picks, {6 * word_index}) & 63))")
