"""Row-level and ticker-level filters, e.g. ``qualify(bars, has_min_history(50))``."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    octet_length,
    row_number,
    when,
)

from barcast.functions.timeline import BY_TICKER, Timeline
from barcast.operators.bloom import with_bloom_filter_flag

# Number of bars for which a volume spike counts as recent, including the spike bar.
RECENT_BARS = 15
# Size limit for broadcasting ticker keys, and the per-row overhead on top of the key's bytes.
MAX_BROADCAST_BYTES = 128 * 2**20
BROADCAST_ROW_BYTES = 64


def restrict_to_universe(frame: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in ``universe``. Duplicates in ``universe`` do not duplicate rows.

    The universe grows with the data, so broadcasting is left to Spark's size threshold.
    """
    return frame.join(universe.select("ticker"), "ticker", "left_semi")


def fits_broadcast(keys_df: DataFrame, key: str) -> bool:
    """Check whether a narrow DataFrame with the string column ``key`` is small enough to broadcast."""
    size_bytes = (
        keys_df.agg(F.sum(octet_length(key) + BROADCAST_ROW_BYTES)).first()[0] or 0
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def with_candidate_flag(
    raw: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` at scan time, true for rows whose key is in ``keys_df``, which must be distinct.

    Small key sets use a broadcast join. Larger ones use a Bloom filter, which allows rare false positives.
    """
    if not fits_broadcast(keys_df, key):
        return with_bloom_filter_flag(raw, keys_df, key, flag_col)
    flags = broadcast(keys_df.select(key, lit(True).alias(flag_col)))
    return raw.join(flags, key, "left").na.fill({flag_col: False})


def reduce_for_tickers(
    raw: DataFrame,
    tickers: DataFrame,
    reduction: Callable[[DataFrame], DataFrame],
    key: str = "ticker",
) -> DataFrame:
    """Apply a per-ticker ``reduction`` to raw rows, for the given ``tickers`` only.

    If the tickers fit in a broadcast, all other rows are dropped at scan time. Otherwise a Bloom filter
    drops nearly all of them and the exact semi-join runs after the reduction, since joining raw rows by
    ticker would send all of a hot key's rows to one task.
    """
    keys_df = tickers.select(key)
    if fits_broadcast(keys_df, key):
        return reduction(raw.join(broadcast(keys_df), key, "left_semi"))
    candidates = (
        with_bloom_filter_flag(raw, keys_df, key, "_listed")
        .filter("_listed")
        .drop("_listed")
    )
    return reduction(candidates).join(keys_df, key, "left_semi")


def qualify(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition containing window expressions, like SQL's QUALIFY."""
    return (
        frame.withColumn("_qualifies", condition)
        .filter("_qualifies")
        .drop("_qualifies")
    )


def has_min_history(rows: int, timeline: Timeline = BY_TICKER) -> Column:
    """Check whether the row's ticker has at least ``rows`` rows."""
    return timeline.length() >= rows


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are non-null. Warm-up bars lack features, and the last bar lacks a label."""
    return reduce(operator.and_, (isnotnull(name) for name in columns))


def has_min_valid_rows(
    is_valid: Column, rows: int, timeline: Timeline = BY_TICKER
) -> Column:
    """Check whether the row's ticker has at least ``rows`` rows that satisfy ``is_valid``."""
    return count_if(is_valid).over(timeline.whole) >= rows


def has_spike_in_window(
    rows: int = RECENT_BARS, timeline: Timeline = BY_TICKER
) -> Column:
    """Check whether vol_spike is set in the trailing ``rows`` bars, including the current one."""
    return F.max("vol_spike").over(timeline.trailing(rows)) == 1


def has_recent_spike(rows: int = RECENT_BARS, timeline: Timeline = BY_TICKER) -> Column:
    """Check whether vol_spike is set in the last ``rows`` bars of the row's ticker."""
    spike_position = when(col("vol_spike") == 1, timeline.position())
    bars_since_spike = timeline.length() - F.max(spike_position).over(timeline.whole)
    return coalesce(bars_since_spike < rows, lit(False))


def keep_last_rows(
    frame: DataFrame, rows: int, timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Keep each ticker's last ``rows`` rows. Each map task shuffles at most that many rows per ticker."""
    newest_first = Window.partitionBy(*timeline.key).orderBy(desc(timeline.order))
    ranked = frame.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter(col("_rank") <= rows).drop("_rank")
