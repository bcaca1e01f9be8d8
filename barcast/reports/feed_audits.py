"""Audits of the price sources: revisions, reconciliation, gaps and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from barcast.functions.numeric import percent_change
from barcast.functions.tickers import KOREAN_SUFFIX, is_digits, get_market, to_symbol
from barcast.functions.timeline import BY_TICKER, Timeline
from barcast.operators.market import TREND_SERIES, pivot_market_series
from barcast.operators.screens import fits_broadcast
from barcast.runtime import materialize, shuffle_partitions
from barcast.sources.prices import BAR_KEY, valid_rows
from barcast.sources.tables import FETCH_ORDER

# KOSDAQ, Korea's secondary market, has the same trading calendar as KOSPI.
KOSDAQ_SUFFIX = ".KQ"
# Each HyperLogLog sketch has 2**15 registers, for a standard error of 0.6%.
SKETCH_LG_CONFIG_K = 15
# Ranges are hash-partitioned across tasks, so each task needs several to balance the load.
RANGES_PER_TASK = 8


def summarize_revisions(feed: DataFrame) -> DataFrame:
    """Summarize the frequency and size of close revisions for each bar with multiple valid versions.

    A map-side aggregation finds the revised bars, and only their versions are processed further. A
    frequently polled bar may have too many versions to sort in one task. To handle this skew, versions
    are range-partitioned evenly and summarized per range, and the partial summaries are then merged.
    """
    close = col("close_px")
    versions = valid_rows(feed).select(*BAR_KEY, *FETCH_ORDER, close)
    bars = versions.groupBy(*BAR_KEY).agg(
        (F.min("row_id") < F.max("row_id")).alias("is_revised")
    )
    revised_keys = materialize(bars.filter("is_revised").select(*BAR_KEY))
    revised_keys = (
        broadcast(revised_keys)
        if fits_broadcast(revised_keys, "ticker")
        else revised_keys
    )
    initial_summaries = (
        materialize(versions.join(revised_keys, list(BAR_KEY), "left_semi"))
        .distinct()
        .repartitionByRange(
            RANGES_PER_TASK * shuffle_partitions(feed.sparkSession),
            *BAR_KEY,
            *FETCH_ORDER
        )
        .withColumns(
            {
                "range_no": spark_partition_id(),
                "versions": lit(1),
                "close_changes": lit(0),
                "first_close": close,
                "last_close": close,
                "max_step": lit(0.0),
            }
        )
    )
    by_range = _merge_revision_summaries(
        initial_summaries, [*BAR_KEY, "range_no"], FETCH_ORDER
    )
    by_bar = _merge_revision_summaries(by_range, BAR_KEY, ["range_no"])
    return by_bar.filter(col("versions") > 1).withColumnRenamed(
        "fetched_at", "last_fetched_at"
    )


def _merge_revision_summaries(
    summaries: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge summaries of consecutive versions, including close changes across their boundaries."""
    window = Window.partitionBy(*key).orderBy(*order_by)
    previous_close = lag("last_close").over(window)
    row_number = F.row_number().over(window)
    return (
        summaries.withColumns(
            {"step": F.abs(col("first_close") - previous_close), "place": row_number}
        )
        .groupBy(*key)
        .agg(
            F.sum("versions").alias("versions"),
            (F.sum("close_changes") + count_if(col("step") > 0)).alias("close_changes"),
            min_by("first_close", "place").alias("first_close"),
            max_by("last_close", "place").alias("last_close"),
            F.max(greatest("max_step", "step")).alias("max_step"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )


def reconcile_sources(korean_bars: DataFrame, world_bars: DataFrame) -> DataFrame:
    """Compare the date coverage, closes and volumes of the two sources for each Korean symbol."""
    symbol = to_symbol("ticker")
    is_korean_ticker = is_digits(symbol) & (
        col("ticker") == concat(symbol, lit(KOREAN_SUFFIX))
    )
    values = struct("close_px", "volume")
    korean = korean_bars.select("symbol", "bar_date", values.alias("korean"))
    world = world_bars.filter(is_korean_ticker).select(
        symbol.alias("symbol"), "bar_date", values.alias("world")
    )
    close_diff_pct = F.abs(percent_change("korean.close_px", "world.close_px"))
    return (
        korean.join(world, ["symbol", "bar_date"], "full")
        .groupBy("symbol")
        .agg(
            count_if(isnotnull("korean") & isnotnull("world")).alias("matched"),
            count_if(isnull("world")).alias("only_korean"),
            count_if(isnull("korean")).alias("only_world"),
            count_if(col("korean.close_px") != col("world.close_px")).alias(
                "close_diffs"
            ),
            count_if(col("korean.volume") != col("world.volume")).alias("volume_diffs"),
            F.max(close_diff_pct).alias("max_close_gap"),
        )
    )


def find_missing_sessions(feed: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Find gaps between a ticker's consecutive bars and count the trading sessions missing from each.

    Indicators and labels use row offsets, so they treat such a gap as a single day. An open-ended gap
    has a null bar_date. An exchange's trading sessions are the dates on which its index has a close.
    """
    session_counts = _cumulative_session_counts(index_closes)
    totals = session_counts.groupBy("exchange").agg(
        F.max("bar_date").alias("end"), F.max("sessions_through").alias("all")
    )
    # The cumulative count is zero before the index history starts, and the total after it ends.
    default_count = when(col("bar_date") > col("end"), col("all")).otherwise(0)
    count_before, count_through = (
        coalesce(name, default_count)
        for name in ("sessions_before", "sessions_through")
    )
    is_kosdaq = col("ticker").endswith(KOSDAQ_SUFFIX)
    return (
        valid_rows(feed)
        .select(*BAR_KEY)
        .distinct()
        .withColumn("exchange", when(is_kosdaq, "KR").otherwise(get_market("ticker")))
        .join(broadcast(totals), "exchange")
        .join(broadcast(session_counts), ["exchange", "bar_date"], "left")
        .select(
            "ticker",
            col("bar_date").alias("previous_date"),
            BY_TICKER.shift("bar_date", -1).alias("next_date"),
            "exchange",
            (coalesce(BY_TICKER.shift(count_before, -1), "all") - count_through).alias(
                "missed_sessions"
            ),
        )
        .withColumnRenamed("next_date", "bar_date")
        .filter(col("missed_sessions") > 0)
    )


def _cumulative_session_counts(index_closes: DataFrame) -> DataFrame:
    """Return cumulative session counts, with one narrow row per exchange and calendar day of index history."""
    by_exchange = Timeline(("exchange",))
    last_day = coalesce(date_sub(by_exchange.shift("bar_date", -1), 1), "bar_date")
    return (
        pivot_market_series(index_closes, TREND_SERIES)
        .unpivot("bar_date", list(TREND_SERIES.values()), "exchange", "close_px")
        .filter(isnotnull("close_px"))
        .withColumns({"sessions_through": by_exchange.position(), "last_day": last_day})
        .select(
            "*", posexplode(sequence("bar_date", "last_day")).alias("days_after", "day")
        )
        .select(
            "exchange",
            col("day").alias("bar_date"),
            "sessions_through",
            (col("sessions_through") - (col("days_after") == 0).cast("int")).alias(
                "sessions_before"
            ),
        )
    )


def estimate_feed_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per fetch month, and cumulative distinct bars.

    Only fixed-size sketches are shuffled, and the cumulative union processes one row per month.
    """
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        valid_rows(feed)
        .groupBy(trunc(col("fetched_at").cast("date"), "month").alias("month_start"))
        .agg(
            count("*").alias("valid_rows"),
            hll_sketch_agg(xxhash64("ticker"), SKETCH_LG_CONFIG_K).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), SKETCH_LG_CONFIG_K).alias("bars"),
        )
        .withColumns(
            {
                "tickers": hll_sketch_estimate("tickers"),
                "bars": hll_sketch_estimate("bars"),
                "bars_so_far": hll_sketch_estimate(
                    hll_union_agg("bars").over(cumulative_window)
                ),
            }
        )
    )
