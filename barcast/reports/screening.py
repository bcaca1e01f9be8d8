"""Screening reports that apply the jobs' checks and rules to the whole market instead of the watch lists."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    get,
    lit,
    max_by,
    percentile_approx,
    struct,
    trunc,
    when,
)

from barcast.functions.tickers import get_market
from barcast.functions.timeline import BY_TICKER
from barcast.operators import indicators
from barcast.operators.labels import with_next_return
from barcast.operators.latest import latest_per_key
from barcast.operators.market import attach_regime, market_regime, market_regime_history
from barcast.operators.screens import (
    RECENT_BARS,
    has_spike_in_window,
    qualify,
    keep_last_rows,
)
from barcast.plans.jobs import DIRECTION_JOB, PULLBACK_JOB, RETURN_JOB
from barcast.sources.prices import BAR_KEY, BAR_VALUES, recent_bars, valid_rows
from barcast.sources.tables import FETCH_ORDER

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_latest_bars(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each ticker's latest bar on or before ``as_of``, with its age in days.

    This is the latest version of the latest date, so a single aggregation over the raw feed is enough.
    """
    versions = valid_rows(feed).select(*BAR_KEY, *BAR_VALUES, *FETCH_ORDER)
    eligible_versions = versions.filter(col("bar_date") <= as_of)
    return latest_per_key(
        eligible_versions, ["ticker"], ["bar_date", *FETCH_ORDER]
    ).select(
        *BAR_KEY, *BAR_VALUES, datediff(lit(as_of), "bar_date").alias("days_stale")
    )


def check_history_lengths(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Count each ticker's bars in every job's lookback and flag whether they meet the job's minimum."""
    counts, checks = [], []
    for job in (RETURN_JOB, PULLBACK_JOB, DIRECTION_JOB):
        period = f"{job.lookback.months // 12}y"
        bar_count = count_if(job.lookback.covers("bar_date", as_of))
        counts.append(bar_count.alias(f"bars_{period}"))
        checks.append((bar_count >= job.min_bars).alias(f"enough_{period}"))
    return (
        valid_rows(feed)
        .select(*BAR_KEY)
        .distinct()
        .groupBy("ticker")
        .agg(*counts, *checks)
    )


def find_recent_spikes(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Return tickers with a recent volume spike, with their latest close and its distance from the high."""
    bars = recent_bars(feed, as_of, PULLBACK_JOB.lookback, ["close_px", "volume"])
    is_spike = col("vol_spike") == 1
    return (
        keep_last_rows(bars, RECENT_BARS + indicators.SPIKE_BARS - 1)
        .transform(indicators.with_volume_spike)
        .transform(indicators.with_distance_from_high)
        .transform(qualify, BY_TICKER.in_tail(RECENT_BARS))
        .groupBy("ticker")
        .agg(
            count_if(is_spike).alias("spikes"),
            F.max(when(is_spike, col("bar_date"))).alias("last_spike_date"),
            F.max("bar_date").alias("last_date"),
            max_by("close_px", "bar_date").alias("last_close"),
            max_by("dist_from_high", "bar_date").alias("dist_from_high"),
        )
        .filter(col("spikes") > 0)
    )


def find_pullback_candidates(
    feed: DataFrame, closes: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return tickers with a recent volume spike that are currently in a pullback, with their market trend."""
    candidates = find_recent_spikes(feed, as_of).filter(
        indicators.in_pullback(col("dist_from_high"))
    )
    return attach_regime(candidates, market_regime(closes, as_of)).select(
        "ticker", "last_date", "last_close", "dist_from_high", "market", "trend_ok"
    )


def summarize_signal_outcomes(bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Aggregate next-bar returns over the full history by market, recent spike, pullback and trend."""
    target_return = col("target_return")
    return (
        bars.transform(indicators.with_volume_spike)
        .transform(indicators.with_distance_from_high)
        .transform(with_next_return)
        .withColumn("recent_spike", has_spike_in_window())
        .filter(target_return.isNotNull())
        .transform(attach_regime, market_regime_history(closes), on=["bar_date"])
        .groupBy("market", "recent_spike", "in_pullback", "trend_ok")
        .agg(
            count("*").alias("bars"),
            count_if(target_return > 0).alias("up_bars"),
            avg(target_return).alias("mean_return"),
            F.min(target_return).alias("worst_return"),
        )
    )


def compute_feature_quantiles(bars: DataFrame) -> DataFrame:
    """Compute approximate monthly quantiles of three features per market, using mergeable sketches."""
    features = ["momentum", "rsi", "dist_from_high"]
    group_cols = ["market", "month_start"]
    summaries = [
        struct(
            count(feature).alias("value_count"),
            percentile_approx(
                feature, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("values"),
        ).alias(feature)
        for feature in features
    ]
    quantiles = [
        get("summary.values", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        bars.transform(indicators.with_momentum)
        .transform(indicators.with_distance_from_high)
        .transform(indicators.with_macd_and_rsi, "recursive")
        .withColumns(
            {"market": get_market("ticker"), "month_start": trunc("bar_date", "month")}
        )
        .groupBy(*group_cols)
        .agg(*summaries)
        .unpivot(group_cols, features, "feature", "summary")
        .select("feature", *group_cols, "summary.value_count", *quantiles)
        .filter(col("value_count") > 0)
    )
