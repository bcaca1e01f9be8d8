"""Performance reports for published forecasts and comparisons across job versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    product,
    row_number,
    when,
)

from barcast.functions.numeric import percent_change
from barcast.functions.tickers import to_ticker
from barcast.functions.timeline import Timeline
from barcast.operators.asof import asof_join
from barcast.operators.labels import with_intraday_label, with_next_return
from barcast.plans.jobs import DIRECTION_JOB, JOBS
from barcast.runtime import materialize
from barcast.sources.prices import clean_bars


def with_outcomes(
    forecasts: DataFrame, feed: DataFrame, start: str = "as_of"
) -> DataFrame:
    """Add next_date, actual_return and hit using the latest bar on or before ``start`` and the next bar.

    Returns are open-to-close for the direction job and close-to-close for the others. A forecast is a hit
    if the predicted and actual returns are both positive, or neither is. All three columns are null if
    either bar is missing.
    """
    bars = clean_bars(
        feed, ["open_px", "close_px"], forecasts.select("ticker").distinct()
    )
    labelled_bars = with_intraday_label(with_next_return(bars))
    actual = when(
        col("job_version") == DIRECTION_JOB.version, col("intraday_return")
    ).otherwise(col("target_return"))
    is_hit = (col("predicted_return") > 0) == (actual > 0)
    return (
        asof_join(
            forecasts,
            labelled_bars,
            start,
            ["next_date", "intraday_return", "target_return"],
        )
        .withColumns({"actual_return": actual, "hit": is_hit})
        .drop("intraday_return", "target_return")
    )


def resolve_forecasts(published: DataFrame, feed: DataFrame) -> DataFrame:
    """Return published forecasts that have a predicted return, a score and an actual return."""
    forecasts = _filter_numeric_forecasts(published).select(
        "job_version",
        "as_of",
        to_ticker("symbol").alias("ticker"),
        "predicted_return",
        "score",
    )
    return with_outcomes(materialize(forecasts), feed).filter(
        isnotnull("actual_return")
    )


def accuracy_by_run(resolved: DataFrame) -> DataFrame:
    """Compute win rate and mean absolute error (in percentage points) per job version and date."""
    abs_error = F.abs(col("predicted_return") - col("actual_return"))
    return resolved.groupBy("job_version", "as_of").agg(
        *_win_rate_aggregates(), avg(abs_error).alias("mean_abs_error")
    )


def compute_calibration(resolved: DataFrame) -> DataFrame:
    """Compute win rate per job version and ten-point confidence score band."""
    score_band = (floor(col("score") / 10.0) * 10.0).try_cast("bigint")
    return resolved.groupBy("job_version", score_band.alias("score_band")).agg(
        *_win_rate_aggregates(),
        avg("score").alias("mean_score"),
        avg("actual_return").alias("mean_actual_return"),
    )


def compute_consensus(published: DataFrame) -> DataFrame:
    """Pivot predicted returns by job version and report whether the versions agree on direction."""
    version = col("job_version")
    predicted = col("predicted_return")
    versions = [job.version for job in JOBS]
    consensus = (
        when(count("*") == 1, "single")
        .when(F.min(predicted) > 0, "up")
        .when(F.max(predicted) <= 0, "down")
        .otherwise("mixed")
    )
    return_cols = [
        F.max(when(version == v, predicted)).alias(f"return_{v}") for v in versions
    ]
    return (
        _filter_numeric_forecasts(published)
        .filter(version.isin(versions))
        .groupBy("as_of", "symbol")
        .agg(
            *return_cols,
            count("*").cast("int").alias("versions"),
            avg("score").alias("mean_score"),
            consensus.alias("consensus"),
        )
    )


def select_top_picks(published: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each run's highest-scoring positive forecasts.

    Each map task keeps only its local top N before the shuffle.
    """
    rank_window = Window.partitionBy("job_version", "as_of").orderBy(
        desc("score"), desc("predicted_return"), "symbol"
    )
    return (
        _filter_numeric_forecasts(published)
        .filter(col("predicted_return") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "job_version",
            "as_of",
            "place",
            "symbol",
            "score",
            "predicted_return",
            "pred",
        )
    )


def compute_pick_returns(published: DataFrame, feed: DataFrame) -> DataFrame:
    """Backtest an equal-weighted portfolio of each run's top picks, held for one bar, ignoring costs.

    Returns the mean return, cumulative compounded return and drawdown per job version and date, all in
    percent. Picks without an actual return are excluded.
    """
    by_version = Timeline(("job_version",), "as_of")
    growth = col("growth")
    peak = greatest(lit(1.0), F.max(growth).over(by_version.so_far))
    return (
        resolve_forecasts(select_top_picks(published), feed)
        .groupBy("job_version", "as_of")
        .agg(count("*").alias("picks"), avg("actual_return").alias("mean_return"))
        .withColumn(
            "growth", product(1 + col("mean_return") / 100).over(by_version.so_far)
        )
        .withColumns(
            {
                "total_return": (growth - 1) * 100,
                "drawdown": percent_change(growth, peak),
            }
        )
        .drop("growth")
    )


def _filter_numeric_forecasts(published: DataFrame) -> DataFrame:
    return published.filter(isnotnull("predicted_return") & isnotnull("score"))


def _win_rate_aggregates() -> list[Column]:
    forecast_count = count("*")
    hit_count = count_if("hit")
    return [
        forecast_count.alias("forecasts"),
        hit_count.alias("hits"),
        (hit_count / forecast_count).alias("win_rate"),
    ]
