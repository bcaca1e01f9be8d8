"""The Korean source, keyed by unsuffixed symbol, and routing between it and the worldwide feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, length, lit, when

from barcast.functions.dates import Lookback, parse_iso_date
from barcast.functions.tickers import is_korean, to_symbol
from barcast.operators.latest import latest_per_key
from barcast.sources.prices import BAR_KEY, value_checks
from barcast.sources.tables import FETCH_ORDER
from barcast.sources.validation import (
    Checks,
    filter_failing_rows,
    passes_checks,
    with_failure_reason,
)

KOREAN_LOOKBACK = Lookback(days=400)
# Takes a DataFrame of tickers and their symbols, and returns their bars from one source.
BarLookup = Callable[[DataFrame], DataFrame]


def valid_korean_rows(feed: DataFrame) -> DataFrame:
    """Return all valid versions of each bar. Trading halt days, which have an open of 0, are invalid."""
    price_cols = [col(name).cast("double") for name in ("open_px", "close_px")]
    valid = _with_bar_date(feed).filter(passes_checks(_checks()))
    return valid.select("symbol", "bar_date", *price_cols, "volume", *FETCH_ORDER)


def clean_korean_bars(feed: DataFrame) -> DataFrame:
    """Return the most recently fetched valid bar per symbol and date."""
    return latest_per_key(
        valid_korean_rows(feed), ["symbol", "bar_date"], FETCH_ORDER
    ).drop(*FETCH_ORDER)


def checked_korean_rows(feed: DataFrame) -> DataFrame:
    return with_failure_reason(_with_bar_date(feed), _checks())


def invalid_korean_rows(feed: DataFrame) -> DataFrame:
    return filter_failing_rows(_with_bar_date(feed), _checks())


def route_sources(
    tickers: DataFrame, korean_lookup: BarLookup, world_lookup: BarLookup
) -> DataFrame:
    """Return bars for ``tickers``, using the Korean source for Korean symbols and the worldwide feed otherwise.

    There is no fallback: a Korean symbol missing from the Korean source has no bars.
    """
    symbols = tickers.select("ticker", to_symbol("ticker").alias("symbol")).distinct()
    korean_symbols = symbols.filter(is_korean("symbol"))
    korean_bars = korean_lookup(korean_symbols).join(korean_symbols, "symbol")
    world_bars = world_lookup(symbols.filter(~is_korean("symbol")))

    def align_schema(bars: DataFrame, source: str) -> DataFrame:
        source_cols = [
            to_symbol("ticker").alias("symbol"),
            lit(source).alias("bar_source"),
        ]
        return bars.select(*BAR_KEY, *source_cols, *world_bars.drop(*BAR_KEY).columns)

    return align_schema(korean_bars, "korean").unionByName(
        align_schema(world_bars, "world")
    )


def _with_bar_date(feed: DataFrame) -> DataFrame:
    day = col("bar_day")
    iso_date = concat_ws("-", day.substr(1, 4), day.substr(5, 2), day.substr(7, 2))
    return feed.withColumn(
        "bar_date", parse_iso_date(when(length(day) == 8, iso_date).otherwise(day))
    )


def _checks() -> Checks:
    return {
        "no_symbol": col("symbol") != "",
        "bad_date": isnotnull("bar_date"),
        **value_checks(),
    }
