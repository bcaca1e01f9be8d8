"""Validate the worldwide price feed and deduplicate it to one clean bar per ticker and date."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod

from barcast import runtime
from barcast.functions.dates import Lookback, exchange_date, exchange_time
from barcast.functions.numeric import finite_or_null, is_valid_price
from barcast.operators.latest import latest_per_key
from barcast.operators.screens import reduce_for_tickers
from barcast.runtime import materialize, repartition_by_key
from barcast.sources.tables import FETCH_ORDER
from barcast.sources.validation import (
    Checks,
    filter_failing_rows,
    passes_checks,
    with_failure_reason,
)

BAR_KEY = ("ticker", "bar_date")
BAR_VALUES = ("open_px", "close_px", "volume")
SALT_BUCKETS = 64


def value_checks() -> Checks:
    """Return the checks shared by all bar sources. High and low are not validated, as nothing reads them."""
    return {
        "bad_open": is_valid_price("open_px"),
        "bad_close": is_valid_price("close_px"),
        "bad_volume": col("volume") >= 0,
    }


def feed_checks() -> Checks:
    return {
        "no_ticker": col("ticker") != "",
        "no_time": isnotnull("bar_ts"),
        **value_checks(),
    }


def with_bar_date(feed: DataFrame) -> DataFrame:
    return feed.withColumn("bar_date", exchange_date("bar_ts", "utc_offset"))


def valid_rows(feed: DataFrame) -> DataFrame:
    """Return all valid versions of each bar, with bar_date added."""
    return with_bar_date(feed.filter(passes_checks(feed_checks())))


def invalid_rows(feed: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with bar_date and the failure reason added."""
    return filter_failing_rows(with_bar_date(feed), feed_checks())


def checked_rows(feed: DataFrame) -> DataFrame:
    """Return all rows with bar_date and the failure reason, which is null for valid rows."""
    return with_failure_reason(with_bar_date(feed), feed_checks())


def clean_bars(
    feed: DataFrame,
    value_cols: Sequence[str] = BAR_VALUES,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Return ``value_cols`` from each bar's last fetched valid version, optionally limited to ``tickers``.

    ``tickers`` must be distinct. An invalid row never supersedes a valid one.
    """

    def deduplicate(versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, BAR_KEY, FETCH_ORDER).select(
            *BAR_KEY, *value_cols
        )

    valid = valid_rows(feed).select(
        *dict.fromkeys([*BAR_KEY, *FETCH_ORDER, *value_cols])
    )
    if tickers is None:
        return deduplicate(valid)
    return reduce_for_tickers(valid, tickers, deduplicate)


def bars_by_ticker(
    feed: DataFrame, value_cols: Sequence[str] = BAR_VALUES, spread_small: bool = True
) -> DataFrame:
    """Return all clean bars partitioned by ticker for window functions, with task size independent of feed size.

    If ``spread_small`` is False, a feed that fits in one task keeps Spark's default partitioning.
    """
    bars = clean_bars(feed, value_cols)
    n_rows = feed.count()
    return (
        repartition_by_key(bars, "ticker", rows=n_rows)
        if spread_small or n_rows > runtime.ROWS_PER_TASK
        else bars
    )


def full_bars(feed: DataFrame) -> DataFrame:
    """Return clean OHLCV bars with their fetch timestamp. Non-finite high and low prices become null."""
    bars = clean_bars(
        feed, ["open_px", "high_px", "low_px", "close_px", "volume", "fetched_at"]
    )
    return bars.withColumns(
        {name: finite_or_null(name) for name in ("high_px", "low_px")}
    )


def recent_bars(
    feed: DataFrame,
    as_of: dt.date,
    lookback: Lookback,
    value_cols: Sequence[str] = BAR_VALUES,
    tickers: DataFrame | None = None,
) -> DataFrame:
    """Return the clean bars within ``lookback``. Spark pushes the date filter down below the shuffle."""
    return clean_bars(feed, value_cols, tickers).filter(
        lookback.covers("bar_date", as_of)
    )


def quarantine_report(feed: DataFrame) -> DataFrame:
    """Return each distinct invalid row with its count and a ``covered`` flag, true if the bar has a valid version.

    Invalid rows may be skewed towards one bar or the missing ticker, so the final join is salted. Each
    bar is looked up only under the salts that occur in its rows, usually just one.
    """
    invalid = invalid_rows(feed)
    invalid_counts = materialize(
        invalid.groupBy(*invalid.columns).agg(count("*").alias("copies"))
    )
    salted = invalid_counts.withColumn(
        "salt", pmod(F.hash("row_id"), lit(SALT_BUCKETS))
    )
    covered_keys = (
        salted.select(*BAR_KEY, "salt")
        .distinct()
        .join(valid_rows(feed).select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi")
        .withColumn("covered", lit(True))
    )
    return (
        salted.join(covered_keys, [*BAR_KEY, "salt"], "left")
        .drop("salt")
        .na.fill({"covered": False})
    )


def normalize_bars(
    df: DataFrame, column_mapping: Mapping[str, str], timezone: str | None = None
) -> DataFrame:
    """Normalize another vendor's table to the common bar schema, dropping invalid rows.

    ``column_mapping`` renames its columns to ticker, bar_ts, open_px, close_px and volume. ``timezone`` is
    the exchange time zone; see ``exchange_time`` for how each timestamp type is interpreted. Only the
    latest row per ticker and exchange date is kept.
    """
    renamed = df.withColumnsRenamed(dict(column_mapping))
    typed = renamed.select(
        col("ticker").cast("string"),
        exchange_time(col("bar_ts"), dict(renamed.dtypes)["bar_ts"], timezone).alias(
            "bar_ts"
        ),
        col("open_px").try_cast("double"),
        col("close_px").try_cast("double"),
        col("volume").try_cast("bigint"),
    )
    valid = typed.filter(passes_checks(feed_checks())).withColumn(
        "bar_date", col("bar_ts").cast("date")
    )
    return latest_per_key(valid, BAR_KEY, ["bar_ts"]).select(*BAR_KEY, *BAR_VALUES)
