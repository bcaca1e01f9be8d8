"""Closing prices of the market series. This source is optional: jobs continue without it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from barcast.functions.numeric import is_valid_price
from barcast.operators.latest import latest_per_key
from barcast.operators.market import MARKET_SERIES
from barcast.sources.outages import load_if_readable
from barcast.sources.tables import FETCH_ORDER, Inputs
from barcast.sources.validation import filter_failing_rows


def valid_closes(feed: DataFrame) -> DataFrame:
    """Return all valid versions of each close for the series in ``MARKET_SERIES``."""
    return feed.filter(
        col("series").isin(*MARKET_SERIES)
        & isnotnull("bar_date")
        & is_valid_price("close_px")
    )


def invalid_closes(feed: DataFrame) -> DataFrame:
    """Return rows of any series with a missing date or an invalid close, with the failure reason."""
    return filter_failing_rows(
        feed,
        {"bad_date": isnotnull("bar_date"), "bad_close": is_valid_price("close_px")},
    )


def clean_closes(feed: DataFrame) -> DataFrame:
    """Return the most recently fetched valid close per series and date."""
    closes = latest_per_key(valid_closes(feed), ["series", "bar_date"], FETCH_ORDER)
    return closes.select("series", "bar_date", "close_px")


def read_market(inputs: Inputs) -> DataFrame:
    """Read the clean closes, or return an empty DataFrame if the source is missing or any part is unreadable."""
    closes = load_if_readable(inputs, "index_closes", clean_closes)
    return closes or clean_closes(inputs.no_rows("index_closes"))
