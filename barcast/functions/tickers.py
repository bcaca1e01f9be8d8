"""Normalize tickers and map them to published symbols and markets."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, when

from barcast.functions.numeric import as_column

# Suffix that the global data source uses for stocks on the Korean main board (KOSPI).
KOREAN_SUFFIX = ".KS"


def is_digits(text: Column | str) -> Column:
    """Check that a string is one or more ASCII digits. A trailing newline does not match."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def to_ticker(entry: Column | str) -> Column:
    """Append the Korean suffix to a numeric stock code. Leave other values unchanged."""
    entry = as_column(entry)
    return when(is_digits(entry), concat(entry, lit(KOREAN_SUFFIX))).otherwise(entry)


def to_symbol(ticker: Column | str) -> Column:
    return replace(ticker, lit(KOREAN_SUFFIX), lit(""))


def is_korean(symbol: Column | str) -> Column:
    """Check whether a symbol is priced in won and served by the Korean data source."""
    return is_digits(symbol)


def get_market(ticker: Column | str) -> Column:
    """Return the market whose trend applies to the ticker, 'KR' or 'US'.

    This rule differs from ``is_korean``: '0001A0.KS' follows the Korean trend but is displayed in
    dollars. Both functions treat '035720.KQ' as 'US'.
    """
    ticker = as_column(ticker)
    return when(ticker.contains(KOREAN_SUFFIX) | is_digits(ticker), "KR").otherwise(
        "US"
    )
