"""Read and parse watch lists, the JSON arrays of tickers to forecast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    isnull,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from barcast.functions.json_text import parse_json_strict, string_or_null
from barcast.functions.tickers import is_korean, get_market, to_symbol, to_ticker
from barcast.sources.outages import load_if_readable
from barcast.sources.tables import Inputs

# Fallback tickers for a failed list. The direction job uses the Korean defaults.
DEFAULT_TICKERS = ("005930.KS", "000660.KS", "AAPL", "TSLA")
KOREAN_DEFAULT_TICKERS = ("005930.KS", "000660.KS", "035420.KS", "068270.KS")
# Sort order for deduplicating the responses for a list. The latest is kept.
LIST_RESPONSE_ORDER = ("fetched_at", "fetch_id")


def read_lists(inputs: Inputs) -> DataFrame:
    """Read the watch lists. Return one failed list if the source is missing, corrupt or has no files."""
    lists_df = load_if_readable(inputs, "ticker_lists")
    return lists_df or inputs.spark.sql(
        "SELECT 0L AS list_id, CAST(NULL AS string) AS body"
    )


def read_universe(
    inputs: Inputs, defaults: Sequence[str] = DEFAULT_TICKERS
) -> DataFrame:
    """Return the parsed entries of all watch lists."""
    return parse_universe(read_lists(inputs), defaults)


def parse_universe(
    lists_df: DataFrame,
    defaults: Sequence[str] = DEFAULT_TICKERS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode lists to one row per entry: the ``carry`` columns, list_id, pos, ticker, symbol and is_default.

    A list that is not a JSON array of strings is treated as failed and falls back to ``defaults``.
    An empty array is valid. Entries are not trimmed, case-folded or deduplicated.
    """
    entries = col("entries")
    is_invalid = entries.isNull() | exists(entries, isnull)
    parsed_entries = transform(
        parse_json_strict("body", "array<variant>"), string_or_null
    )
    return (
        lists_df.select(*carry, "list_id", parsed_entries.alias("entries"))
        .withColumn("is_default", is_invalid)
        .select(
            *carry,
            "list_id",
            "is_default",
            posexplode(
                when(~col("is_default"), entries).otherwise(lit(list(defaults)))
            ),
        )
        .withColumn("ticker", to_ticker("col"))
        .select(
            *carry,
            "list_id",
            "pos",
            "ticker",
            to_symbol("ticker").alias("symbol"),
            "is_default",
        )
    )


def listed_tickers(universe_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per ticker and group, with its entry count and last position (listed_at)."""
    return universe_df.groupBy(*group_cols, "ticker").agg(
        F.max(struct("list_id", "pos")).alias("listed_at"), count("*").alias("entries")
    )


def resolve_symbols(universe_df: DataFrame) -> DataFrame:
    """Resolve each symbol to its last listed ticker, with its currency flag (is_korean) and market."""
    return (
        listed_tickers(universe_df)
        .groupBy(to_symbol("ticker").alias("symbol"))
        .agg(
            max_by("ticker", "listed_at").alias("ticker"),
            F.max("listed_at").alias("listed_at"),
            F.sum("entries").alias("entries"),
            count("*").alias("tickers"),
        )
        .select("symbol", "ticker", "listed_at.*", "entries", "tickers")
        .withColumns({"is_korean": is_korean("symbol"), "market": get_market("ticker")})
    )
