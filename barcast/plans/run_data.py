"""Cleaned input data for a single run date."""

import datetime as dt
import operator
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial, reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from barcast.functions.dates import Lookback
from barcast.functions.tickers import to_symbol
from barcast.functions.timeline import BY_TICKER
from barcast.operators import market
from barcast.operators.screens import (
    reduce_for_tickers,
    restrict_to_universe,
    with_candidate_flag,
)
from barcast.plans.feed_store import FeedStore
from barcast.runtime import materialize, run_concurrently, repartition_by_key
from barcast.sources.bucketed_bars import BucketedBars
from barcast.sources.indices import read_market
from barcast.sources.korean import (
    KOREAN_LOOKBACK,
    checked_korean_rows,
    clean_korean_bars,
)
from barcast.sources.outages import source_has_files, run_if_readable
from barcast.sources.prices import BAR_KEY, checked_rows, clean_bars, recent_bars
from barcast.sources.source_files import Damage, SourceFiles, group_from_name
from barcast.sources.tables import FETCH_ORDER, Inputs
from barcast.sources.universe import listed_tickers, parse_universe, read_lists


class RunData:
    """Reads each source lazily, when a job requests it."""

    # Defines the key that identifies each series of bars.
    timeline = BY_TICKER
    # Unreadable sources, and the damaged files of each bar source.
    outages: Collection[str] = ()
    damage: Mapping[str, Damage] = MappingProxyType({})

    def __init__(self, inputs: Inputs, as_of: dt.date):
        self.inputs = inputs
        self.as_of = as_of

    @cached_property
    def lists(self) -> DataFrame:
        return read_lists(self.inputs)

    @cached_property
    def closes(self) -> DataFrame:
        return read_market(self.inputs)

    def listed(self, default_tickers: Sequence[str]) -> DataFrame:
        return listed_tickers(parse_universe(self.lists, default_tickers))

    def world_bars(
        self, lookback: Lookback, value_columns: Sequence[str], tickers: DataFrame
    ) -> DataFrame:
        if stored_bars := self.inputs.stored_bars:
            bars = stored_bars.read(self.inputs.spark, self.as_of, lookback)
            return restrict_to_universe(bars, tickers).select(*BAR_KEY, *value_columns)
        return recent_bars(
            self._feed("price_bars"), self.as_of, lookback, value_columns, tickers
        )

    def korean_bars(self, symbols: DataFrame) -> DataFrame:
        bars = reduce_for_tickers(
            self._feed("korean_bars"), symbols, clean_korean_bars, "symbol"
        )
        return bars.filter(KOREAN_LOOKBACK.covers("bar_date", self.as_of))

    def in_series(self, bars: DataFrame, listed: DataFrame) -> DataFrame:
        """Return the ``listed`` tickers' bars, partitioned for window functions over ``timeline``."""
        return (
            bars
            if isinstance(self.inputs.stored_bars, BucketedBars)
            else repartition_by_key(bars, "ticker")
        )

    def may_lack_a_file(self, source: Column) -> Column:
        """Return whether a damaged file in the ticker's ``source`` may have contained some of its bars."""
        conditions = (
            (source == name) & damage.covers(group_from_name(_ticker_column(name)))
            for name, damage in self.damage.items()
        )
        return reduce(operator.or_, conditions, lit(False))

    def invalid_rows(self) -> dict[str, DataFrame]:
        """Return the run's invalid rows that are pending quarantine, with their reasons, keyed by source."""
        return {}

    def has_market(self, lookback: Lookback) -> bool:
        return not self.closes.filter(lookback.covers("bar_date", self.as_of)).isEmpty()

    def join_market(self, bars: DataFrame, lookback: Lookback) -> DataFrame:
        return market.join_market(bars, self.closes, self.as_of, lookback)

    def attach_regime(self, tickers: DataFrame) -> DataFrame:
        return market.attach_regime(
            tickers, market.market_regime(self.closes, self.as_of)
        )

    def _feed(self, source: str) -> DataFrame:
        return self.inputs.read(source)


class SharedRunData(RunData):
    """Scans each source once and shares the result across the run's jobs and the quarantine.

    The scan keeps a bar source's invalid rows, plus the valid rows of listed tickers within the
    lookback. ``lookback`` and ``default_tickers`` must cover those of every job.
    """

    def __init__(
        self,
        inputs: Inputs,
        as_of: dt.date,
        lookback: Lookback,
        default_tickers: Sequence[str],
        sources: Collection[str],
    ):
        super().__init__(inputs, as_of)
        tickers, _ = run_concurrently(
            inputs.spark,
            lambda: materialize(self.listed(default_tickers)),
            lambda: self.closes,
        )
        # Stored bars were already validated at load time.
        raw_sources = [
            source
            for source in sources
            if source != "price_bars" or not inputs.stored_bars
        ]
        scan_tasks = (
            partial(self._sift, source, lookback, tickers) for source in raw_sources
        )
        scan_results = dict(
            zip(raw_sources, run_concurrently(inputs.spark, *scan_tasks))
        )
        self._sifted = {
            source: df for source, (df, _) in scan_results.items() if df is not None
        }
        self.damage = {source: damage for source, (_, damage) in scan_results.items()}
        self.outages = [source for source in raw_sources if source not in self._sifted]
        self._bars = clean_bars(self._feed("price_bars"))

    def store_bars(self) -> None:
        """Materialize the cleaned bars so that each job does not recompute them."""
        self._bars = materialize(self._bars)

    def world_bars(
        self, lookback: Lookback, value_columns: Sequence[str], tickers: DataFrame
    ) -> DataFrame:
        if self.inputs.stored_bars:
            return super().world_bars(lookback, value_columns, tickers)
        recent_df = self._bars.filter(lookback.covers("bar_date", self.as_of))
        return restrict_to_universe(recent_df, tickers).select(*BAR_KEY, *value_columns)

    def invalid_rows(self) -> dict[str, DataFrame]:
        return {
            source: df.filter(isnotnull("reason"))
            for source, df in self._sifted.items()
        }

    def _feed(self, source: str) -> DataFrame:
        return (
            self._sifted[source]
            if source in self._sifted
            else self.inputs.no_rows(source)
        )

    def _sift(
        self, source: str, lookback: Lookback, tickers: DataFrame
    ) -> tuple[DataFrame | None, Damage]:
        if not source_has_files(self.inputs, source):
            return None, Damage()
        validate, source_lookback, key = {
            "price_bars": (checked_rows, lookback, "ticker"),
            "korean_bars": (checked_korean_rows, KOREAN_LOOKBACK, "symbol"),
        }[source]
        listed_keys = tickers.select(_ticker_column(source).alias(key)).distinct()

        def validate_and_filter(feed: DataFrame) -> DataFrame:
            validated_df = validate(feed)
            flagged_df = with_candidate_flag(
                validated_df, listed_keys, key, "is_listed"
            )
            in_scope = col("is_listed") & source_lookback.covers("bar_date", self.as_of)
            return materialize(
                flagged_df.filter(in_scope | isnotnull("reason")).select(
                    *validated_df.columns
                )
            )

        return run_if_readable(SourceFiles(self.inputs, source), validate_and_filter)


class StoredRunData(RunData):
    """Refreshes the inputs' ``FeedStore``. Each job then reads only the months within its lookback.

    A source whose new files cannot be read is treated as an outage, because its stored bars may be stale.
    """

    def __init__(self, inputs: Inputs, as_of: dt.date, sources: Collection[str]):
        super().__init__(inputs, as_of)
        self.store = FeedStore(inputs.spark, inputs.store)
        feeds = [*sources, "index_closes"]
        *load_results, _ = run_concurrently(
            inputs.spark,
            *(partial(self.store.load, inputs, feed) for feed in feeds),
            lambda: self.lists,
        )
        self.outages = [
            feed for feed, result in zip(feeds, load_results) if not result.is_readable
        ]
        self.damage = {
            source: result.damage for source, result in zip(sources, load_results)
        }
        closes = self.store.bars("index_closes").drop(*FETCH_ORDER)
        self.closes = materialize(
            closes.filter(lit("index_closes" not in self.outages))
        )

    def world_bars(
        self, lookback: Lookback, value_columns: Sequence[str], tickers: DataFrame
    ) -> DataFrame:
        return self._recent("price_bars", lookback, tickers).select(
            *BAR_KEY, *value_columns
        )

    def korean_bars(self, symbols: DataFrame) -> DataFrame:
        return self._recent("korean_bars", KOREAN_LOOKBACK, symbols)

    def _recent(self, source: str, lookback: Lookback, tickers: DataFrame) -> DataFrame:
        available_tickers = tickers.filter(
            lit(source not in self.outages) & ~self.may_lack_a_file(lit(source))
        )
        return self.store.recent_bars(
            source, self.as_of, lookback, available_tickers
        ).drop(*FETCH_ORDER)


def _ticker_column(source: str) -> Column:
    """Return the ticker column in the identifier format that ``source`` uses."""
    return to_symbol("ticker") if source == "korean_bars" else col("ticker")
