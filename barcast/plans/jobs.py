"""Define the three forecast jobs: their input bars, features, network and confidence scoring.

Create variants with ``dataclasses.replace``, for example with ``label_gap=0``.
"""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, when

from barcast.functions.dates import Lookback
from barcast.functions.tickers import is_korean, to_symbol
from barcast.functions.timeline import Timeline
from barcast.models.network import NetworkConfig
from barcast.operators import forecasts, indicators, labels
from barcast.operators.screens import has_recent_spike
from barcast.operators.sequences import TRAIN_FRACTION
from barcast.plans.run_data import RunData, SharedRunData, StoredRunData
from barcast.sources.korean import route_sources
from barcast.sources.tables import Inputs
from barcast.sources.universe import DEFAULT_TICKERS, KOREAN_DEFAULT_TICKERS

MARKET_FEATURES = ("kospi", "sp500", "vix", "sox_semi")


@dataclass(frozen=True, kw_only=True)
class ForecastJob(ABC):
    version: str
    lookback: Lookback
    # Per-ticker minimums: bars in the lookback, and rows with all features and a label.
    min_bars: int
    min_rows: int
    features: tuple[str, ...]
    # Sequence length, and the offset in rows from the end of a sequence to its label.
    steps: int
    label_gap: int = 1
    train_share: Fraction = Fraction(1)
    members: int
    network: NetworkConfig
    default_tickers: tuple[str, ...] = DEFAULT_TICKERS

    bar_sources: ClassVar[tuple[str, ...]] = ("price_bars",)
    bar_values: ClassVar[tuple[str, ...]]
    # Outcome columns for the next bar. The last one is the training label.
    outcomes: ClassVar[tuple[str, ...]] = ("target_return",)
    # Whether the scoring window may include bars whose outcome is not known yet.
    scores_unlabelled_bars: ClassVar[bool] = False

    @property
    def label(self) -> str:
        return self.outcomes[-1]

    @property
    def scaled_columns(self) -> tuple[str, ...]:
        return (
            self.features
            if self.network.is_classifier
            else (*self.features, self.label)
        )

    @property
    def weight_count(self) -> int:
        return self.network.weight_count(len(self.features))

    def adapted_to(self, data: RunData) -> "ForecastJob":
        """Return the variant of this job that can be trained on the available sources."""
        return self

    def select_bars(
        self, data: RunData, value_columns: Sequence[str], tickers: DataFrame
    ) -> DataFrame:
        return data.world_bars(self.lookback, value_columns, tickers)

    def bar_source(self) -> Column:
        """Return a column with the name of each ticker's bar source."""
        return lit("price_bars")

    def with_screen(self, bars: DataFrame, timeline: Timeline) -> DataFrame:
        """Add a ``screened`` flag indicating whether the ticker is eligible for a model."""
        return bars.withColumn("screened", lit(True))

    @abstractmethod
    def with_features(self, bars: DataFrame, data: RunData) -> DataFrame:
        """Add the feature and outcome columns to screened bars."""

    def context(self, is_complete: Column) -> dict[str, Column]:
        """Return the per-ticker aggregations over feature rows that ``conclude`` requires."""
        return {}

    @abstractmethod
    def conclude(self, ensembles: DataFrame, data: RunData) -> DataFrame:
        """Add predicted_return, predicted_price and score."""


class ReturnJob(ForecastJob):
    """Predicts the next close-to-close return from price indicators and market returns."""

    bar_values = ("open_px", "close_px")

    def without_market(self) -> "ReturnJob":
        ticker_features = tuple(
            name for name in self.features if name not in MARKET_FEATURES
        )
        return replace(self, features=ticker_features)

    def adapted_to(self, data: RunData) -> ForecastJob:
        return self if data.has_market(self.lookback) else self.without_market()

    def with_features(self, bars: DataFrame, data: RunData) -> DataFrame:
        uses_market = not set(self.features).isdisjoint(MARKET_FEATURES)
        if uses_market:
            bars = data.join_market(bars, self.lookback)
        feature_rows = _apply_steps(
            bars,
            data.timeline,
            labels.with_next_return,
            indicators.with_overnight_gap,
            indicators.with_momentum,
            partial(indicators.with_macd_and_rsi, smoothing="recursive"),
        )
        if not uses_market:
            return feature_rows
        # Forward-fill the label like the market columns, so the last bar stays a complete row and
        # ends the scoring window. The split excludes its forward-filled label from training.
        return feature_rows.withColumn(
            self.label, data.timeline.forward_fill(self.label)
        )

    def conclude(self, ensembles: DataFrame, data: RunData) -> DataFrame:
        return forecasts.score_by_spread(ensembles)


class DirectionJob(ForecastJob):
    """Predicts whether the next bar closes above its open, using price and volume indicators."""

    bar_sources = ("price_bars", "korean_bars")
    bar_values = ("open_px", "close_px", "volume")
    outcomes = ("intraday_return", "target_class")
    scores_unlabelled_bars = True

    def select_bars(
        self, data: RunData, value_columns: Sequence[str], tickers: DataFrame
    ) -> DataFrame:
        return route_sources(
            tickers, data.korean_bars, partial(super().select_bars, data, value_columns)
        )

    def bar_source(self) -> Column:
        return when(is_korean(to_symbol("ticker")), "korean_bars").otherwise(
            "price_bars"
        )

    def with_features(self, bars: DataFrame, data: RunData) -> DataFrame:
        return _apply_steps(
            bars,
            data.timeline,
            indicators.with_volume_oscillator,
            labels.with_intraday_label,
            indicators.with_overnight_gap,
            indicators.with_momentum,
            indicators.with_bollinger_bands,
            indicators.with_on_balance_volume,
            indicators.with_macd_and_rsi,
        )

    def context(self, is_complete: Column) -> dict[str, Column]:
        return labels.class_return_aggregates(is_complete)

    def conclude(self, ensembles: DataFrame, data: RunData) -> DataFrame:
        return forecasts.score_by_probability(ensembles)


class PullbackJob(ForecastJob):
    """Predicts the next return for tickers with a recent volume spike. Confidence is highest after a pullback."""

    bar_values = ("close_px", "volume")

    def with_screen(self, bars: DataFrame, timeline: Timeline) -> DataFrame:
        flagged_bars = indicators.with_volume_spike(bars, timeline=timeline)
        return flagged_bars.withColumn("screened", has_recent_spike(timeline=timeline))

    def with_features(self, bars: DataFrame, data: RunData) -> DataFrame:
        return _apply_steps(
            bars,
            data.timeline,
            labels.with_next_return,
            indicators.with_distance_from_high,
            partial(indicators.with_macd_and_rsi, smoothing="adjusted"),
        )

    def context(self, is_complete: Column) -> dict[str, Column]:
        return {"in_pullback": max_by("in_pullback", "bar_date")}

    def conclude(self, ensembles: DataFrame, data: RunData) -> DataFrame:
        return forecasts.score_by_rules(data.attach_regime(ensembles))


# Lookbacks, minimum row counts, feature order and training settings for the three published versions.
RETURN_JOB = ReturnJob(
    version="v1",
    lookback=Lookback(months=36),
    min_bars=50,
    min_rows=16,
    features=("rsi", "gap", "day_of_week", "macd", "momentum", *MARKET_FEATURES),
    steps=15,
    train_share=TRAIN_FRACTION,
    members=5,
    network=NetworkConfig(
        lstm_units=64,
        pooling="attention",
        dense_units=32,
        is_classifier=False,
        learning_rate=0.002,
        epochs=30,
        batch_size=32,
    ),
)

DIRECTION_JOB = DirectionJob(
    version="v2",
    lookback=Lookback(months=12),
    min_bars=100,
    min_rows=16,
    features=(
        "sma_20",
        "macd",
        "momentum",
        "gap_guarded",
        "day_of_week",
        "percent_b",
        "obv_roc",
        "volume_osc",
    ),
    steps=15,
    members=3,
    network=NetworkConfig(
        lstm_units=16,
        pooling="mean",
        dense_units=8,
        is_classifier=True,
        learning_rate=0.002,
        epochs=15,
        batch_size=8,
    ),
    default_tickers=KOREAN_DEFAULT_TICKERS,
)

PULLBACK_JOB = PullbackJob(
    version="v3",
    lookback=Lookback(months=24),
    min_bars=60,
    min_rows=50,
    features=("rsi", "macd", "dist_from_high", "vol_spike"),
    steps=10,
    members=1,
    network=NetworkConfig(
        lstm_units=32,
        pooling="last",
        dense_units=0,
        is_classifier=False,
        learning_rate=0.001,
        epochs=15,
        batch_size=16,
    ),
)

JOBS = (RETURN_JOB, DIRECTION_JOB, PULLBACK_JOB)
MAX_MEMBERS = max(job.members for job in JOBS)


def all_default_tickers(jobs: Sequence[ForecastJob]) -> list[str]:
    return sorted({ticker for job in jobs for ticker in job.default_tickers})


def load_run_data(
    inputs: Inputs, as_of: dt.date, jobs: Sequence[ForecastJob]
) -> RunData:
    """Load the data for ``jobs`` from the feed store if configured, otherwise with one scan per source."""
    sources = sorted({source for job in jobs for source in job.bar_sources})
    if inputs.store:
        return StoredRunData(inputs, as_of, sources)
    lookback = Lookback(
        months=max(job.lookback.months for job in jobs),
        days=max(job.lookback.days for job in jobs),
    )
    data = SharedRunData(inputs, as_of, lookback, all_default_tickers(jobs), sources)
    if len(jobs) > 1:
        data.store_bars()
    return data


def _apply_steps(
    bars: DataFrame, timeline: Timeline, *steps: Callable[..., DataFrame]
) -> DataFrame:
    for step in steps:
        bars = step(bars, timeline=timeline)
    return bars
