"""Streaming jobs that consume the live price feed."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    datediff,
    expr,
    shiftright,
    when,
)

from barcast.functions.dates import truncate_to_hour
from barcast.operators.latest import latest_per_key
from barcast.plans.indicator_table import SPIKE_GROUP, TREND_GROUP, IndicatorTable
from barcast.plans.loads import live_bar_table
from barcast.runtime import materialize, run_concurrently
from barcast.sinks.keyed_table import KeyedTable
from barcast.sources import prices
from barcast.sources.prices import BAR_KEY, BAR_VALUES
from barcast.sources.tables import FETCH_ORDER, Inputs
from barcast.sources.validation import passes_checks
from barcast.streaming.job import StreamJob

LIVE_BAR_COLUMNS = (*BAR_VALUES, *FETCH_ORDER)


class BarStream(StreamJob):
    """Upserts cleaned bars and quarantines invalid rows."""

    source = "price_bars"

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        self.bars = live_bar_table(self.spark, f"{folder}/bars")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.bars.upsert(
                prices.clean_bars(batch_df, LIVE_BAR_COLUMNS), batch_id
            ),
            lambda: self.quarantine(prices.invalid_rows(batch_df), batch_id),
        )

    def read(self) -> DataFrame:
        return self.bars.read()


class IndicatorStream(StreamJob):
    """Maintains each ticker's latest close, MACD, RSI and on-balance volume."""

    source = "price_bars"
    SCHEMA = (
        "ticker string, bars bigint, last_date date, last_close double, macd double, rsi double, "
        "obv bigint"
    )

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        self.indicators = IndicatorTable(
            self.spark, f"{folder}/indicators", [TREND_GROUP]
        )
        self.states = KeyedTable(
            self.spark, f"{folder}/states", self.SCHEMA, ["ticker"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.indicators.update(batch_df, batch_id)
        column_renames = {
            "bar_no": "bars",
            "bar_date": "last_date",
            "close_px": "last_close",
        }
        changed_df = self.indicators.changes(batch_id).select(
            "ticker", *column_renames, "macd", "rsi", "obv"
        )
        latest_df = latest_per_key(changed_df, ["ticker"], ["bar_date"])
        self.states.upsert(latest_df.withColumnsRenamed(column_renames), batch_id)

    def read(self) -> DataFrame:
        return self.states.read()


class SpikeAlertStream(StreamJob):
    """Raises an alert for each volume spike and retracts it if a late or corrected bar invalidates it."""

    source = "price_bars"
    SCHEMA = "ticker string, bar_date date, volume bigint, volume_ma_60 double"

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        self.indicators = IndicatorTable(
            self.spark, f"{folder}/indicators", [SPIKE_GROUP]
        )
        self.alerts = KeyedTable(
            self.spark, f"{folder}/alerts", self.SCHEMA, BAR_KEY, date="bar_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.indicators.update(batch_df, batch_id)
        no_spike = col("vol_spike") == 0
        changed_df = self.indicators.changes(batch_id)
        existing_alerts_df = self.alerts.read(self.alerts.around(changed_df))
        retracted_df = changed_df.filter(no_spike).join(
            existing_alerts_df, list(BAR_KEY), "left_semi"
        )
        self.alerts.upsert(
            changed_df.filter(~no_spike).unionByName(retracted_df), batch_id, no_spike
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class FeedActivityStream(StreamJob):
    """Counts total, invalid and late rows per fetch hour, deduplicated by row_id.

    Duplicates can arrive at any time, so every ID must be retained. IDs are stored in a bitmap of
    64-bit words: sequential IDs pack densely, and setting a bit is idempotent. Each micro-batch
    recomputes counts only for the affected hours.
    """

    source = "price_bars"
    COUNTS = ("fetched_rows", "invalid_rows", "late_rows")
    SCHEMA = "hour_start timestamp_ntz, fetched_rows bigint, invalid_rows bigint, late_rows bigint"
    # A bar is late if it is fetched more than this long after its date.
    LATE_AFTER = dt.timedelta(days=1)

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        schema = f"word bigint, {self.SCHEMA}"
        key_cols = ["hour_start", "word"]
        self.words = KeyedTable(
            self.spark, f"{folder}/words", schema, key_cols, date="hour_start"
        )
        self.hours = KeyedTable(
            self.spark, f"{folder}/hours", self.SCHEMA, key_cols[:1], date="hour_start"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(self._merge_words(self._bits(batch_df)))
        partition_filter = self.words.around(incoming_df)
        existing_df = self.words.history(partition_filter).join(
            incoming_df, list(self.words.key), "left_semi"
        )
        merged_df = self._merge_words(
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
        )
        self.words.upsert(merged_df, batch_id)

        affected_hours_df = incoming_df.select("hour_start").distinct()
        bitmaps_df = self.words.read(partition_filter).join(
            affected_hours_df, "hour_start", "left_semi"
        )
        count_exprs = [F.sum(bit_count(name)).alias(name) for name in self.COUNTS]
        self.hours.upsert(bitmaps_df.groupBy("hour_start").agg(*count_exprs), batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()

    def _bits(self, batch_df: DataFrame) -> DataFrame:
        is_valid = passes_checks(prices.feed_checks())
        is_late = (
            datediff(col("fetched_at").cast("date"), "bar_date") > self.LATE_AFTER.days
        )
        bitmask = expr("shiftleft(1L, int(row_id & 63))")
        return prices.with_bar_date(batch_df).select(
            truncate_to_hour("fetched_at").alias("hour_start"),
            shiftright("row_id", 6).alias("word"),
            bitmask.alias("fetched_rows"),
            when(is_valid, 0).otherwise(bitmask).alias("invalid_rows"),
            when(is_valid & is_late, bitmask).otherwise(0).alias("late_rows"),
        )

    def _merge_words(self, bitmaps_df: DataFrame) -> DataFrame:
        return bitmaps_df.groupBy(*self.words.key).agg(
            *(bit_or(name).alias(name) for name in self.COUNTS)
        )
