"""Incrementally update a stored indicator table with new, late-arriving and corrected bars."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lead,
    lit,
    size,
    sort_array,
    try_sum,
    when,
)

from barcast.functions.numeric import gain, loss
from barcast.functions.timeline import Timeline
from barcast.operators import indicators
from barcast.operators.latest import latest_per_key
from barcast.operators.screens import fits_broadcast, qualify
from barcast.operators.smoothing import (
    ExponentialMean,
    accumulated_weight,
    span_alpha,
    with_exponential_means,
)
from barcast.runtime import materialize
from barcast.sinks.keyed_table import WRITER, KeyedTable
from barcast.sinks.layout import FIRST_DAY
from barcast.sources.prices import BAR_KEY, valid_rows
from barcast.sources.tables import FETCH_ORDER

# Number of recent dates indexed per ticker: about one trading year.
TAIL_DATES = 256
# Each ticker maps to one writer, so these are ordinary per-ticker windows that run in the write task.
WRITER_TIMELINE = Timeline(("ticker", WRITER))


class IndicatorGroup(NamedTuple):
    """The stored schema, window frame size in bars, and transform for a group of indicators."""

    schema: str
    frame_bars: int
    compute: Callable[..., DataFrame]


def _resume_trends(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the running indicators incrementally from the state in the last ``settled`` row."""
    needs_update = ~col("settled")
    is_anchor = col("is_anchor")
    close, change = col("close_px"), col("change")

    def seed_from_state(state_col: str, value: Column) -> Column:
        return when(needs_update, value).when(is_anchor, col(state_col))

    def build_close_ema(state_col: str, span: int) -> ExponentialMean:
        alpha = span_alpha(span)
        weight = when(is_anchor, accumulated_weight(alpha, col("bar_no"))).otherwise(
            1.0
        )
        return ExponentialMean(seed_from_state(state_col, close), alpha, weight=weight)

    def build_wilder_ema(state_col: str, price_move: Column) -> ExponentialMean:
        return ExponentialMean(
            seed_from_state(state_col, price_move),
            1 / indicators.RSI_BARS,
            adjust=False,
        )

    means = {
        "fast_mean": build_close_ema("fast_mean", indicators.MACD_FAST),
        "slow_mean": build_close_ema("slow_mean", indicators.MACD_SLOW),
        "mean_gain": build_wilder_ema("mean_gain", gain(change)),
        "mean_loss": build_wilder_ema("mean_loss", loss(change)),
    }
    rsi = indicators.relative_strength_index(col("mean_gain"), col("mean_loss"))
    macd = when(isnull("rsi"), 0.0).otherwise(col("fast_mean") - col("slow_mean"))
    running_window = timeline.so_far
    return (
        bars.withColumns(
            {
                "change": timeline.diff("close_px"),
                "is_anchor": col("settled") & ~timeline.shift("settled", -1),
            }
        )
        .transform(with_exponential_means, means, timeline)
        .withColumns(
            {
                "bar_no": F.sum(seed_from_state("bar_no", lit(1))).over(running_window),
                "obv": try_sum(
                    seed_from_state("obv", indicators.signed_volume(change))
                ).over(running_window),
                "rsi": timeline.forward_fill(
                    seed_from_state("rsi", when(change != 0, rsi))
                ),
            }
        )
        .withColumn("macd", macd)
    )


SPIKE_GROUP = IndicatorGroup(
    "volume_ma_60 double, vol_spike int",
    indicators.SPIKE_BARS,
    indicators.with_volume_spike,
)
SMA_GROUP = IndicatorGroup("sma_20 double", indicators.SMA_BARS, indicators.with_sma)
TREND_GROUP = IndicatorGroup(
    "macd double, rsi double, obv bigint, bar_no bigint, "
    "fast_mean double, slow_mean double, mean_gain double, mean_loss double",
    1,
    _resume_trends,
)


class IndicatorTable:
    """Stores the indicators in ``groups`` for every bar.

    Each row also holds its bar and the running indicator state. An update resumes from the last row
    before a ticker's earliest changed date, so a new bar shuffles one window frame of history and
    writes one row, while a correction rewrites only the rows from its date onward.

    A small index table holds each ticker's latest dates and locates the quarter where that frame starts.
    Only a correction that predates the indexed dates has to scan its bucket's older partitions.
    """

    BAR_SCHEMA = (
        "ticker string, bar_date date, close_px double, volume bigint, fetched_at timestamp_ntz, "
        "row_id bigint, update_no bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        groups: Sequence[IndicatorGroup] = (SPIKE_GROUP, SMA_GROUP, TREND_GROUP),
    ):
        schema = ", ".join([self.BAR_SCHEMA, *(group.schema for group in groups)])
        self.table = KeyedTable(spark, path, schema, BAR_KEY, date="bar_date")
        self.tails = KeyedTable(
            spark, f"{path}/tails", "ticker string, dates array<date>", ["ticker"]
        )
        self.groups = groups
        self.frame_bars = max(group.frame_bars for group in groups)

    def update(self, feed: DataFrame, update_no: int | None = None) -> None:
        """Upsert raw feed rows as one atomic batch. Rows may be duplicated or out of order."""
        update_no = self.table.next_batch() if update_no is None else update_no
        rows = self._affected_bars(
            valid_rows(feed).select(*BAR_KEY, "close_px", "volume", *FETCH_ORDER)
        )
        for group in self.groups:
            rows = group.compute(rows, timeline=WRITER_TIMELINE)
        rows = rows.withColumn("update_no", lit(update_no).cast("bigint"))
        self.table.upsert(rows.filter(~col("settled")), update_no)
        self._catch_up_tails()

    def read(self) -> DataFrame:
        return self.table.read()

    def changes(self, update_no: int) -> DataFrame:
        """Return the rows written by an update, which extend to each affected ticker's last bar."""
        return self.table.changes(update_no)

    def _affected_bars(self, incoming_bars: DataFrame) -> DataFrame:
        """Return each ticker's bars from its earliest changed date, preceded by one frame of ``settled`` rows."""
        new_bars = latest_per_key(incoming_bars, BAR_KEY, FETCH_ORDER).withColumn(
            "settled", lit(False)
        )
        stored_bars = self._stored_frames(incoming_bars)
        versions = stored_bars.unionByName(new_bars, allowMissingColumns=True)
        versions = self.table.spread(
            versions, stored_bars.select().union(incoming_bars.select()).count()
        )
        version_window = Window.partitionBy(*WRITER_TIMELINE.key).orderBy(
            "bar_date", *FETCH_ORDER, "update_no"
        )
        is_superseded = (
            lead("bar_date").over(version_window).eqNullSafe(col("bar_date"))
        )
        return qualify(versions, ~is_superseded)

    def _stored_frames(self, incoming_bars: DataFrame) -> DataFrame:
        """Read all stored row versions, starting one window frame before each ticker's earliest incoming date."""
        if not self.table.next_batch():
            return self.table.history(lambda _: False)
        self._catch_up_tails()
        changed_tickers = materialize(
            incoming_bars.groupBy("ticker").agg(F.min("bar_date").alias("changed_from"))
        )
        prior_dates = F.filter("dates", lambda date: date < col("changed_from"))
        first_date = when(size("dates") < TAIL_DATES, array_min("dates"))
        read_from = coalesce(get(prior_dates, self.frame_bars - 1), first_date)
        existing_tickers = changed_tickers.join(
            self.tails.read(self.tails.around(changed_tickers)), "ticker"
        )
        frames = materialize(
            existing_tickers.select(
                "ticker", "changed_from", read_from.alias("read_from")
            )
        )
        starts = frames.withColumn("bar_date", coalesce("read_from", lit(FIRST_DAY)))
        min_quarters = {
            part.bucket: part.quarter
            for part in sorted(self.table.partitions_of(starts), reverse=True)
        }
        # Without a broadcast hint, Spark shuffles all scanned partitions before detecting that frames is small.
        return (
            self.table.history(
                lambda part: part.quarter >= min_quarters.get(part.bucket, math.inf)
            )
            .join(
                broadcast(frames) if fits_broadcast(frames, "ticker") else frames,
                "ticker",
            )
            .filter(isnull("read_from") | (col("bar_date") >= col("read_from")))
            .withColumn("settled", col("bar_date") < col("changed_from"))
        )

    def _catch_up_tails(self) -> None:
        """Merge all pending updates into the date index (newest date first), so interruptions lose no dates."""
        for update_no in self.table.batches_from(self.tails.next_batch()):
            written_dates = (
                self.changes(update_no)
                .groupBy("ticker")
                .agg(collect_list("bar_date").alias("new"))
            )
            written_dates = materialize(written_dates)
            merged_dates = array_union("new", coalesce("dates", "new"))
            tails = written_dates.join(
                self.tails.read(self.tails.around(written_dates)), "ticker", "left"
            )
            latest_dates = F.slice(sort_array(merged_dates, asc=False), 1, TAIL_DATES)
            self.tails.upsert(tails.withColumn("dates", latest_dates), update_no)
