"""Technical indicator and label queries over the full history of cleaned bars."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.functions.dates import timestamp_literal
from barcast.operators import indicators, labels, scaling
from barcast.operators.smoothing import (
    ExponentialMean,
    span_alpha,
    with_exponential_means,
)
from barcast.plans.indicator_table import IndicatorTable
from barcast.plans.quotes import compute_quote_trends
from barcast.queries.loads import BARS_SQL, VALID_ROWS_SQL
from barcast.runtime import new_work_folder
from barcast.sources.bucketed_bars import BucketedBars
from barcast.sources.prices import BAR_KEY, bars_by_ticker, clean_bars
from barcast.sources.tables import Inputs

# Rows fetched at or after this cutoff are applied as an incremental update, not in the initial load.
UPDATE_FROM = dt.datetime(2026, 6, 1)


def indicators_sql(bars: str, key: str = "ticker") -> str:
    """Build SQL for all indicators and labels over the ``bars`` query, computing EMAs from their definition."""

    def adjusted_ewm_sql(values: str, decay: str) -> str:
        weighted_sum = f"list_reduce({values}, lambda total, x: total * {decay} + x)"
        return f"({weighted_sum} * (1 - {decay}) / (1 - pow({decay}, len({values}))))"

    def recursive_ewm_sql(values: str) -> str:
        return f"list_reduce({values}, lambda mean, x: mean * 13 / 14 + x / 14)"

    def rolling_sql(aggregate: str, window_size: int) -> str:
        return f"if(bar_no >= {window_size}, {aggregate} OVER (w ROWS {window_size - 1} PRECEDING), NULL)"

    return f"""
    WITH steps AS (
        SELECT {key}, bar_date, open_px, close_px, volume, row_number() OVER w AS bar_no,
            lag(close_px) OVER w AS prev_close, lead(close_px) OVER w AS next_close,
            lead(open_px) OVER w AS next_open, lead(bar_date) OVER w AS next_date,
            (close_px / lag(close_px, 5) OVER w - 1) * 100 AS momentum,
            close_px - prev_close AS price_change,
            (abs(price_change) + price_change) / 2 AS gain,
            (abs(price_change) - price_change) / 2 AS loss
        FROM ({bars}) WINDOW w AS (PARTITION BY {key} ORDER BY bar_date)
    ), frames AS (
        SELECT *, list(close_px) OVER w AS closes,
            list(gain) FILTER (bar_no > 1) OVER w AS gains,
            list(loss) FILTER (bar_no > 1) OVER w AS losses,
            {rolling_sql("avg(close_px)", 20)} AS sma_20,
            {rolling_sql("stddev_samp(close_px)", 20)} AS std_20,
            {rolling_sql("max(close_px)", 20)} = {rolling_sql("min(close_px)", 20)} AS is_flat,
            {rolling_sql("max(close_px)", 10)} AS high_10,
            {rolling_sql("avg(volume)", 5)} AS volume_ma_5,
            {rolling_sql("avg(volume)", 20)} AS volume_ma_20,
            {rolling_sql("avg(volume)", 60)} AS volume_ma_60,
            bool_or(price_change <> 0) OVER w AS has_moved,
            coalesce(sum(sign(price_change) * volume) OVER w, 0)::BIGINT AS obv
        FROM steps WINDOW w AS (PARTITION BY {key} ORDER BY bar_date)
    )
    SELECT * EXCLUDE (closes, gains, losses), close_px / prev_close - 1 AS return_1,
        sma_20 + 2 * std_20 AS upper_band, sma_20 - 2 * std_20 AS lower_band,
        if(is_flat, 0, (close_px - lower_band) / (upper_band - lower_band + 1e-9)) AS percent_b,
        {adjusted_ewm_sql("closes", "(11 / 13)")} AS ewm_12, {adjusted_ewm_sql("closes", "(25 / 27)")} AS ewm_26,
        {recursive_ewm_sql("closes")} AS ewm_recursive, if(has_moved, ewm_12 - ewm_26, 0) AS macd,
        {recursive_ewm_sql("gains")} AS mean_gain, {recursive_ewm_sql("losses")} AS mean_loss,
        100 * (mean_gain / nullif(mean_gain + mean_loss, 0)) AS rsi,
        100 - 100 / (
            1 + {adjusted_ewm_sql("gains", "(13 / 14)")} / ({adjusted_ewm_sql("losses", "(13 / 14)")} + 1e-9)
        ) AS adjusted_rsi,
        (open_px / prev_close - 1) * 100 AS gap,
        (open_px / (prev_close + 1e-9) - 1) * 100 AS gap_guarded,
        (isodow(bar_date) - 1)::INT AS day_of_week,
        (close_px / high_10 - 1) * 100 AS dist_from_high,
        coalesce(dist_from_high BETWEEN -8 AND -3, false) AS in_pullback,
        lag(obv, 5) OVER (PARTITION BY {key} ORDER BY bar_date) AS earlier_obv,
        if(earlier_obv = 0, if(obv = 0, NULL, 0), (obv / earlier_obv - 1) * 100) AS obv_roc,
        (volume_ma_5 - volume_ma_20) / (volume_ma_20 + 1e-9) * 100 AS volume_osc,
        if(volume > 2 * volume_ma_60, 1, 0) AS vol_spike,
        (next_close / close_px - 1) * 100 AS target_return,
        (next_close - next_open) / (next_open + 1e-9) * 100 AS intraday_return,
        if(intraday_return > 0, 1, 0) AS target_class
    FROM frames
    """


ALL_INDICATORS_SQL = indicators_sql(BARS_SQL)


def _per_bar_sql(columns: str) -> str:
    return f"SELECT ticker, bar_date, {columns} FROM ({ALL_INDICATORS_SQL})"


def _bars(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return bars_by_ticker(Inputs(spark, data_dir).read("price_bars"), values)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous and next close, and the one-bar price change, gain, loss and return."""
    bars = _bars(spark, data_dir, "close_px")
    return indicators.with_price_changes(bars).select(
        *BAR_KEY, "prev_close", "next_close", "price_change", "gain", "loss", "return_1"
    )


PRICE_CHANGES_SQL = _per_bar_sql(
    "prev_close, next_close, price_change, gain, loss, return_1"
)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close (20 bars) and volume (5, 20 and 60 bars)."""
    bars = _bars(spark, data_dir, "close_px", "volume")
    averages = indicators.with_volume_means(indicators.with_sma(bars), 5, 20, 60)
    return averages.select(
        *BAR_KEY, "sma_20", "volume_ma_5", "volume_ma_20", "volume_ma_60"
    )


MOVING_AVERAGES_SQL = _per_bar_sql("sma_20, volume_ma_5, volume_ma_20, volume_ma_60")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, two standard deviations) and %B."""
    bars = _bars(spark, data_dir, "close_px")
    bands = indicators.with_bollinger_bands(bars)
    return bands.select(
        *BAR_KEY, "sma_20", "std_20", "upper_band", "lower_band", "percent_b"
    )


BOLLINGER_BANDS_SQL = _per_bar_sql("sma_20, std_20, upper_band, lower_band, percent_b")


def exponential_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted (spans 12 and 26) and recursive (alpha 1/14) EMAs of the close."""
    bars = _bars(spark, data_dir, "close_px")
    close = col("close_px")
    ewm_specs = {
        "ewm_12": ExponentialMean(close, span_alpha(indicators.MACD_FAST)),
        "ewm_26": ExponentialMean(close, span_alpha(indicators.MACD_SLOW)),
        "ewm_recursive": ExponentialMean(close, 1 / indicators.RSI_BARS, adjust=False),
    }
    return with_exponential_means(bars, ewm_specs).select(*BAR_KEY, *ewm_specs)


EXPONENTIAL_MEANS_SQL = _per_bar_sql("ewm_12, ewm_26, ewm_recursive")


def macd_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line: the fast EMA of the close minus the slow EMA."""
    bars = _bars(spark, data_dir, "close_px")
    return indicators.with_macd_and_rsi(bars).select(*BAR_KEY, "macd")


MACD_LINE_SQL = _per_bar_sql("macd")


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-bar percentage change in the close."""
    bars = _bars(spark, data_dir, "close_px")
    return indicators.with_momentum(bars).select(*BAR_KEY, "momentum")


PRICE_MOMENTUM_SQL = _per_bar_sql("momentum")


def rsi_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return job's RSI, using recursive smoothing seeded with the first price change."""
    bars = _bars(spark, data_dir, "close_px")
    return indicators.with_macd_and_rsi(bars, "recursive").select(*BAR_KEY, "rsi")


RSI_RECURSIVE_SQL = _per_bar_sql("rsi")


def rsi_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pullback job's RSI, using adjusted EMAs of all gains and losses to date."""
    bars = _bars(spark, data_dir, "close_px")
    return indicators.with_macd_and_rsi(bars, "adjusted").select(*BAR_KEY, "rsi")


RSI_ADJUSTED_SQL = _per_bar_sql("adjusted_rsi AS rsi")


def overnight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage gap from the previous close to the open, and the day of the week."""
    bars = _bars(spark, data_dir, "open_px", "close_px")
    gaps = indicators.with_overnight_gap(bars)
    return gaps.select(*BAR_KEY, "gap", "gap_guarded", "day_of_week")


OVERNIGHT_GAPS_SQL = _per_bar_sql("gap, gap_guarded, day_of_week")


def distance_from_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage distance from the 10-bar closing high and flag pullbacks."""
    bars = _bars(spark, data_dir, "close_px")
    distances = indicators.with_distance_from_high(bars)
    return distances.select(*BAR_KEY, "high_10", "dist_from_high", "in_pullback")


DISTANCE_FROM_HIGH_SQL = _per_bar_sql("high_10, dist_from_high, in_pullback")


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV) and its five-bar rate of change."""
    bars = _bars(spark, data_dir, "close_px", "volume")
    bars_with_obv = indicators.with_on_balance_volume(bars)
    return bars_with_obv.select(*BAR_KEY, "obv", "obv_roc")


ON_BALANCE_VOLUME_SQL = _per_bar_sql("obv, obv_roc")


def volume_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage difference of the 5-bar average volume from the 20-bar average."""
    bars = _bars(spark, data_dir, "volume")
    return indicators.with_volume_oscillator(bars).select(*BAR_KEY, "volume_osc")


VOLUME_OSCILLATOR_SQL = _per_bar_sql("volume_osc")


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars whose volume exceeds twice its 60-bar moving average."""
    bars = _bars(spark, data_dir, "volume")
    spikes = indicators.with_volume_spike(bars)
    return spikes.select(*BAR_KEY, "volume", "volume_ma_60", "vol_spike")


VOLUME_SPIKES_SQL = _per_bar_sql("volume, volume_ma_60, vol_spike")


def next_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression label: the percentage return from the current close to the next."""
    bars = _bars(spark, data_dir, "close_px")
    labelled = labels.with_next_return(bars)
    return labelled.select(*BAR_KEY, "next_date", "target_return")


NEXT_RETURN_LABELS_SQL = _per_bar_sql("next_date, target_return")


def intraday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next bar's open-to-close return and its direction label (1 if positive)."""
    bars = _bars(spark, data_dir, "open_px", "close_px")
    labelled = labels.with_intraday_label(bars)
    return labelled.select(*BAR_KEY, "intraday_return", "target_class")


INTRADAY_LABELS_SQL = _per_bar_sql("intraday_return, target_class")


def indicator_refresh(
    spark: SparkSession, data_dir: str, update_from: dt.datetime = UPDATE_FROM
) -> DataFrame:
    """Run an initial load and an incremental update, split at ``update_from``, and flag refreshed rows."""
    feed = Inputs(spark, data_dir).read("price_bars")
    is_update = col("fetched_at") >= timestamp_literal(update_from)
    table = IndicatorTable(spark, new_work_folder(spark, "indicators"))
    table.update(feed.filter(~is_update))
    table.update(feed.filter(is_update))
    is_refreshed = (col("update_no") > 0).alias("refreshed")
    return table.read().select(
        *BAR_KEY, "sma_20", "macd", "rsi", "obv", "vol_spike", is_refreshed
    )


INDICATOR_REFRESH_SQL = f"""
SELECT ticker, bar_date, sma_20, macd, rsi, obv, vol_spike,
    coalesce(bar_date >= changed_from, false) AS refreshed
FROM ({ALL_INDICATORS_SQL}) LEFT JOIN (
    SELECT ticker, min(bar_date) AS changed_from FROM ({VALID_ROWS_SQL})
    WHERE fetched_at >= TIMESTAMP '{UPDATE_FROM}' GROUP BY ticker
) USING (ticker)
"""


PANEL_COLUMNS = (
    "sma_20",
    "percent_b",
    "momentum",
    "gap",
    "dist_from_high",
    "obv",
    "obv_roc",
    "volume_osc",
    "vol_spike",
    "macd",
    "rsi",
    "target_return",
)
PANEL_SCALED = ("momentum", "gap", "volume_osc")


def indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars to a bucketed table, then compute all indicators and selected z-scores without a shuffle."""
    bucketed = BucketedBars(new_work_folder(spark, "bars")).write(
        clean_bars(Inputs(spark, data_dir).read("price_bars"))
    )
    panel = scaling.with_scalers(
        indicators.with_all_indicators(labels.with_next_return(bucketed)), PANEL_SCALED
    )
    return panel.select(
        *BAR_KEY,
        *PANEL_COLUMNS,
        *(scaling.scaled(name).alias(f"{name}_z") for name in PANEL_SCALED),
    )


def _z_score_sql(name: str) -> str:
    stddev = f"stddev_pop({name}) OVER (PARTITION BY ticker)"
    return f"({name} - avg({name}) OVER (PARTITION BY ticker)) / if({stddev} < 1e-8, 1, {stddev}) AS {name}_z"


INDICATOR_PANEL_SQL = _per_bar_sql(
    ", ".join([*PANEL_COLUMNS, *map(_z_score_sql, PANEL_SCALED)])
)


def quote_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend and volume indicators for every fetched quote, with no limit on quotes per ticker."""
    return compute_quote_trends(Inputs(spark, data_dir).read("price_bars"))


# The EMA windows are capped at 1,000 preceding rows because older quotes have weights below 1e-32.
QUOTE_INDICATORS_SQL = f"""
WITH steps AS (
    SELECT *, close_px - lag(close_px) OVER w AS change,
        if(bar_date = lag(bar_date) OVER w, greatest(volume - lag(volume) OVER w, 0), volume) AS traded
    FROM (SELECT DISTINCT ticker, bar_date, fetched_at, row_id, close_px, volume FROM ({VALID_ROWS_SQL}))
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date, fetched_at, row_id)
), frames AS (
    SELECT *, list(close_px) OVER (w ROWS 1000 PRECEDING) AS closes,
        list(abs(change)) FILTER (change IS NOT NULL) OVER (w ROWS 1000 PRECEDING) AS moves,
        last_value(nullif(change, 0) IGNORE NULLS) OVER w AS last_move,
        try_cast(coalesce(sum(sign(change) * traded) OVER w, 0) AS BIGINT) AS obv
    FROM steps WINDOW w AS (PARTITION BY ticker ORDER BY bar_date, fetched_at, row_id)
)
SELECT ticker, bar_date, row_id, close_px,
    list_reduce(closes, lambda total, x: total * 11 / 13 + x) * 2 / 13 / (1 - pow(11 / 13, len(closes))) AS ewm_12,
    list_reduce(closes, lambda total, x: total * 25 / 27 + x) * 2 / 27 / (1 - pow(25 / 27, len(closes))) AS ewm_26,
    list_reduce(moves, lambda mean, x: mean * 13 / 14 + x / 14) AS mean_move, last_move, obv
FROM frames
"""
