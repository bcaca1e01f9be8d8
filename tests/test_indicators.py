"""Tests for indicators using hand-computed cases, very long series and pandas as a reference."""

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barcast.functions.timeline import BY_TICKER, Timeline
from barcast.operators import indicators, labels
from barcast.operators.smoothing import ExponentialMean, with_exponential_means
from tests.builders import make_bars_df, collect_sorted_by_date, generate_random_walk


def with_all_indicators(bars_df):
    return (
        bars_df.transform(indicators.with_macd_and_rsi, "adjusted")
        .withColumnRenamed("rsi", "adjusted_rsi")
        .transform(indicators.with_macd_and_rsi, "recursive")
        .transform(indicators.with_bollinger_bands, 3)
        .transform(indicators.with_distance_from_high, 3)
        .transform(indicators.with_overnight_gap)
        .transform(indicators.with_on_balance_volume)
    )


def test_indicators_and_labels_match_hand_computed_values(spark):
    bars_df = make_bars_df(
        spark,
        open_px=[10.0, 10, 12, 11, 10],
        close_px=[10.0, 12, 11, 11, 14],
        volume=[100, 200, 300, 400, 500],
    )
    result = collect_sorted_by_date(
        labels.with_intraday_label(
            labels.with_next_return(with_all_indicators(bars_df))
        )
    )
    expected = {
        "target_return": [20, -8.333333, 0, 27.272727, None],
        "intraday_return": [20, -8.333333, 0, 40, None],
        "target_class": [1, 0, 0, 1, 0],
        "sma_3": [None, None, 11, 11.333333, 12],
        "std_3": [None, None, 1, 0.577350, 1.732051],
        "macd": [0, 0.044872, 0.026166, 0.017016, 0.131064],
        "rsi": [None, 100, 96.296296, 96.296296, 96.719084],
        "adjusted_rsi": [None, 100, 65, 65, 84.218250],
        "gap": [None, 0, 0, 0, -9.090909],
        "obv": [0, 200, -100, -100, 400],
        "dist_from_high": [None, None, -8.333333, -8.333333, 0],
    }
    for name, values in expected.items():
        assert result[name] == pytest.approx(values, abs=1e-6), name


def test_flat_series_gives_exact_zeros(spark):
    prices = [987654321.1] * 40
    bars_df = make_bars_df(spark, open_px=prices, close_px=prices, volume=[0] * 40)
    indicators_df = indicators.with_volume_oscillator(
        indicators.with_bollinger_bands(with_all_indicators(bars_df))
    )
    result = collect_sorted_by_date(indicators_df)
    assert result["rsi"] == [None] * 40
    for name in ("macd", "adjusted_rsi", "std_20", "percent_b", "volume_osc"):
        assert result[name][19:] == [0] * 21, name


@pytest.mark.parametrize("leading_nulls", [0, 1500])
def test_exponential_means_match_pandas_on_long_series(spark, leading_nulls):
    values = [None] * leading_nulls + generate_random_walk(20000, 0, start=1e6)
    param_grid = itertools.product((0.001, 1 / 14, 2 / 13, 0.99), (True, False))
    cases = {f"mean_{index}": params for index, params in enumerate(param_grid)}
    means = {name: ExponentialMean(col("x"), *case) for name, case in cases.items()}
    result = collect_sorted_by_date(
        with_exponential_means(make_bars_df(spark, x=values), means)
    )
    assert list(result) == ["ticker", "bar_date", "x", *cases]
    for name, (alpha, adjust) in cases.items():
        expected = pd.Series(values).ewm(alpha=alpha, adjust=adjust).mean()
        np.testing.assert_allclose(
            np.array(result[name], float), expected, rtol=1e-11, err_msg=name
        )


def test_recursive_rsi_is_stable_during_long_trading_halt(spark):
    closes = [10.0, 12.0, *[11.0] * 15000]
    rsi = collect_sorted_by_date(
        indicators.with_macd_and_rsi(make_bars_df(spark, close_px=closes))
    )["rsi"]
    assert rsi[2:] == pytest.approx([2600 / 27] * 15000)


def test_volume_spike_must_exceed_twice_the_mean(spark):
    for volume, expected_spike in ((118, 0), (119, 1)):
        bars_df = indicators.with_volume_spike(
            make_bars_df(spark, volume=[58] * 59 + [volume])
        )
        assert collect_sorted_by_date(bars_df)["vol_spike"] == [0] * 59 + [
            expected_spike
        ]


def test_obv_rate_of_change_handles_zero_denominator(spark):
    bars_df = make_bars_df(spark, close_px=[5.0, 5, 4, 6], volume=[7, 7, 100, 50])
    result = collect_sorted_by_date(indicators.with_on_balance_volume(bars_df, rows=1))
    assert result["obv"] == [0, 0, -100, -50]
    assert result["obv_roc"] == [None, None, 0, -50]


def test_rolling_integer_mean_avoids_overflow_and_drift_after_outliers(spark):
    volumes = [2**63 - 1] * 3 + [1, 2, None, -3, -4]
    bars_df = make_bars_df(spark, volume=volumes).withColumn(
        "mean", BY_TICKER.rolling_integer_mean("volume", 2)
    )
    assert collect_sorted_by_date(bars_df)["mean"] == [
        None,
        2.0**63,
        2.0**63,
        2.0**62,
        1.5,
        None,
        None,
        -3.5,
    ]


def test_operators_support_custom_partition_and_order_columns(spark):
    rows = [("x", 1, 2, 30.0), ("x", 1, 1, 10.0), ("x", 2, 3, 99.0)]
    df = spark.createDataFrame(
        rows, "name string, `feed no` int, tick int, close_px double"
    )
    timeline = Timeline(("name", "feed no"), "tick")
    result_df = indicators.with_macd_and_rsi(
        indicators.with_momentum(df, 1, timeline), timeline=timeline
    )
    expected = [(1, None, None), (2, 200, 100), (3, None, None)]
    assert sorted(result_df.select("tick", "momentum", "rsi").collect()) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(0.01, 1e7) | st.just(5.0), min_size=8, max_size=60))
def test_indicators_have_no_lookahead_or_cross_ticker_leakage(spark, closes):
    def make_history(ticker: str, prices: list[float]):
        return make_bars_df(
            spark, ticker, open_px=prices, close_px=prices, volume=range(len(prices))
        )

    bars_df = (
        make_history("whole", closes)
        .union(make_history("earlier", closes[:-3]))
        .repartition(5)
    )
    result_pdf = (
        with_all_indicators(bars_df)
        .toArrow()
        .to_pandas()
        .set_index(["ticker", "bar_date"])
    )
    full_pdf, truncated_pdf = (
        result_pdf.loc[ticker].sort_index() for ticker in ("whole", "earlier")
    )
    pd.testing.assert_frame_equal(full_pdf[:-3], truncated_pdf, check_exact=True)
    assert full_pdf["rsi"].dropna().between(0, 100).all()
    assert full_pdf["adjusted_rsi"].dropna().between(0, 100).all()
    assert (full_pdf["dist_from_high"].dropna() <= 0).all()
