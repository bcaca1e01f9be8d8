import datetime as dt
import math
import random

import pytest
from pyspark.sql.functions import col, struct

from barcast.functions import dates, display, scoring, tickers
from barcast.operators.indicators import in_pullback


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on rows of arguments and collects the results."""

    def evaluate(func, types: str, rows) -> list:
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(types.split())
        )
        df = spark.createDataFrame(
            [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [row[0] for row in df.select(func(*map(col, df.columns))).collect()]

    return evaluate


def test_korean_code_requires_ascii_digits(apply):
    entries = ["005930", "005930.KS", "１２３", "12\n", " 12", ""]
    assert apply(tickers.to_ticker, "string", entries) == ["005930.KS", *entries[1:]]


def test_currency_and_market_follow_different_rules(apply):
    def classify_ticker(ticker):
        symbol = tickers.to_symbol(ticker)
        return struct(symbol, tickers.is_korean(symbol), tickers.get_market(ticker))

    cases = {
        "005930.KS.KS": ("005930", True, "KR"),
        "0001A0.KS": ("0001A0", False, "KR"),
        "035720.KQ": ("035720.KQ", False, "US"),
        "AXKS": ("AXKS", False, "US"),
    }
    assert apply(classify_ticker, "string", cases) == list(cases.values())


def test_business_day_uses_seoul_time_zone(apply):
    cases = {
        dt.datetime(2026, 6, 26, 14, 59, 59): True,
        dt.datetime(2026, 6, 26, 15): False,
        dt.datetime(2026, 6, 28, 14, 59, 59): False,
        dt.datetime(2026, 6, 28, 15): True,
    }
    assert apply(dates.is_business_day, "timestamp_ntz", cases) == list(cases.values())
    assert {
        timestamp: dates.business_date(timestamp) is not None for timestamp in cases
    } == cases


def test_month_lookback_clamps_to_end_of_shorter_month(apply):
    assert apply(dates.Lookback(months=3).start, "date", [dt.date(2024, 5, 31)]) == [
        dt.date(2024, 2, 29)
    ]


def test_pullback_bounds_are_inclusive(apply):
    distances = [-8.01, -8.0, -3.0, -2.99, None]
    assert apply(in_pullback, "double", distances) == [False, True, True, False, False]


def test_confidence_decreases_with_ensemble_spread(apply):
    def compute_confidence(predictions):
        return scoring.spread_confidence(scoring.ensemble_stddev(predictions))

    ensembles = [
        [1.0, 2.0, 3.0, 4.0, 5.0],
        [0.1] * 3,
        [0.0, 99.0],
        [1.0, None],
        [1.0, math.nan],
    ]
    expected = [pytest.approx(95 - 10 * 2**0.5), 95, 50, None, None]
    assert apply(compute_confidence, "array<double>", ensembles) == expected


def test_probability_maps_to_direction_confidence_and_return(apply):
    def score_probability(probability, up_mean, down_mean):
        return struct(
            scoring.direction(probability),
            scoring.probability_confidence(probability),
            scoring.expected_return(probability, up_mean, down_mean),
        )

    cases = {
        (0.5, 2.0, -1.0): ("up", 50, 1),
        (0.25, 2.0, -1.0): ("down", 75, -0.75),
        (0.75, None, -1.0): ("up", 75, 0),
        (None, 2.0, -1.0): (None, None, None),
    }
    assert apply(score_probability, "double double double", cases) == list(
        cases.values()
    )


def test_rule_confidence(apply):
    cases = {
        (1.0, True, True): 77,
        (1.0, True, False): 47,
        (0.0, True, True): 40,
        (-2.0, False, False): 10,
        (50.0, False, True): 99,
        (math.nan, True, True): None,
    }
    assert apply(scoring.rule_confidence, "double boolean boolean", cases) == list(
        cases.values()
    )


def test_format_price_truncates_won_and_rounds_dollars(apply):
    cases = {
        (71234.99, True): "71,234",
        (-1234.99, True): "-1,234",
        (-0.5, True): "0",
        (1234.5, False): "$1234.50",
        (0.999, False): "$1.00",
    }
    assert apply(display.format_price, "double boolean", cases) == list(cases.values())


def test_formatting_matches_python_float_rounding(apply):
    rng = random.Random(0)
    values = [
        -0.0,
        *(n / 1000 for n in range(-3000, 3000)),
        *(rng.uniform(0, 1e9) for _ in range(999)),
    ]
    assert apply(display.format_return, "double", values) == [
        f"{value:.2f}%" for value in values
    ]
    assert apply(display.format_confidence, "double", values) == [
        f"{value:.1f}점" for value in values
    ]


def test_display_numbers_are_parsed_strictly(apply):
    cases = {
        "71,234": 71234,
        "$-1.50": -1.5,
        "88.2점": 88.2,
        "$nan": None,
        "1e3%": None,
        "1.": None,
    }
    assert apply(display.parse_display_number, "string", cases) == list(cases.values())
