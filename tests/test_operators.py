import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from barcast.functions.dates import Lookback
from barcast.operators import market, scaling, screens, sequences
from barcast.operators.asof import asof_join
from barcast.queries import AS_OF
from barcast.sources.prices import normalize_bars
from tests.builders import make_bars_df, collect_sorted_by_date, make_business_days

CLOSES_SCHEMA = "series string, bar_date date, close_px double"


def test_history_is_counted_per_ticker(spark):
    bars = make_bars_df(spark, "short", x=range(49)).union(
        make_bars_df(spark, "enough", x=range(50))
    )
    assert (
        collect_sorted_by_date(screens.qualify(bars, screens.has_min_history(50)))[
            "ticker"
        ]
        == ["enough"] * 50
    )
    assert sorted(collect_sorted_by_date(screens.keep_last_rows(bars, 2))["x"]) == [
        47,
        48,
        48,
        49,
    ]


@pytest.mark.parametrize(
    ("from_end", "passes"), [(1, True), (15, True), (16, False), (99, False)]
)
def test_recent_spike_screen_checks_last_fifteen_bars(spark, from_end, passes):
    bars = make_bars_df(
        spark, vol_spike=[int(index == 30 - from_end) for index in range(30)]
    )
    assert screens.qualify(bars, screens.has_recent_spike()).count() == 30 * passes


def test_scalers_use_population_stddev_of_fit_rows(spark):
    df = make_bars_df(spark, a=[1.0, 3, 100], b=[7, 7, 7], fit=[True, True, False])
    scaled = scaling.with_scalers(df, "ab", "fit").withColumn(
        "v", scaling.assemble_features("ba")
    )
    assert collect_sorted_by_date(scaled)["v"] == [[0, -1], [0, 1], [0, 98]]
    scalers = scaling.fit_scalers(df.filter("fit"), "ab")
    assert sorted(scalers.collect()) == [("T", "a", 2, 2, 1), ("T", "b", 2, 7, 1)]


@pytest.mark.parametrize(("label_gap", "labels"), [(1, [3, 4, 5]), (0, [2, 3, 4, 5])])
def test_sequences_and_packed_samples_have_same_label_alignment(
    spark, label_gap, labels
):
    df = make_bars_df(spark, features=[[10], [20], [30], [40], [50]], y=[1, 2, 3, 4, 5])
    samples = collect_sorted_by_date(sequences.make_sequences(df, 2, label_gap))
    assert (samples["x"][0], samples["y"]) == ([[10], [20]], labels)

    aggregated = df.agg(
        sequences.collect_in_order(lit(True), "features")["features"].alias("features"),
        sequences.collect_in_order(lit(True), "y").alias("outcomes"),
    )
    packed = sequences.with_packed_samples(
        aggregated, 2, Fraction(1, 2), label_gap
    ).first()
    assert len(packed.train_y) == len(labels) // 2
    assert packed.train_y + [outcome.y for outcome in packed.test_outcomes] == labels
    splits = (packed.train_rows, packed.test_rows)
    assert [
        split[i : i + 2] for split in splits for i in range(len(split) - 1)
    ] == samples["x"]


@pytest.mark.parametrize(("samples", "training"), [(1, 0), (5, 4), (11, 8)])
def test_chronological_split_uses_first_80_percent_for_training(
    spark, samples, training
):
    split = sequences.chronological_split(make_bars_df(spark, y=range(samples)))
    assert collect_sorted_by_date(split)["is_train"] == [
        index < training for index in range(samples)
    ]


@pytest.mark.parametrize(
    ("direction", "expected"),
    [
        ("backward", [None, "a", "a", None, None]),
        ("forward", ["a", "a", None, None, "c"]),
    ],
)
def test_asof_join_matches_nearest_row_even_if_value_is_null(
    spark, direction, expected
):
    right_rows = [("T", 2, "a"), ("T", 4, None), ("T", 6, "c"), ("U", 0, "other")]
    right_df = spark.createDataFrame(
        right_rows, "ticker string, bar_date int, value string"
    )
    left_df = spark.createDataFrame(
        [("T", at) for at in range(1, 6)], "ticker string, at int"
    )
    joined = asof_join(left_df, right_df, "at", ["value"], direction=direction)
    assert [row.value for row in joined.orderBy("at").collect()] == expected


def test_join_market_ignores_market_dates_without_a_bar(spark):
    earlier, friday, monday, tuesday, wednesday = make_business_days(
        5, dt.date(2026, 6, 24)
    )
    close_by_date = {friday: 100.0, monday: 150.0, tuesday: 600.0}
    closes = spark.createDataFrame(
        [("^KS11", *close) for close in close_by_date.items()], CLOSES_SCHEMA
    )
    bars = spark.createDataFrame(
        [("T", earlier), ("T", monday), ("T", wednesday)], ["ticker", "bar_date"]
    )
    joined = collect_sorted_by_date(
        market.join_market(bars, closes, AS_OF, Lookback(days=30))
    )
    assert joined["market_date"] == [None, monday, monday]
    assert (joined["kospi"], joined["vix"]) == ([None, 0.5, 0.5], [None, 0, 0])


def test_single_holiday_disables_trend_check_on_union_calendar(spark):
    falling_closes = [
        (day, 100.0 - index) for index, day in enumerate(make_business_days(30))
    ]
    rows = [("^GSPC", *close) for close in falling_closes] + [
        ("^KS11", *close) for close in falling_closes
    ]
    del rows[-5]
    regime = market.market_regime(
        spark.createDataFrame(rows, CLOSES_SCHEMA), AS_OF, market.CALENDARS
    )
    assert [row[:2] for row in regime.collect() if row.trend_ok] == [("KR", "union")]


def test_regime_defaults_to_trend_ok_without_recent_closes(spark):
    stale_closes = [
        ("^KS11", day, 99.0 - n)
        for n, day in enumerate(make_business_days(30, dt.date(2026, 3, 25)))
    ]
    dates = spark.createDataFrame([(AS_OF,)], "as_of date")
    for rows in (stale_closes, []):
        regimes = market.market_regimes(
            spark.createDataFrame(rows, CLOSES_SCHEMA), dates, market.CALENDARS
        )
        assert (
            regimes.select("last_close", "mean_20", "trend_ok").collect()
            == [(None, None, True)] * 4
        )


def test_normalize_bars_maps_columns_parses_dates_and_drops_invalid_rows(spark):
    rows = [
        ("007", "2026-03-04 00:00:00+09:00", "1.5", "2", "30"),
        ("007", "2026-03-05 15:00:00", "1.5", "2", "30"),
        ("007", "2026-03-09", "NaN", "2", "30"),
        ("007", "soon", "1.5", "2", "30"),
    ]
    column_mapping = {
        "Code": "ticker",
        "Date": "bar_ts",
        "O": "open_px",
        "C": "close_px",
        "V": "volume",
    }
    vendor_df = spark.createDataFrame(rows, list(column_mapping))
    for zone, days in ((None, (4, 5)), ("Asia/Seoul", (4, 6))):
        expected = [("007", dt.date(2026, 3, day), 1.5, 2.0, 30) for day in days]
        assert (
            sorted(normalize_bars(vendor_df, column_mapping, zone).collect())
            == expected
        )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize(
    ("time", "zone"),
    [
        ("'2026-03-04 00:00:00-05:00'", "America/New_York"),
        ("'2026-03-04T23:30:00+09:00'", "Asia/Seoul"),
        ("'2026-03-03T15:00:00Z'", "Asia/Seoul"),
        ("'2026-03-04 23:30:00-05:00'", None),
        ("'2026-03-04'", "America/New_York"),
        ("DATE '2026-03-04'", "America/New_York"),
        ("TIMESTAMP '2026-03-03 15:00:00Z'", "Asia/Seoul"),
        ("TIMESTAMP '2026-03-05 04:59:59Z'", "America/New_York"),
        ("TIMESTAMP_NTZ '2026-03-03 15:00:00'", "Asia/Seoul"),
        ("TIMESTAMP_NTZ '2026-03-04 00:00:00'", None),
    ],
)
def test_vendor_timestamp_formats_convert_to_exchange_date(
    spark, session_zone, time, zone
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    vendor_df = session.sql(
        f"SELECT 'T' AS ticker, {time} AS bar_ts, 1 AS open_px, 2 AS close_px, 3 AS volume"
    )
    assert normalize_bars(vendor_df, {}, zone).collect() == [
        ("T", dt.date(2026, 3, 4), 1.0, 2.0, 3)
    ]


def test_timestamp_column_requires_exchange_time_zone(spark):
    with pytest.raises(ValueError, match="time zone"):
        normalize_bars(spark.sql("SELECT 'T' AS ticker, now() AS bar_ts"), {})
