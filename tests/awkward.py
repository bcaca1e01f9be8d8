"""A small test dataset covering edge cases in every input table.

All data is synthetic, and the malformed strings and invalid numbers are intentional.
"""

import datetime as dt
import json
import random
from math import inf, nan
from pathlib import Path

import numpy as np

from barcast.plans.jobs import JOBS
from barcast.queries import AS_OF
from tests.builders import (
    timestamp_at,
    next_id,
    make_price_history,
    make_price_row,
    generate_random_walk,
    make_business_days,
    write_inputs,
)

EDGE_CASE_TICKERS = [
    " pad ",
    'a,"b"\\\r\nc\r',
    ".KS",
    "한글",
    "123\n",
    "#N/A",
    "035720.KQ",
]
# 02:30 on this day does not exist in the time zone of the test session.
DST_TRANSITION_DATE = dt.date(2026, 3, 8)


def write_edge_case_inputs(folder: Path) -> str:
    runs = _job_runs()
    tables_with_duplicates = {
        "price_bars": _price_bars(),
        "korean_bars": _korean_bars(),
        "bar_files": _bar_files(),
        "index_closes": _index_closes(),
        "member_outputs": _member_outputs(runs),
        "stored_models": _stored_models(),
        "past_uploads": _past_uploads(),
        "ticker_list_history": _list_responses(),
    }
    for rows in tables_with_duplicates.values():
        rows.extend(rows[::9])
        random.Random(0).shuffle(rows)
    return write_inputs(
        folder, ticker_lists=_ticker_lists(), job_runs=runs, **tables_with_duplicates
    )


def _volumes_with_spike(count: int, offset_from_end: int) -> list[int]:
    return [
        9000 if index == count - offset_from_end else 1000 + index % 7
        for index in range(count)
    ]


def _price_bars() -> list[dict]:
    day = dt.date(2026, 6, 10)
    pullback_closes = [*generate_random_walk(790, 1), *[100.0] * 9, 95.0]
    histories = [
        make_price_history("AAA", pullback_closes, _volumes_with_spike(800, 3)),
        make_price_history(
            "AAA.KS", generate_random_walk(130, 2), _volumes_with_spike(130, 15)
        ),
        make_price_history(
            "000100.KS",
            generate_random_walk(140, 3, 70000),
            _volumes_with_spike(140, 1),
        ),
        make_price_history(
            "CALM", generate_random_walk(120, 4), _volumes_with_spike(120, 16)
        ),
        make_price_history("FLAT", [1234567.1] * 130, _volumes_with_spike(130, 2)),
        # The close first changes 16 bars before the end, leaving one sample and no training data.
        make_price_history("LATE", [5.0] * 60 + generate_random_walk(16, 5)),
        # On-balance volume repeatedly returns to its initial value and stays flat.
        make_price_history("HALT", ([10.0, 11.0] * 20 + [10.0] * 10) * 6, [500] * 300),
        make_price_history("SHORT", generate_random_walk(49, 6)),
        make_price_history("FIFTY", generate_random_walk(50, 7)),
        make_price_history(
            "GONE", generate_random_walk(70, 8), last=dt.date(2023, 6, 23)
        ),
        make_price_history("NEW", generate_random_walk(3, 9), last=dt.date(2026, 7, 1)),
        make_price_history(
            "HUGE", [10.0, 11.0] * 35, [2**62 + index for index in range(70)]
        ),
        *(
            make_price_history(ticker, generate_random_walk(3, 10))
            for ticker in EDGE_CASE_TICKERS
        ),
    ]
    invalid_prices = (None, nan, inf, -inf, 0.0, -1.0)
    return [
        *(row for history in histories for row in history),
        *(
            make_price_row("AAA", day, close, fetched_at=timestamp_at(AS_OF))
            for close in invalid_prices
        ),
        *(make_price_row("BAD", day, open_px=price) for price in invalid_prices),
        *(make_price_row("BAD", day, volume=volume) for volume in (None, -1)),
        *(make_price_row(ticker, day) for ticker in (None, "")),
        make_price_row("AAA", day, bar_ts=None),
        make_price_row(
            "AAA",
            dt.date(2025, 3, 3),
            77.0,
            fetched_at=timestamp_at(AS_OF),
            volume=50000,
        ),
        make_price_row("AAA", dt.date(2025, 5, 3), 78.0, fetched_at=timestamp_at(day)),
        make_price_row(
            "000100.KS",
            dt.date(2026, 6, 24),
            71000.0,
            fetched_at=timestamp_at(AS_OF, 20),
        ),
        make_price_row("EDGE", day, high_px=nan, low_px=-inf, volume=0),
        make_price_row("EDGE", day, bar_ts=timestamp_at(day, 15), utc_offset=540),
        make_price_row("EDGE", day, bar_ts=timestamp_at(day, 3), utc_offset=-240),
        make_price_row("EDGE", dt.date(2020, 1, 1), utc_offset=3_000_000),
        make_price_row(
            "EDGE",
            DST_TRANSITION_DATE,
            bar_ts=timestamp_at(DST_TRANSITION_DATE, 2.5),
            utc_offset=1289,
        ),
        make_price_row(
            "EDGE",
            dt.date(2026, 3, 5),
            fetched_at=timestamp_at(DST_TRANSITION_DATE, 2.5),
        ),
        make_price_row(
            "POLL", dt.date(2026, 6, 25), 3.0, fetched_at=timestamp_at(day), row_id=-7
        ),
        *(
            make_price_row(
                "POLL", dt.date(2026, 6, 24), 5.0 + n // 2 % 3, fetched_at=fetched_at
            )
            for n in range(90)
            for fetched_at in [timestamp_at(dt.date(2026, 6, 24), 8 + n // 3 / 15)]
        ),
    ]


def _korean_bars() -> list[dict]:
    def make_row(
        symbol: str | None, day: str | None, close: int | None = 700, **overrides
    ) -> dict:
        values = {
            "open_px": 700,
            "close_px": close,
            "volume": 10,
            "fetched_at": timestamp_at(AS_OF),
        }
        return (
            {"row_id": next_id(), "symbol": symbol, "bar_day": day} | values | overrides
        )

    history = [
        make_row(
            "000100",
            bar["bar_ts"].strftime("%Y%m%d" if index % 2 else "%Y-%m-%d"),
            int(bar["close_px"]),
            open_px=int(bar["open_px"]),
            volume=bar["volume"],
            fetched_at=bar["fetched_at"],
        )
        for index, bar in enumerate(
            make_price_history("", generate_random_walk(320, 11, 70000))
        )
    ]
    invalid_dates = (
        None,
        "",
        "2026-02-30",
        "2026-6-1",
        "2026-0601",
        "20260601\n",
        " 20260601",
        "0000-01-01",
    )
    return [
        *history,
        *(make_row("000200", day) for day in invalid_dates),
        *(make_row(symbol, "20260601") for symbol in (None, "", "100")),
        make_row("000100", "20260602", open_px=0, volume=0),
        make_row("000100", "2026-06-03", None),
        make_row("000100", "20260604", 71000, open_px=70000),
        make_row("000100", "2026-06-04", 72000, open_px=70000),
        # Extreme outlier, dated before the lookback window of every logged run except the oldest.
        make_row("000100", "2025-04-15", 10**13, open_px=1),
    ]


def _bar_files() -> list[dict]:
    flat_header = "Date,Open,High,Low,Close,Volume\n"
    two_level_header = (
        "Price,Adj Close,Close,Open,Volume,Close\r\nTicker,X,X,X,X,X\r\nDate,,,,,\r\n"
    )
    invalid_lines = [
        "2026-01-05,1,1,1,2",
        "2026-01-06,1,1,1,2,3,",
        "2026-02-30,1,1,1,2,3",
        "2026-01-07,NaN,1,1,2,3",
        "2026-01-08,1e3,1,1,2,3",
        "2026-01-09,1,1,1, 2,3",
        "2026-01-12,0.0,1,1,2,3",
        "2026-01-13,1,1,1,2,3.0",
        "2026-01-14,1,1,1,2,1234567890123456789",
    ]
    bodies = [
        ("FILE", None),
        ("FILE", ""),
        ("FILE", "Too many requests"),
        ("FILE", "Date,Open,Close\n2026-01-05,1,2"),
        (
            "FILE",
            flat_header
            + "\n".join(
                [*invalid_lines, "", "2026-01-15,1,n/a,,2.50,123456789012345678"]
            ),
        ),
        (
            "FILE",
            flat_header
            + "2026-01-16,1,1,1,2,3\n2026-01-16,1,1,1,4,3\n2026-01-19,1,1,1,5,0\n",
        ),
        ("FILE", two_level_header + "2026-01-19 23:00:00-05:00,9,6,7,8,9\r\n"),
        (
            "AAA",
            flat_header
            + "".join(f"2026-06-{day},1,1,1,2,3\n" for day in (13, 16, 17, 18)),
        ),
    ]
    fetched_at = timestamp_at(dt.date(2026, 6, 17), 7)
    return [
        {"file_id": next_id(), "ticker": ticker, "fetched_at": fetched_at, "body": body}
        for ticker, body in bodies
    ]


def _index_closes() -> list[dict]:
    def make_row(series: str, day: dt.date | None, close: float | None) -> dict:
        values = {"series": series, "bar_date": day, "close_px": close}
        return {
            "row_id": next_id(),
            "fetched_at": timestamp_at(day or AS_OF, 7),
        } | values

    days = make_business_days(300)
    closes = {
        "^KS11": [3000.0 - index for index in range(300)],
        "^GSPC": [*generate_random_walk(270, 12, 5000), *[0.1] * 30],
        "KRW=X": generate_random_walk(300, 13, 1400),
        "^VIX": generate_random_walk(300, 14, 20),
        "^OTHER": generate_random_walk(300, 15),
    }
    missing_days = {*days[60:140], days[200]}
    return [
        *(
            make_row(series, day, close)
            for series in closes
            for day, close in zip(days, closes[series])
            if day not in missing_days and (series, day) != ("^GSPC", days[240])
        ),
        *(make_row("^KS11", AS_OF, close) for close in (None, nan, inf, 0.0)),
        make_row("^VIX", None, 1.0),
        make_row("^VIX", AS_OF, 33.0),
    ]


def _ticker_lists() -> list[dict]:
    tickers = [
        "AAA",
        "000100",
        "CALM",
        "FLAT",
        "LATE",
        "HALT",
        "SHORT",
        "FIFTY",
        "GONE",
        "NEW",
        "HUGE",
    ]
    bodies = [
        json.dumps([*tickers, *EDGE_CASE_TICKERS, "", "１２３", "000200"]),
        ' [ "000100.KS" ,\n"AAA.KS", "000100.KS.KS"] ',
        "[]",
        *(
            None,
            "",
            "null",
            '"AAA"',
            '{"a": "b"}',
            '["cut',
            '["X", 1]',
            '["X", null]',
            '[["X"]]',
        ),
        *('["X"] tail', '["X"]]', "['X']"),
    ]
    return [{"list_id": next_id(), "body": body} for body in bodies]


def _list_responses() -> list[dict]:
    job_start = dt.datetime(2026, 6, 24, 9)
    responses = [
        (1, dt.datetime(2025, 1, 1), '["AAA", "000100", "HALT", "AAA"]'),
        (1, dt.datetime(2025, 1, 1, 5), '["AAA", "000100.KS", "HALT", "GONE"]'),
        (2, dt.datetime(2025, 6, 1), '["AAA", "FLAT"]'),
        # FLAT moves from list 2 to list 3 at the same timestamp. fetch_id breaks the tie in list 3.
        (2, timestamp_at(DST_TRANSITION_DATE, 2.5), "[]"),
        (3, timestamp_at(DST_TRANSITION_DATE, 2.5), '["NEVER"]'),
        (
            3,
            timestamp_at(DST_TRANSITION_DATE, 2.5),
            '["FLAT", "AAA.KS", "LATE", "CALM", "SHORT", "POLL"]',
        ),
        (1, dt.datetime(2026, 6, 1), '["cut'),
        (1, dt.datetime(2026, 6, 1, 3), '["AAA", "000100", "HALT"]'),
        # Boundary cases: fetched exactly at a job's start time, and one second later.
        (4, job_start, '["FIFTY"]'),
        (4, job_start + dt.timedelta(seconds=1), None),
    ]
    return [
        dict(zip(("list_id", "fetched_at", "body"), response), fetch_id=next_id())
        for response in responses
    ]


def _job_runs() -> list[dict]:
    start_times = [
        dt.datetime(2024, 2, 29, 1),
        dt.datetime(2025, 11, 14, 9),
        timestamp_at(DST_TRANSITION_DATE, 2.5),
        dt.datetime(2026, 5, 30, 15),
        dt.datetime(2026, 6, 19, 14, 59, 59),
        dt.datetime(2026, 6, 19, 15),
        dt.datetime(2026, 6, 24, 8, 20),
        dt.datetime(2026, 6, 24, 9),
        dt.datetime(2026, 6, 24, 9),
        dt.datetime(2026, 6, 24, 15),
    ]
    return [
        {"run_id": next_id(), "job_version": version, "started_at": started_at}
        for started_at in start_times
        for version in ("v1", "v2", "v3", "v9")
    ]


def _member_outputs(runs: list[dict]) -> list[dict]:
    rng = random.Random(1)
    tickers = [
        "AAA",
        "AAA.KS",
        "000100.KS",
        "000100",
        "HALT",
        "FLAT",
        "GONE",
        "POLL",
        "NONE",
    ]
    attempts = []
    for run in [*runs, {"run_id": -1, "job_version": "v1"}]:
        for ticker in rng.sample(tickers, len(tickers)):
            for member in [-1, 0, 0, 1, 2, 3, 4, 7]:
                typical_value = (
                    rng.random() if run["job_version"] == "v2" else rng.gauss(0, 4)
                )
                prediction = (
                    0.5
                    if ticker == "FLAT"
                    else rng.choice([typical_value] * 60 + [None, nan, inf, 900.0])
                )
                if rng.random() < 0.97:
                    attempts.append((run["run_id"], ticker, member, prediction))
    columns = ("run_id", "ticker", "member_no", "prediction")
    return [
        dict(
            zip(columns, attempt),
            output_id=next_id(),
            produced_at=timestamp_at(AS_OF, rng.randrange(2)),
        )
        for attempt in attempts
    ]


def _stored_models() -> list[dict]:
    rng = np.random.default_rng(2)
    models = []
    for job in JOBS:
        for ticker in [
            "AAA",
            "AAA",
            "AAA.KS",
            "000100.KS",
            "FLAT",
            "LATE",
            "HALT",
            "NONE",
            "CALM",
        ]:
            for member in range(job.members + 1):
                models.append(
                    (job.version, ticker, member, rng.normal(0, 0.2, job.weight_count))
                )
        prefix = [0.1] * (job.weight_count - 1)
        invalid_weights = (
            None,
            [],
            prefix,
            [*prefix, nan],
            [*prefix, -inf],
            [*prefix, None],
            [*prefix, 1, 1],
        )
        models += [
            (job.version, "CALM", member, weights)
            for member, weights in enumerate(invalid_weights)
        ]
    return [
        {
            "model_id": next_id(),
            "job_version": version,
            "ticker": ticker,
            "member_no": member,
            "trained_at": timestamp_at(AS_OF),
            "weights": None if weights is None else list(weights),
        }
        for version, ticker, member, weights in models
    ]


def _past_uploads() -> list[dict]:
    def make_record(
        expected_return: object = "1.50%",
        confidence: str = "80.0점",
        **overrides: object,
    ) -> str:
        return json.dumps(
            {
                "pred": "1,234",
                "expected_return": expected_return,
                "confidence": confidence,
            }
            | overrides
        )

    def make_payload(*entries: tuple[str, str]) -> str:
        return (
            "{"
            + ", ".join(f"{json.dumps(key)}: {value}" for key, value in entries)
            + "}"
        )

    valid_body = make_payload(
        ("AAA", make_record()),
        ("000100", make_record("-0.00%", "89.9점", note={"a": [1]})),
    )
    bodies = [
        valid_body,
        make_payload(
            ("AAA", make_record("2.00%")),
            ("AAA", make_record("-3.00%")),
            ("FLAT", make_record("0.00%")),
        ),
        make_payload(
            ("HALT", make_record("nan%", "nan점", pred="$nan")),
            ("", make_record("1e2%")),
        ),
        make_payload(
            *(
                (symbol, make_record())
                for symbol in [*EDGE_CASE_TICKERS, *"bBaA", "GONE", "NEW"]
            )
        ),
        *(
            None,
            "",
            "{}",
            "null",
            valid_body[:-1],
            valid_body + "x",
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
        ),
        *(
            make_payload(("X", make_record()), ("Y", invalid))
            for invalid in (make_record(1.5), make_record(None), "{}", "null")
        ),
        make_payload(("X", json.dumps(make_record()))),
        make_payload(("MENDED", "{}"), ("Z", make_record()), ("MENDED", make_record())),
        make_payload(("SPOILT", make_record()), ("SPOILT", "{}")),
    ]
    upload_schedule = [
        ("v1", 14.99),
        ("v1", 15),
        ("v2", 9),
        ("v3", 9),
        ("v3", 200),
        ("", 9),
        ("a/b=c", 9),
    ]
    return [
        {
            "upload_id": next_id(),
            "job_version": version,
            "received_at": timestamp_at(dt.date(2026, 6, 18), hours),
            "body": body,
        }
        for index, (version, hours) in enumerate(upload_schedule)
        for body in (bodies[::-1] if index % 2 else bodies)
    ]
