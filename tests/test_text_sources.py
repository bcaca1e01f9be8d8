"""Fuzz tests for text parsers and formats, using thousands of synthetic, corrupted inputs."""

import datetime as dt
import json
import random
import struct

import pytest
from pyspark.sql.functions import lit

from barcast.functions.dates import Lookback
from barcast.functions.display import (
    DISPLAY_FIELDS,
    format_confidence,
    format_price,
    format_return,
)
from barcast.queries import AS_OF, RUN_TIME, loads
from barcast.sources.bar_folders import FORMAT_OPTIONS, BarFolder
from barcast.sources.universe import parse_universe
from barcast.sources.uploads import explode_upload_records
from tests.builders import to_dataframe, write_inputs
from tests.comparison import assert_matches_sql

FUZZ_TOKENS = [
    *"\"'\\,:[]{}#/ \t\r\n\x00\x0b\x85\ufeff0.-e점😀",
    "null",
    "NaN",
    "\\N",
    ".KS",
    '""',
    "/**/",
]


def make_corrupted_copies(text: str, count: int) -> list[str]:
    rng, copies = random.Random(0), []
    for _ in range(count):
        copy = text
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(copy) + 1)
            copy = (
                copy[:offset]
                + rng.choice([*FUZZ_TOKENS, ""])
                + copy[offset + rng.randrange(2) :]
            )
        copies.append(copy)
    return copies


def parse_or_none(body: str):
    try:
        return json.loads(body, parse_constant=int)
    except ValueError:
        return None


def test_universe_falls_back_to_default_unless_json_string_array(spark):
    bodies = make_corrupted_copies('["AB", "C\\u00e9\\n", "D"]', 4000)
    expected = []
    for list_id, entries in enumerate(map(parse_or_none, bodies)):
        is_valid = isinstance(entries, list) and all(
            isinstance(entry, str) for entry in entries
        )
        expected += [
            (list_id, *entry)
            for entry in enumerate(entries if is_valid else ["DEFAULT"])
        ]
    lists_df = to_dataframe(
        spark,
        "ticker_lists",
        [{"list_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    rows = (
        parse_universe(lists_df, ["DEFAULT"])
        .select("list_id", "pos", "symbol")
        .collect()
    )
    assert sorted(rows) == [
        (list_id, pos, entry.replace(".KS", "")) for list_id, pos, entry in expected
    ]


def test_uploads_are_skipped_unless_json_object_of_valid_records(spark):
    record = '{"pred": "1", "expected_return": "2", "confidence": "3\\uc810", "more": [10, {"a": true}]}'
    bodies = make_corrupted_copies(f'{{"A": {record}, "007": {record}}}', 4000)
    bodies += make_corrupted_copies(
        f'{{"A": {record}, "B": {record}, "A": {record}}}', 2000
    )
    for invalid in ("{}", "null", "1", '"text"', "[]", "[{}]", "true"):
        bodies += [
            f'{{"A": {invalid}, "B": {record}, "A": {record}}}',
            f'{{"A": {record}, "A": {invalid}}}',
        ]

    def is_valid_record(value) -> bool:
        return isinstance(value, dict) and all(
            isinstance(value.get(name), str) for name in DISPLAY_FIELDS
        )

    expected = [
        (upload_id, symbol, *(record[name] for name in DISPLAY_FIELDS))
        for upload_id, payload in enumerate(map(parse_or_none, bodies))
        if isinstance(payload, dict) and all(map(is_valid_record, payload.values()))
        for symbol, record in payload.items()
    ]
    uploads = [
        {"upload_id": n, "job_version": "v1", "body": body}
        for n, body in enumerate(bodies)
    ]
    records_df = explode_upload_records(to_dataframe(spark, "past_uploads", uploads))
    assert sorted(
        records_df.select("upload_id", "symbol", *DISPLAY_FIELDS).collect()
    ) == sorted(expected)


def test_bars_loaded_from_corrupted_files_match_sql(spark, tmp_path):
    csv_text = (
        "Date,Close,Open,Volume\r\n2026-01-30 00:00,1.25,20,300\n2026-02-28,4,5.5,0"
    )
    files = [
        {
            "file_id": file_id,
            "ticker": str(file_id),
            "fetched_at": RUN_TIME,
            "body": body,
        }
        for file_id, body in enumerate(make_corrupted_copies(csv_text, 4000))
    ]
    data_dir = write_inputs(tmp_path, bar_files=files)
    assert_matches_sql(
        loads.bar_files_load(spark, data_dir), loads.BAR_FILES_LOAD_SQL, data_dir
    )


def test_outlier_dates_share_partitions_and_remain_readable(spark, tmp_path):
    days = [dt.date(year, 6, 1) for year in (1400, 1970, 2026, 2300, 9999)]
    folder = BarFolder(str(tmp_path / "bars"))
    folder.write(
        spark.createDataFrame(
            [("T", day) for day in days], "ticker string, bar_date date"
        )
    )
    assert len(list(tmp_path.glob("bars/bar_year=*"))) == 3
    for day in days:
        assert [
            row.bar_date
            for row in folder.read(spark, day, Lookback(months=12)).collect()
        ] == [day]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_bar_folder_round_trips_arbitrary_tickers_prices_and_volumes(
    spark, tmp_path, file_format
):
    rng = random.Random(0)

    def generate_price() -> float:
        return struct.unpack("d", struct.pack("q", rng.randrange(1, 0x7FF << 52)))[0]

    tickers = {
        "".join(rng.choices(FUZZ_TOKENS, k=rng.randrange(1, 5))) for _ in range(5000)
    } | {"ticker"}
    rows = [
        (ticker, AS_OF, generate_price(), generate_price(), rng.getrandbits(63))
        for ticker in sorted(tickers)
    ]
    schema = (
        "ticker string, bar_date date, open_px double, close_px double, volume bigint"
    )
    folder = BarFolder(str(tmp_path / "bars"), file_format)
    folder.write(spark.createDataFrame(rows, schema))
    expected = [
        (ticker, day, ticker.replace(".KS", ""), *values)
        for ticker, day, *values in rows
    ]
    assert sorted(folder.read(spark, AS_OF, Lookback(days=1)).collect()) == expected


def test_display_formatting_is_exact_for_large_magnitudes(spark):
    rng = random.Random(0)
    magnitudes = [
        rng.random() * 2.0**exponent
        for exponent in [*range(30, 70)] * 20 + [*range(70, 1024, 9)]
    ]
    magnitudes += [
        1e12,
        1e12 + 0.125,
        1e12 + 0.375,
        2e12 - 0.001,
        2.0**62,
        2.0**63,
        1e23,
        1.7976931348623157e308,
    ]
    df = spark.createDataFrame(
        [(sign * magnitude,) for magnitude in magnitudes for sign in (1, -1)],
        "x double",
    )
    formatted_df = df.select(
        "x", format_price("x", lit(True)), format_return("x"), format_confidence("x")
    )
    for x, *strings in formatted_df.collect():
        assert strings == [f"{int(x):,}", f"{x:.2f}%", f"{x:.1f}점"]
