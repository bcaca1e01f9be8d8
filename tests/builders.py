"""Builders for synthetic input rows and directories of Parquet input tables."""

import datetime as dt
import itertools
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barcast.queries import AS_OF
from barcast.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
_ids = itertools.count(1)


def next_id() -> int:
    return next(_ids)


def timestamp_at(day: dt.date, hours: float = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)


def make_business_days(count: int, last: dt.date = AS_OF) -> list[dt.date]:
    return list(pd.bdate_range(end=last, periods=count).date)


def generate_random_walk(count: int, seed: int, start: float = 100.0) -> list[float]:
    log_returns = np.random.default_rng(seed).normal(0, 0.02, count)
    return (start * np.exp(log_returns.cumsum())).round(2).tolist()


def make_price_row(
    ticker: str | None, day: dt.date, close: float | None = 10.0, **overrides
) -> dict:
    """Build a valid price feed row fetched on its bar date, then apply ``overrides``."""
    row = {
        "row_id": next_id(),
        "ticker": ticker,
        "bar_ts": timestamp_at(day),
        "fetched_at": timestamp_at(day, 7),
    }
    return row | {"open_px": 10.0, "close_px": close, "volume": 100} | overrides


def make_price_history(
    ticker: str,
    closes: Sequence[float],
    volumes: Sequence[int] | None = None,
    last: dt.date = AS_OF,
) -> list[dict]:
    """Build bars on consecutive weekdays, with each open between the previous and current close."""
    volumes = volumes or [1000 + 37 * (index % 11) for index in range(len(closes))]
    opens = [
        prev_close + (close - prev_close) / 4
        for prev_close, close in zip([closes[0], *closes], closes)
    ]
    bars = zip(
        make_business_days(len(closes), last), opens, closes, volumes, strict=True
    )
    return [
        make_price_row(ticker, day, c, open_px=o, volume=v) for day, o, c, v in bars
    ]


def to_arrow(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(list(rows), schema)


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(to_arrow(table_name, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def make_bars_df(
    spark: SparkSession, ticker: str = "T", **columns: Sequence
) -> DataFrame:
    """Build a DataFrame of clean bars for one ticker on consecutive days, with the given columns."""
    num_rows = len(next(iter(columns.values())))
    days = [dt.date(1970, 1, 1) + dt.timedelta(days=index) for index in range(num_rows)]
    return spark.createDataFrame(
        pa.table({"ticker": [ticker] * num_rows, "bar_date": days, **columns})
    )


def collect_sorted_by_date(df: DataFrame) -> dict[str, list]:
    return df.toArrow().sort_by("bar_date").to_pydict()
