"""Clean bars stored as Parquet, CSV or JSON directories, partitioned by year."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, year
from pyspark.sql.types import StructType

from barcast.functions.dates import Lookback
from barcast.functions.tickers import to_symbol

PARTITION_COLUMN = "bar_year"
# Partition years are clamped to this range so that outlier dates cannot create thousands of partitions.
FIRST_YEAR, LAST_YEAR = 2000, 2050
SCHEMA = (
    "ticker string, bar_date date, symbol string, open_px double, close_px double, volume bigint, "
    f"{PARTITION_COLUMN} int"
)
# Options that make each format round-trip strings exactly, including whitespace and line breaks.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}


def with_folder_columns(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {"symbol": to_symbol("ticker"), PARTITION_COLUMN: _year_partition("bar_date")}
    )


@dataclass(frozen=True)
class BarFolder:
    path: str
    file_format: str = "parquet"

    def write(self, bars: DataFrame) -> None:
        """Write clean bars. The path must not already exist."""
        output_df = with_folder_columns(bars).to(StructType.fromDDL(SCHEMA))
        writer = output_df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(PARTITION_COLUMN).save(self.path)

    def read(
        self, spark: SparkSession, as_of: dt.date, lookback: Lookback
    ) -> DataFrame:
        """Read the bars within ``lookback``, pruning other year partitions and failing on malformed rows."""
        start_year = _year_partition(lookback.start(as_of))
        end_year = _year_partition(lit(as_of))
        reader = spark.read.format(self.file_format).schema(SCHEMA)
        return (
            reader.options(mode="FAILFAST", **FORMAT_OPTIONS[self.file_format])
            .load(self.path)
            .filter(col(PARTITION_COLUMN).between(start_year, end_year))
            .filter(lookback.covers("bar_date", as_of))
            # CSV reads empty strings as null, and the ticker '.KS' has an empty symbol.
            .na.fill({"symbol": ""})
            .drop(PARTITION_COLUMN)
        )


def _year_partition(date: Column | str) -> Column:
    return greatest(lit(FIRST_YEAR), least(lit(LAST_YEAR), year(date)))
