"""Clean bars bucketed by ticker and sorted by date, optimized for per-ticker window functions.

The shuffle and sort happen once, at write time. Indicators, scalers and samples over the table are then
computed in the scan stage.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barcast import files
from barcast.functions.dates import Lookback
from barcast.runtime import shuffle_partitions
from barcast.sinks.catalog import CatalogTable

SCHEMA = "ticker string, bar_date date, open_px double, close_px double, volume bigint"


@dataclass(frozen=True)
class BucketedBars:
    """A snapshot with one file per bucket, which the forecast jobs can also use as stored bars.

    Each ticker has one row per date, so buckets are not skewed. Spark also skips the sort when
    ``spark.sql.legacy.bucketedTableScan.outputOrdering`` is enabled, as it is in ``build_session``.
    """

    path: str

    def write(self, bars: DataFrame, buckets: int | None = None) -> DataFrame:
        """Write clean bars and read them back, one task per bucket. The path must not already exist."""
        spark = bars.sparkSession
        buckets = buckets or shuffle_partitions(spark)
        files.create_new_directory(spark, self.path)
        # Repartitioning uses the same hash as bucketing, so each task writes one complete bucket.
        self._table(spark, buckets).append(bars.repartition(buckets, "ticker"))
        files.write_text(spark, f"{self.path}/_buckets", str(buckets))
        return self.all_bars(spark)

    def all_bars(self, spark: SparkSession) -> DataFrame:
        if not (buckets := files.read_text(spark, f"{self.path}/_buckets")):
            raise FileNotFoundError(
                f"{self.path} holds no finished table of bucketed bars"
            )
        return self._table(spark, int(buckets)).read()

    def read(
        self, spark: SparkSession, as_of: dt.date, lookback: Lookback
    ) -> DataFrame:
        return self.all_bars(spark).filter(lookback.covers("bar_date", as_of))

    def _table(self, spark: SparkSession, buckets: int) -> CatalogTable:
        bucket_spec = (
            f"CLUSTERED BY (ticker) SORTED BY (ticker, bar_date) INTO {buckets} BUCKETS"
        )
        return CatalogTable(spark, self.path, SCHEMA, bucket_spec)
