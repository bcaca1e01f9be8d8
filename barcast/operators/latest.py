"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by ``order_cols`` for each ``key``.

    Unlike a ranking window, partial aggregation always reduces a hot key to one row per map task
    before the shuffle. All columns of ``df`` are read, so select only the required ones first.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_cols)]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_row")
    )
    return latest_df.selectExpr(
        *(f"`{name}`" if name in key else f"_row.`{name}`" for name in df.columns)
    )
