"""Watch list membership history, used to avoid survivorship bias in historical analysis."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    desc,
    expr,
    isnotnull,
    least,
    sign,
    when,
    zeroifnull,
)

from barcast.operators.latest import latest_per_key
from barcast.runtime import materialize
from barcast.sources.universe import LIST_RESPONSE_ORDER, parse_universe


def compute_listing_periods(responses: DataFrame) -> DataFrame:
    """Compute each ticker's contiguous periods on at least one list, from listed_from up to listed_until.

    A list contains the tickers in its latest response, or the defaults if that request failed. ``lists``
    counts the lists that contained the ticker during the period, and peak_lists is the maximum at any one time.
    """
    changes = materialize(_membership_changes(responses))
    net_changes = changes.groupBy("ticker", "moment").agg(
        F.sum("change").alias("change")
    )
    running_counts = _with_preceding_aggregate(
        net_changes, "ticker", "before", F.sum, "change", _null_safe_add
    )
    with_start_flag = running_counts.withColumn(
        "opens", (col("before") == 0).cast("int")
    )
    with_period = _with_preceding_aggregate(
        with_start_flag, "ticker", "opened", F.sum, "opens", _null_safe_add
    ).select(
        "ticker",
        "moment",
        (col("opened") + col("opens")).alias("period"),
        (col("before") + col("change")).alias("holders"),
    )
    additions = changes.filter("change > 0").drop("change")
    return (
        materialize(with_period)
        .join(additions, ["ticker", "moment"], "left")
        .groupBy("ticker", "period")
        .agg(
            F.min("moment").alias("listed_from"),
            F.max(when(col("holders") == 0, col("moment"))).alias("listed_until"),
            count_distinct("list_id").alias("lists"),
            F.max("holders").alias("peak_lists"),
        )
        .drop("period")
    )


def _membership_changes(responses: DataFrame) -> DataFrame:
    """Emit 1 when a ticker is added to a list and -1 when it is removed. Unchanged membership emits no row."""
    snapshots = latest_per_key(
        responses, ["list_id", "fetched_at"], LIST_RESPONSE_ORDER[1:]
    )
    snapshots = snapshots.withColumnRenamed("fetched_at", "moment")
    intervals = _with_preceding_aggregate(
        snapshots, "list_id", "until", F.min, "moment", least, desc
    )
    memberships = parse_universe(intervals, carry=["moment", "until"])
    boundary_events = expr("stack(2, moment, 1, until, -1) AS (moment, change)")
    return (
        memberships.select("list_id", "ticker", boundary_events)
        .filter(isnotnull("moment"))
        .groupBy("list_id", "ticker", "moment")
        .agg(sign(F.max("change") + F.min("change")).cast("int").alias("change"))
        .filter("change != 0")
    )


def _with_preceding_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    value_col: str,
    combine: Callable[[Column, Column], Column],
    direction: Callable[[str], Column] = asc,
) -> DataFrame:
    """Add a running aggregate of the preceding rows per ``key``, ordered by ``moment`` in ``direction``.

    The data may be heavily skewed towards one list or ticker, so each day is aggregated separately
    and the window across days processes only one row per day.
    """

    def preceding_window(*key: str, order_by: str) -> Window:
        return (
            Window.partitionBy(*key)
            .orderBy(direction(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    with_day = df.withColumn("day", col("moment").cast("date"))
    daily = with_day.groupBy(key, "day").agg(aggregate(value_col).alias(value_col))
    prior_days = daily.select(
        key,
        "day",
        aggregate(value_col)
        .over(preceding_window(key, order_by="day"))
        .alias(output_col),
    )
    intraday_agg = aggregate(value_col).over(
        preceding_window(key, "day", order_by="moment")
    )
    return with_day.join(prior_days, [key, "day"]).withColumn(
        output_col, combine(col(output_col), intraday_agg)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
