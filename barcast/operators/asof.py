"""As-of joins for point-in-time lookups on time series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc_nulls_first, last, struct

from barcast.functions.timeline import BY_TICKER, Timeline


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    at: str,
    values: Sequence[str],
    timeline: Timeline = BY_TICKER,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Join each probe row to the ``values`` of the latest history row in its series at or before ``at``.

    A forward join matches the first row at or after ``at``. The values are null if no row matches.
    Both inputs are unioned, sorted and scanned once, so the cost grows with the sum of their sizes
    rather than the product, as it would in an inequality join.
    """
    history_df = history.select(
        *timeline.key, col(timeline.order).alias("_at"), struct(*values).alias("_state")
    )
    probes_df = probes.select(
        *timeline.key, col(at).alias("_at"), struct(*probes.columns).alias("_probe")
    )
    is_probe = col("_probe").isNotNull()
    running_window = (
        Window.partitionBy(*timeline.key)
        .orderBy(
            {"backward": asc, "forward": desc_nulls_first}[direction]("_at"), is_probe
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        history_df.unionByName(probes_df, allowMissingColumns=True)
        .select(
            "_probe",
            last("_state", ignorenulls=True).over(running_window).alias("_state"),
        )
        .filter(is_probe)
        .select("_probe.*", "_state.*")
    )
