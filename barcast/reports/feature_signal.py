"""Lagged correlations between features and the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    covar_pop,
    get,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from barcast.functions.timeline import BY_TICKER, Timeline
from barcast.operators.scaling import MIN_STDDEV


def compute_lag_correlations(
    scaled: DataFrame,
    feature_names: Sequence[str],
    max_lag: int,
    timeline: Timeline = BY_TICKER,
) -> DataFrame:
    """Compute the Pearson correlation of y with each feature lagged by 0 to ``max_lag`` rows.

    Observations from all series are pooled and counted in ``pairs``. The correlation is null if either
    variable is constant.

    ``scaled`` must have a ``features`` array ordered like ``feature_names``. Only the label is shifted, within
    the existing series partitioning, and each task shuffles one row of partial aggregates per lag.
    """
    with_leads = scaled.select(
        "features",
        array(*(timeline.shift("y", -lag) for lag in range(max_lag + 1))).alias("ys"),
    )
    pairs = with_leads.select(
        "features", posexplode("ys").alias("lag_rows", "y")
    ).filter(isnotnull("y"))
    correlation_exprs = [
        struct(
            lit(name).alias("feature"),
            _correlation(get("features", index)).alias("correlation"),
        )
        for index, name in enumerate(feature_names)
    ]
    lag_stats = pairs.groupBy("lag_rows").agg(
        count("*").alias("pairs"), array(*correlation_exprs).alias("features")
    )
    return lag_stats.select("*", inline("features")).select(
        "feature", "lag_rows", "pairs", "correlation"
    )


def _correlation(feature: Column) -> Column:
    feature_std = stddev_pop(feature)
    label_std = stddev_pop("y")
    return when(
        least(feature_std, label_std) >= MIN_STDDEV,
        try_divide(covar_pop(feature, "y"), feature_std * label_std),
    )
