"""Per-ticker standardization. MLlib's scaler fits globally and uses the sample standard deviation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from barcast.functions.timeline import BY_TICKER, Timeline

# Columns with a standard deviation below this are treated as constant and get a scale of 1.
MIN_STDDEV = 1e-8


def fit_scalers(
    frame: DataFrame, columns: Sequence[str], timeline: Timeline = BY_TICKER
) -> DataFrame:
    """Return scaler statistics (column_name, row_count, mean, scale) for each ticker and column."""
    scalers = [
        struct(
            lit(name).alias("column_name"),
            expr(f"count(`{name}`) AS row_count"),
            expr(f"avg(`{name}`) AS mean"),
            expr(f"{_scale_sql(f'stddev_pop(`{name}`)')} AS scale"),
        )
        for name in columns
    ]
    fitted = frame.groupBy(*timeline.key).agg(array(*scalers).alias("scalers"))
    return fitted.select(*timeline.key, inline("scalers"))


def with_scalers(
    frame: DataFrame,
    columns: Sequence[str],
    fit_on: str = "true",
    timeline: Timeline = BY_TICKER,
) -> DataFrame:
    """Add <column>_mean and <column>_scale to every row, fitted on rows matching the SQL predicate ``fit_on``.

    This gives the same statistics as ``fit_scalers`` while avoiding a second pass over the input and a join.
    """
    window_sql = timeline.over_sql("UNBOUNDED FOLLOWING")
    scalers = {}
    for name in columns:
        value_sql = f"if({fit_on}, `{name}`, NULL)"
        scalers[f"{name}_mean"] = expr(f"avg({value_sql}) {window_sql}")
        scalers[f"{name}_scale"] = expr(
            _scale_sql(f"stddev_pop({value_sql}) {window_sql}")
        )
    return frame.withColumns(scalers)


def scaled(name: str) -> Column:
    """Standardize a column using the mean and scale added by ``with_scalers``."""
    return expr(f"(`{name}` - `{name}_mean`) / `{name}_scale`")


def inverse_scale(value: Column, name: str) -> Column:
    """Convert a standardized value back to the original units of the column ``name``."""
    return value * col(f"{name}_scale") + col(f"{name}_mean")


def assemble_features(columns: Sequence[str]) -> Column:
    """Assemble the scaled columns into a feature array, in the given order."""
    return array(*map(scaled, columns))


def _scale_sql(stddev_sql: str) -> str:
    return f"if({stddev_sql} < {MIN_STDDEV}, 1D, {stddev_sql})"
