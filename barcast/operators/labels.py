"""Training labels derived from the next bar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, when

from barcast.functions.numeric import EPSILON, percent_change
from barcast.functions.timeline import BY_TICKER, Timeline


def with_next_return(bars: DataFrame, timeline: Timeline = BY_TICKER) -> DataFrame:
    """Add next_date and target_return, the next close-to-close return in percent; null on the last bar."""
    return bars.withColumns(
        {
            "next_date": timeline.shift(timeline.order, -1),
            "target_return": percent_change(timeline.shift("close_px", -1), "close_px"),
        }
    )


def with_intraday_label(bars: DataFrame, timeline: Timeline = BY_TICKER) -> DataFrame:
    """Add intraday_return, the next bar's open-to-close return in percent, and target_class.

    target_class is 1 for a positive return and 0 otherwise, including a flat next bar and the last bar.
    """
    next_open = timeline.shift("open_px", -1)
    next_close = timeline.shift("close_px", -1)
    intraday_return = (next_close - next_open) / (next_open + EPSILON) * 100
    return bars.withColumns(
        {
            "intraday_return": intraday_return,
            "target_class": when(intraday_return > 0, 1).otherwise(0),
        }
    )


def class_return_aggregates(row_filter: Column) -> dict[str, Column]:
    """Build row count and mean intraday return aggregates per target class, for rows matching ``row_filter``."""
    is_up, is_down = (row_filter & (col("target_class") == label) for label in (1, 0))
    return {
        "up_rows": count_if(is_up),
        "down_rows": count_if(is_down),
        "up_mean": avg(when(is_up, col("intraday_return"))),
        "down_mean": avg(when(is_down, col("intraday_return"))),
    }
