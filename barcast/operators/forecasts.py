"""Aggregation of ensemble member predictions into one published forecast per symbol.

Each ensemble row has a ``members`` array, ordered by member number, and the ticker's ``last_close``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, when

from barcast.functions import scoring
from barcast.functions.display import format_confidence, format_price, format_return
from barcast.functions.tickers import is_korean, to_symbol
from barcast.operators.latest import latest_per_key


def collect_members(
    predictions_df: DataFrame, num_members: int, key: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Collect predictions of members 0 to ``num_members - 1`` into the ``members`` array, null where missing."""
    member_no = col("member_no")
    prediction = col("prediction")
    member_predictions = [
        F.max(when(member_no == i, prediction)) for i in range(num_members)
    ]
    return predictions_df.groupBy(*key).agg(array(*member_predictions).alias("members"))


def score_by_spread(ensembles_df: DataFrame) -> DataFrame:
    """Forecast the ensemble's mean return, with higher confidence for a lower standard deviation."""
    spread_df = ensembles_df.withColumn("spread", scoring.ensemble_stddev("members"))
    score = scoring.spread_confidence(col("spread"))
    return _with_forecast(spread_df, scoring.ensemble_mean("members"), score)


def score_by_probability(ensembles_df: DataFrame) -> DataFrame:
    """Forecast the direction from the ensemble's mean probability and the return from up_mean or down_mean."""
    probability = col("prob_up")
    averaged_df = ensembles_df.withColumn("prob_up", scoring.ensemble_mean("members"))
    return _with_forecast(
        averaged_df.withColumn("direction", scoring.direction(probability)),
        scoring.expected_return(probability, col("up_mean"), col("down_mean")),
        scoring.probability_confidence(probability),
    )


def score_by_rules(ensembles_df: DataFrame) -> DataFrame:
    """Forecast the single member's return, with rule-based confidence from in_pullback and trend_ok."""
    predicted_return = get("members", 0)
    score = scoring.rule_confidence(
        predicted_return, col("in_pullback"), col("trend_ok")
    )
    return _with_forecast(ensembles_df, predicted_return, score)


def dedupe_symbols(
    forecasts_df: DataFrame, order_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add symbol and deduplicate on ``within`` and symbol, keeping the row that sorts last by ``order_col``."""
    return latest_per_key(
        forecasts_df.withColumn("symbol", to_symbol("ticker")),
        [*within, "symbol"],
        [order_col],
    )


def with_display_strings(forecasts_df: DataFrame) -> DataFrame:
    """Add pred, expected_return and confidence, formatted for display on the downstream site."""
    return forecasts_df.withColumns(
        {
            "pred": format_price("predicted_price", is_korean("symbol")),
            "expected_return": format_return("predicted_return"),
            "confidence": format_confidence("score"),
        }
    )


def _with_forecast(
    ensembles_df: DataFrame, predicted_return: Column, score: Column
) -> DataFrame:
    return ensembles_df.withColumns(
        {
            "predicted_return": predicted_return,
            "predicted_price": scoring.projected_price("last_close", predicted_return),
            "score": score,
        }
    )
