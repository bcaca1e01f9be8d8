"""Expected predictions and forecasts, computed row by row from DuckDB windows and the reference network."""

import math
import statistics
from functools import cache

from barcast.plans.jobs import DIRECTION_JOB, RETURN_JOB, ForecastJob
from barcast.queries import features, indicators, loads, market, screens
from tests.comparison import run_sql
from tests.plain_network import reference_output


@cache
def sql_rows(sql: str, data_dir: str, *key: str) -> dict:
    """Return query rows indexed by key, keeping the last row for duplicate keys."""
    rows = run_sql(sql, data_dir).to_pylist()
    return {
        tuple(row[name] for name in key) if key[1:] else row[key[0]]: row
        for row in rows
    }


def load_samples_by_ticker(sql: str, data_dir: str) -> dict[str, list[dict]]:
    samples = {}
    for (ticker, _), row in sorted(
        sql_rows(sql, data_dir, "ticker", "bar_date").items()
    ):
        samples.setdefault(ticker, []).append(row)
    return samples


def inverse_scale_output(
    job: ForecastJob, data_dir: str, ticker: str, output: float
) -> float:
    scalers = sql_rows(
        features.FEATURE_SCALERS_SQL, data_dir, "job_version", "ticker", "column_name"
    )
    scaler = scalers.get(
        (job.version, ticker, "target_return"), {"mean": 0, "scale": 1}
    )
    return output * scaler["scale"] + scaler["mean"]


def expected_prediction(
    job: ForecastJob, data_dir: str, ticker: str, weights
) -> float | None:
    windows = sql_rows(
        features.INFERENCE_WINDOWS_SQL, data_dir, "job_version", "ticker"
    )
    if (job.version, ticker) not in windows:
        return None
    output = reference_output(job.network, weights, windows[job.version, ticker]["x"])
    return inverse_scale_output(job, data_dir, ticker, output)


def expected_scores(job: ForecastJob, data_dir: str) -> dict[tuple[str, int], dict]:
    sql = f"FROM stored_models WHERE job_version = '{job.version}' ORDER BY trained_at, model_id"
    scores = {}
    for (ticker, member_no), model in sql_rows(
        sql, data_dir, "ticker", "member_no"
    ).items():
        weights = model["weights"] or []
        finite_weights = [
            weight for weight in weights if weight is not None and math.isfinite(weight)
        ]
        status, prediction = "bad_weights", None
        if len(finite_weights) == len(weights) == job.weight_count:
            prediction = expected_prediction(job, data_dir, ticker, weights)
            status = "no_window" if prediction is None else "ok"
        scores[ticker, member_no] = {
            "ticker": ticker,
            "member_no": member_no,
            "model_id": model["model_id"],
            "status": status,
            "prediction": prediction,
        }
    return scores


def expected_forecasts(
    job: ForecastJob, data_dir: str, ensembles: dict
) -> dict[str, dict]:
    """Return expected forecasts keyed by symbol, given each ticker's ensemble member predictions."""
    entries = sql_rows(loads.UNIVERSE_LOAD_SQL, data_dir, "list_id", "pos")
    sorted_entries = (entries[key] for key in sorted(entries))
    ticker_by_symbol = {
        row["symbol"]: row["ticker"]
        for row in sorted_entries
        if row["ticker"] in ensembles
    }
    forecasts = {}
    for symbol, ticker in ticker_by_symbol.items():
        last_close, return_pct, score = _summarize_ensemble(
            job, data_dir, ticker, ensembles[ticker]
        )
        price = last_close * (1 + return_pct / 100)
        forecasts[symbol] = {
            "ticker": ticker,
            "last_close": last_close,
            "predicted_return": return_pct,
            "predicted_price": price,
            "score": score,
            "pred": (
                format(math.trunc(price), ",")
                if symbol.isdigit()
                else "$" + format(price, ".2f")
            ),
            "expected_return": format(return_pct, ".2f") + "%",
            "confidence": format(score, ".1f") + "점",
        }
    return forecasts


def _summarize_ensemble(
    job: ForecastJob, data_dir: str, ticker: str, predictions: list[float]
) -> tuple:
    mean = statistics.fmean(predictions)
    if job is DIRECTION_JOB:
        class_means = sql_rows(features.CLASS_MEAN_RETURNS_SQL, data_dir, "ticker")[
            ticker
        ]
        probability, mean_col = max((mean, "up_mean"), (1 - mean, "down_mean"))
        return (
            class_means["last_close"],
            (class_means[mean_col] or 0.0) * probability,
            100 * probability,
        )
    latest_bar = sql_rows(screens.LATEST_BARS_SQL, data_dir, "ticker")[ticker]
    if job is RETURN_JOB:
        return (
            latest_bar["close_px"],
            mean,
            max(95 - 10 * statistics.pstdev(predictions), 50),
        )
    pullback_states = sql_rows(
        indicators.DISTANCE_FROM_HIGH_SQL, data_dir, "ticker", "bar_date"
    )
    regimes = sql_rows(market.MARKET_REGIME_SQL, data_dir, "market", "calendar")
    is_bullish_pullback = (
        mean > 0 and pullback_states[ticker, latest_bar["bar_date"]]["in_pullback"]
    )
    trend_ok = regimes["KR" if ".KS" in ticker else "US", "union"]["trend_ok"]
    score = 10 + 35 * is_bullish_pullback + 30 * trend_ok + 2 * mean
    return latest_bar["close_px"], mean, statistics.median([10, score, 99])
