"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barcast.queries import (
    features,
    forecasts,
    history,
    indicators,
    loads,
    logged_runs,
    market,
    models,
    reports,
    screens,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function in the query modules whose first parameters are ``(spark, data_dir)``."""
    batch_modules = (
        loads,
        indicators,
        market,
        screens,
        features,
        models,
        forecasts,
        logged_runs,
        reports,
    )
    return {
        name: function
        for module in (*batch_modules, history, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
