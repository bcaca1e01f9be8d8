"""Rebuild forecasts from the logged ensemble predictions of earlier runs, as of each run's date."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from barcast.functions.dates import run_date
from barcast.functions.display import DISPLAY_FIELDS
from barcast.functions.scoring import all_finite
from barcast.operators import forecasts
from barcast.operators.asof import asof_join
from barcast.operators.indicators import with_distance_from_high
from barcast.operators.latest import latest_per_key
from barcast.operators.market import attach_regime, market_regimes
from barcast.operators.screens import reduce_for_tickers, restrict_to_universe
from barcast.plans.class_means import with_class_means
from barcast.plans.jobs import (
    DIRECTION_JOB,
    JOBS,
    PULLBACK_JOB,
    RETURN_JOB,
    ForecastJob,
)
from barcast.reports.manifests import compute_document_totals, build_fragment_manifest
from barcast.runtime import materialize, run_concurrently
from barcast.sinks.outputs import RUN_KEY, write_forecasts
from barcast.sinks.parquet import read_table
from barcast.sinks.payloads import (
    FRAGMENT_SYMBOLS,
    read_fragments,
    read_payloads,
    write_payloads,
)
from barcast.sources.indices import read_market
from barcast.sources.korean import clean_korean_bars, route_sources
from barcast.sources.prices import BAR_VALUES, clean_bars
from barcast.sources.run_logs import latest_attempts
from barcast.sources.tables import Inputs
from barcast.sources.universe import listed_tickers, read_universe
from barcast.sources.uploads import published_forecasts

PUBLISHED_SCHEMA = (
    "symbol string, run_id bigint, pred string, expected_return string, confidence string, "
    "job_version string, as_of date"
)
DOCUMENT_KEY = (*RUN_KEY, "run_id")
DOCUMENT_SCHEMA = "job_version string, as_of date, run_id bigint"


def read_logged_attempts(inputs: Inputs, jobs: Sequence[ForecastJob]) -> DataFrame:
    """Read each member's latest attempt per run of ``jobs`` and ticker, dropping other runs before the shuffle."""
    runs = _read_runs(inputs, jobs)
    outputs = inputs.read("member_outputs").join(runs, "run_id", "left_semi")
    return latest_attempts(outputs, max(job.members for job in jobs)).join(
        runs, "run_id"
    )


def build_logged_ensembles(attempts: DataFrame, job: ForecastJob) -> DataFrame:
    """Build the ``members`` array per run of ``job`` and ticker, keeping rows whose predictions are all finite."""
    return (
        attempts.filter(col("job_version") == job.version)
        .withColumn("members", F.slice("attempts.prediction", 1, job.members))
        .drop("attempts")
        .filter(all_finite("members"))
    )


def read_logged_bars(inputs: Inputs, *value_columns: str) -> DataFrame:
    """Read the clean bars for every ticker that appears in a logged run."""
    tickers = inputs.read("member_outputs").select("ticker").distinct()
    return clean_bars(inputs.read("price_bars"), value_columns, materialize(tickers))


def return_scores(inputs: Inputs, attempts: DataFrame, bars: DataFrame) -> DataFrame:
    closes = bars.withColumnRenamed("close_px", "last_close")
    with_close = asof_join(
        build_logged_ensembles(attempts, RETURN_JOB), closes, "as_of", ["last_close"]
    )
    return forecasts.score_by_spread(with_close.filter(isnotnull("last_close")))


def direction_scores(inputs: Inputs, attempts: DataFrame, bars: DataFrame) -> DataFrame:
    tickers = materialize(
        listed_tickers(read_universe(inputs, DIRECTION_JOB.default_tickers))
    )
    get_korean_bars = partial(
        reduce_for_tickers,
        inputs.read("korean_bars"),
        reduction=clean_korean_bars,
        key="symbol",
    )
    history = route_sources(
        tickers, get_korean_bars, partial(restrict_to_universe, bars)
    )
    ensembles = build_logged_ensembles(attempts, DIRECTION_JOB)
    return forecasts.score_by_probability(with_class_means(ensembles, history))


def pullback_scores(inputs: Inputs, attempts: DataFrame, bars: DataFrame) -> DataFrame:
    pullback_states = with_distance_from_high(bars).withColumnRenamed(
        "close_px", "last_close"
    )
    ensembles = build_logged_ensembles(attempts, PULLBACK_JOB)
    with_close = asof_join(
        ensembles, pullback_states, "as_of", ["last_close", "in_pullback"]
    )
    run_dates = _read_runs(inputs, [PULLBACK_JOB]).select("as_of").distinct()
    regimes = market_regimes(read_market(inputs), run_dates)
    with_regime = attach_regime(
        with_close.filter(isnotnull("last_close")), regimes, on=["as_of"]
    )
    return forecasts.score_by_rules(with_regime)


def build_run_records(inputs: Inputs) -> DataFrame:
    """Build each run's display strings, deduplicated by symbol to keep the most recently logged ticker."""
    attempts, bars = run_concurrently(
        inputs.spark,
        lambda: materialize(read_logged_attempts(inputs, JOBS)),
        lambda: materialize(read_logged_bars(inputs, *BAR_VALUES)),
    )
    columns = ["run_id", *RUN_KEY, "started_at", "ticker", "last_output_id"]
    columns += ["predicted_return", "predicted_price", "score"]
    scorers = (return_scores, direction_scores, pullback_scores)
    job_scores = run_concurrently(
        inputs.spark, *(partial(scorer, inputs, attempts, bars) for scorer in scorers)
    )
    scores = reduce(DataFrame.union, (df.select(*columns) for df in job_scores))
    deduplicated_scores = forecasts.dedupe_symbols(
        scores, "last_output_id", within=["run_id"]
    )
    return forecasts.with_display_strings(deduplicated_scores)


def publish_runs(records: DataFrame, path: str) -> None:
    """Overwrite the forecasts for each job version and date in ``records`` with the most recently started run."""
    order_by = ["started_at", "run_id"]
    # Small enough to broadcast: one row per job version and date.
    latest_runs = broadcast(
        latest_per_key(records.select(*RUN_KEY, *order_by), RUN_KEY, order_by)
    )
    latest_records = records.join(latest_runs, "run_id", "left_semi")
    write_forecasts(
        latest_records.select(*RUN_KEY, "symbol", "run_id", *DISPLAY_FIELDS), path
    )


def rebuild_forecast_table(inputs: Inputs, path: str) -> DataFrame:
    """Write the past uploads as a forecast table, publish the logged runs into it, and read it back."""
    uploaded = published_forecasts(inputs.read("past_uploads")).select(
        *RUN_KEY, "symbol", lit(None).cast("bigint").alias("run_id"), *DISPLAY_FIELDS
    )
    records, _ = run_concurrently(
        inputs.spark,
        lambda: materialize(build_run_records(inputs)),
        lambda: write_forecasts(uploaded, path),
    )
    publish_runs(records, path)
    # An empty partition value is read back as null.
    stored = read_table(inputs.spark, path, PUBLISHED_SCHEMA).na.fill(
        {"job_version": ""}
    )
    return stored.select(*uploaded.columns)


def publish_run_payloads(inputs: Inputs, path: str) -> DataFrame:
    """Write one JSON document per logged run that has forecasts, and read them back."""
    write_payloads(materialize(build_run_records(inputs)), path, DOCUMENT_KEY)
    return read_payloads(inputs.spark, path, DOCUMENT_SCHEMA)


def measure_run_payloads(
    inputs: Inputs, path: str, fragment_symbols: int = FRAGMENT_SYMBOLS
) -> DataFrame:
    """Write the per-run JSON documents and return their totals (see ``compute_document_totals``).

    Unlike the full document text, the totals are not subject to a size limit.
    """
    write_payloads(
        materialize(build_run_records(inputs)), path, DOCUMENT_KEY, fragment_symbols
    )
    fragments = read_fragments(inputs.spark, path, DOCUMENT_SCHEMA)
    return compute_document_totals(
        build_fragment_manifest(fragments, DOCUMENT_KEY), DOCUMENT_KEY
    )


def _read_runs(inputs: Inputs, jobs: Sequence[ForecastJob]) -> DataFrame:
    runs = inputs.read("job_runs").filter(
        col("job_version").isin([job.version for job in jobs])
    )
    return runs.withColumn("as_of", run_date("started_at"))
