"""Command-line entry point. Run with ``python -m barcast <command>`` or through ``spark-submit``."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from barcast.functions.dates import business_date
from barcast.plans.backfill import CHUNK_DATES, run_backfill
from barcast.plans.feed_store import FEED_SPECS, FeedStore
from barcast.plans.forecast import (
    DEFAULT_SEED,
    count_ticker_outcomes,
    run_forecasts,
    run_stored_models,
)
from barcast.plans.indicator_table import IndicatorTable
from barcast.plans.jobs import JOBS, ForecastJob
from barcast.plans.loads import (
    CLEANING_SPECS,
    UpsertedBars,
    load_table,
    merge_bar_files,
    merge_vendor_bars,
)
from barcast.queries.catalog import all_queries
from barcast.reports.manifests import compute_document_totals, build_fragment_manifest
from barcast.reports.publication import PublicationGate, find_inconsistencies
from barcast.reports.reruns import rerun_changes
from barcast.runtime import build_session
from barcast.sinks.outputs import RUN_KEY, Outputs, RunStatus
from barcast.sinks.parquet import replace_table, write_table
from barcast.sources.bar_folders import FORMAT_OPTIONS, BarFolder
from barcast.sources.bucketed_bars import BucketedBars
from barcast.sources.tables import SCHEMAS, Inputs
from barcast.streaming import forecasts, prices

STREAMS = {
    "bars": prices.BarStream,
    "indicators": prices.IndicatorStream,
    "spike-alerts": prices.SpikeAlertStream,
    "feed-activity": prices.FeedActivityStream,
    "pullback-scores": forecasts.PullbackScoreStream,
    "ensembles": forecasts.EnsembleStream,
    "forecast-board": forecasts.ForecastBoardStream,
}
STORED_BARS = {name: partial(BarFolder, file_format=name) for name in FORMAT_OPTIONS}
STORED_BARS |= {"upserted": UpsertedBars, "bucketed": BucketedBars}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barcast").setLevel(logging.INFO)
    spark = build_session(f"barcast {options.command}")
    options.run(Inputs(spark, options.input, dict(options.table)), options)


def forecast(inputs: Inputs, options: argparse.Namespace) -> None:
    """Run forecast jobs and publish their results."""
    gate = (
        None if options.gate is None else PublicationGate(max_lost_share=options.gate)
    )
    outputs = Outputs(inputs.spark, options.output, gate)
    jobs = _select_jobs(options)
    inputs = replace(inputs, quarantine_files=options.quarantine_files)
    if options.bars:
        inputs = replace(
            inputs, stored_bars=STORED_BARS[options.bars_format](options.bars)
        )
    elif not options.no_store:
        inputs = replace(inputs, store=options.store or f"{options.output}/store")
    if options.stored_models or options.models_of:
        saved_models = (
            Outputs(inputs.spark, options.models_of).current().models()
            if options.models_of
            else None
        )
        statuses = run_stored_models(
            inputs, outputs, options.run_time, jobs, options.resume, saved_models
        )
    else:
        statuses = run_forecasts(
            inputs, outputs, options.run_time, jobs, options.seed, options.resume
        )
    if as_of := business_date(options.run_time):
        count_ticker_outcomes(outputs, as_of, jobs).orderBy("job_version").show()
    if held_versions := [
        version for version, status in statuses.items() if status is RunStatus.HELD
    ]:
        outputs.runs(
            [outputs.attempts(version, as_of)[-1] for version in held_versions]
        ).findings().show(truncate=False)
        raise SystemExit(f"held back: {', '.join(held_versions)}")


def release(inputs: Inputs, options: argparse.Namespace) -> None:
    """Publish a run that the gate held back."""
    Outputs(inputs.spark, options.output).release(options.job, options.as_of)


def withdraw(inputs: Inputs, options: argparse.Namespace) -> None:
    """Take a published run out of view, so that readers get the one before it."""
    Outputs(inputs.spark, options.output).withdraw(options.job, options.as_of)


def audit(inputs: Inputs, options: argparse.Namespace) -> None:
    """List where the tables of the runs in the forecast folder that --input names disagree."""
    inconsistencies_df = write_table(
        find_inconsistencies(Outputs(inputs.spark, inputs.folder).current()),
        options.output,
    )
    if count := inconsistencies_df.count():
        raise SystemExit(f"{count} inconsistencies; see {options.output}")


def manifest(inputs: Inputs, options: argparse.Namespace) -> None:
    """List the parts, sizes and checksums of the payloads in the forecast folder that --input names."""
    fragments_df = (
        Outputs(inputs.spark, inputs.folder)
        .current(as_of=options.as_of)
        .payload_fragments()
    )
    parts_df = write_table(
        build_fragment_manifest(fragments_df, RUN_KEY), f"{options.output}/parts"
    )
    documents_df = write_table(
        compute_document_totals(parts_df, RUN_KEY), f"{options.output}/documents"
    )
    if count := documents_df.filter("NOT parts_fit").count():
        raise SystemExit(
            f"the parts of {count} documents do not fit; see {options.output}"
        )


def changes(inputs: Inputs, options: argparse.Namespace) -> None:
    """Compare the last two runs of a date, ticker by ticker, in the forecast folder that --input names."""
    rerun_changes(Outputs(inputs.spark, inputs.folder), options.as_of).write.parquet(
        options.output
    )


def sync(inputs: Inputs, options: argparse.Namespace) -> None:
    """Load the new files of the feeds into a store, without forecasting."""
    store, inputs = FeedStore(inputs.spark, options.output), replace(
        inputs, quarantine_files=options.quarantine_files
    )
    loads = {source: store.load(inputs, source) for source in FEED_SPECS}
    for report in (report for load in loads.values() for report in load.damage.reports):
        report.show(truncate=False)
    if incomplete_sources := [
        source
        for source, load in loads.items()
        if load.damage.groups or not load.is_readable
    ]:
        raise SystemExit(
            f"not all files could be loaded: {', '.join(incomplete_sources)}"
        )


def compact(inputs: Inputs, options: argparse.Namespace) -> None:
    """Copy the store that --input names to a new one without superseded bars."""
    FeedStore(inputs.spark, inputs.folder).compact_into(options.output)


def bucket_bars(inputs: Inputs, options: argparse.Namespace) -> None:
    """Write the bars of the store that --input names as a table that windows need not shuffle."""
    BucketedBars(options.output).write(
        FeedStore(inputs.spark, inputs.folder).bars("price_bars"), options.buckets
    )


def backfill(inputs: Inputs, options: argparse.Namespace) -> None:
    """Repeat the logged runs on the data known then, and write their track record."""
    outputs = Outputs(inputs.spark, options.output)
    date_range = (options.first_date, options.last_date)
    track_record_df = run_backfill(
        inputs,
        outputs,
        *date_range,
        _select_jobs(options),
        options.seed,
        options.chunk_dates,
    )
    replace_table(track_record_df, options.output, "track_record")


def load(inputs: Inputs, options: argparse.Namespace) -> None:
    """Write a raw input as a clean table and a quarantine."""
    load_table(inputs, options.source, options.output)


def merge_files(inputs: Inputs, options: argparse.Namespace) -> None:
    """Merge downloaded files into a stored bar table."""
    merge_bar_files(inputs, options.output)


def merge_vendor(inputs: Inputs, options: argparse.Namespace) -> None:
    """Merge another vendor's table, which --input names, into a stored bar table."""
    vendor_df = inputs.spark.read.load(inputs.folder, options.format, header=True)
    column_mapping = {
        source: target
        for target, _, source in (column.partition("=") for column in options.column)
    }
    merge_vendor_bars(
        vendor_df, column_mapping, options.zone, options.fetched_at, options.output
    )


def refresh_indicators(inputs: Inputs, options: argparse.Namespace) -> None:
    """Apply the rows of price_bars as an update to a stored indicator table."""
    IndicatorTable(inputs.spark, options.output).update(inputs.read("price_bars"))


def stream(inputs: Inputs, options: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in its source's folder."""
    stream_cls = STREAMS[options.name]
    if (stream_cls is forecasts.PullbackScoreStream) != (options.as_of is not None):
        raise SystemExit("--as-of is needed by pullback-scores, and by no other stream")
    job = (
        stream_cls(inputs, options.output, options.as_of)
        if options.as_of
        else stream_cls(inputs, options.output)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.watch(
        inputs.path(job.source), options.files_per_batch, **trigger
    ).awaitTermination()


def query(inputs: Inputs, options: argparse.Namespace) -> None:
    """Write the result of a named query to a new Parquet folder."""
    if inputs.paths:
        raise SystemExit("a query reads all its tables from --input")
    all_queries()[options.name](inputs.spark, inputs.folder).write.parquet(
        options.output
    )


def _select_jobs(options: argparse.Namespace) -> list[ForecastJob]:
    return [job for job in JOBS if job.version in options.jobs]


def _table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name among {list(SCHEMAS)}"
        )
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barcast")
    subparsers = parser.add_subparsers(dest="command", required=True)
    versions = [job.version for job in JOBS]
    parse_date = dt.date.fromisoformat

    def add_command(handler, with_jobs: bool = False) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--input", required=True, help="folder of the <table>.parquet inputs"
        )
        command.add_argument("--output", required=True, help="folder to write to")
        command.add_argument(
            "--table",
            action="append",
            default=[],
            type=_table_path,
            metavar="NAME=PATH",
            help="read one input table from another place",
        )
        if with_jobs:
            command.add_argument(
                "--jobs", nargs="+", choices=versions, default=versions
            )
            command.add_argument("--seed", type=int, default=DEFAULT_SEED)
        return command

    def add_quarantine_option(command: argparse.ArgumentParser) -> None:
        help_text = (
            "lose only the group of a damaged file of bars, not its whole source"
        )
        command.add_argument("--quarantine-files", action="store_true", help=help_text)

    command = add_command(forecast, with_jobs=True)
    command.add_argument(
        "--run-time",
        type=dt.datetime.fromisoformat,
        default=dt.datetime.now(dt.UTC),
        help="ISO time, in UTC unless it has an offset (default: now)",
    )
    command.add_argument(
        "--resume", action="store_true", help="skip versions already published"
    )
    command.add_argument(
        "--stored-models", action="store_true", help="score saved models instead"
    )
    command.add_argument(
        "--models-of", metavar="OUTPUT", help="score the models of earlier runs instead"
    )
    command.add_argument(
        "--gate",
        nargs="?",
        type=float,
        const=PublicationGate.max_lost_share,
        metavar="SHARE",
        help="hold back a run that is inconsistent, wild, or loses over this share of symbols (default: %(const)s)",
    )
    add_quarantine_option(command)
    bar_source_group = command.add_mutually_exclusive_group()
    bar_source_group.add_argument(
        "--store",
        help="folder into which new files of the feeds are loaded (default: OUTPUT/store)",
    )
    bar_source_group.add_argument(
        "--no-store",
        action="store_true",
        help="scan the whole feeds, for a run that is not repeated",
    )
    bar_source_group.add_argument(
        "--bars", help="folder of clean bars to read instead of price_bars"
    )
    command.add_argument(
        "--bars-format",
        choices=STORED_BARS,
        default="parquet",
        help="'upserted' for a table kept by merge-files, merge-vendor or the bars stream",
    )
    add_command(changes).add_argument("--as-of", type=parse_date, required=True)
    add_command(audit)
    add_command(manifest).add_argument(
        "--as-of", type=parse_date, help="default: all dates"
    )
    for handler in (release, withdraw):
        command = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, input="", table=[])
        command.add_argument("--output", required=True, help="the forecast folder")
        command.add_argument("--job", choices=versions, required=True)
        command.add_argument("--as-of", type=parse_date, required=True)
    add_quarantine_option(add_command(sync))
    add_command(compact)
    add_command(bucket_bars).add_argument(
        "--buckets", type=int, help="default: the shuffle partitions"
    )

    command = add_command(backfill, with_jobs=True)
    command.add_argument(
        "--first-date",
        type=parse_date,
        default=dt.date.min,
        help="default: the first run",
    )
    command.add_argument(
        "--last-date",
        type=parse_date,
        default=dt.date.max,
        help="default: the last run",
    )
    command.add_argument(
        "--chunk-dates", type=int, default=CHUNK_DATES, help="dates that train together"
    )

    add_command(load).add_argument("source", choices=CLEANING_SPECS)
    add_command(merge_files)
    add_command(refresh_indicators)

    command = add_command(merge_vendor)
    command.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    command.add_argument(
        "--column",
        action="append",
        default=[],
        metavar="OURS=THEIRS",
        help="the vendor's name for ticker, bar_ts, open_px, close_px or volume",
    )
    command.add_argument(
        "--zone", help="the exchange's time zone, unless times are written on its clock"
    )
    command.add_argument(
        "--fetched-at", type=dt.datetime.fromisoformat, default=dt.datetime.now(dt.UTC)
    )

    command = add_command(stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    command.add_argument("--files-per-batch", type=int, default=1000)
    command.add_argument(
        "--as-of", type=parse_date, help="the run date that pullback-scores works for"
    )

    command, queries = add_command(query), all_queries()
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:28} {queries[name].__doc__.splitlines()[0]}" for name in queries
    )
    return parser
