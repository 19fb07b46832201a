"""Command-line interface for running jobs against a store and printing or saving reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from marketloom import schemas
from marketloom.jobs import nightly, prices, research
from marketloom.jobs.catch_up import catch_up
from marketloom.jobs.tickers import refresh_tickers
from marketloom.jobs.trend import run_trend
from marketloom.market import EXCHANGES, past_trend_windows, run_times, trend_window
from marketloom.operators.cleaning import PRODUCTION_MIN_ROWS
from marketloom.operators.filters import sample_tickers
from marketloom.plans.catalog import discover_reports
from marketloom.plans.study import STUDY_START
from marketloom.runtime.session import build_session
from marketloom.sources import tables
from marketloom.sources.inputs import Inputs
from marketloom.sources.store import Store
from marketloom.streaming import summaries
from marketloom.streaming.landing import read_landing
from marketloom.streaming.prices import stream_price_load, stream_trend_refresh

# A job's parameters after `store` and `inputs` determine which of these CLI options it accepts.
JOB_OPTIONS = {
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run, UTC if it has no zone; default: now",
    },
    "min_rows": {
        "type": int,
        "default": PRODUCTION_MIN_ROWS,
        "help": "a complete trading day has more rows",
    },
    "as_of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last day of the trend window",
    },
    "first": {"type": date.fromisoformat, "required": True, "help": "the first night"},
    "last": {"type": date.fromisoformat, "required": True, "help": "the last night"},
    "start": {"type": date.fromisoformat, "help": "ignore earlier trade dates"},
    "exchanges": {"nargs": "+", "default": EXCHANGES, "help": "the exchanges to load"},
    "sample": {"type": int, "help": "load only this many random symbols, as a trial"},
    "landing": {"required": True, "help": "the folder in which Parquet files land"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
}


def _tickers(store: Store, inputs: Inputs) -> None:
    """Rebuild the ticker table from the exchange listings."""
    refresh_tickers(store, inputs.table("listing_lines"))


def _import_history(store: Store, inputs: Inputs) -> None:
    """Initialize the store's price history from existing prices."""
    prices.initialize_history(store, inputs.delivered("price_history"))


def _backfill(
    store: Store,
    inputs: Inputs,
    run_time: datetime,
    exchanges: Sequence[str],
    start: date | None,
    sample: int | None,
) -> None:
    """Backfill landed bars that are missing from the price history."""
    tickers = (
        inputs.tickers
        if sample is None
        else sample_tickers(inputs.tickers, sample, seed=0)
    )
    prices.backfill(store, inputs.feed, tickers, run_time, exchanges, start)


def _nightly(store: Store, inputs: Inputs, run_time: datetime, min_rows: int) -> None:
    """Load prices, refresh the provider tables and run the trend model."""
    nightly.run_night(store, inputs, run_time, min_rows)


def _catch_up(store: Store, inputs: Inputs, first: date, last: date) -> None:
    """Replay missed nightly price loads."""
    scheduled_runs = run_times(first, last)
    catch_up(store, inputs.feed, inputs.tickers, scheduled_runs).orderBy(
        "run_time"
    ).show(len(scheduled_runs))


def _merge(store: Store, inputs: Inputs) -> None:
    """Upsert the feed into the merged price history, keyed by stock and date."""
    prices.merge_feed(store, inputs.prices, inputs.feed, inputs.tickers)


def _trend(store: Store, inputs: Inputs, as_of: date, min_rows: int) -> None:
    """Run the trend model for a single as-of date."""
    run_trend(store, inputs.prices, inputs.tickers, [trend_window(as_of)], min_rows)


def _trend_backfill(
    store: Store, inputs: Inputs, first: date, last: date, min_rows: int
) -> None:
    """Backfill the nightly trend runs for a date range."""
    run_trend(
        store, inputs.prices, inputs.tickers, past_trend_windows(first, last), min_rows
    )


def _research(store: Store, inputs: Inputs, as_of: date, start: date | None) -> None:
    """Refresh the price panel, fits, indicators, consensus and rating outcomes if they are stale."""
    start_date = start or STUDY_START
    price_tables = (
        research.panel_table(inputs, as_of),
        research.fits_table(inputs, start_date),
        research.indicators_table(inputs, start_date),
    )
    for table in (
        *price_tables,
        research.consensus_table(inputs),
        research.outcomes_table(inputs),
    ):
        table.refresh()


def _analyst_research(store: Store, inputs: Inputs, run_time: datetime) -> None:
    """Load nightly prices and ratings, then refresh the consensus and rating outcomes."""
    nightly.refresh_analyst_research(inputs, run_time)


def _portfolios(store: Store, inputs: Inputs, start: date | None) -> None:
    """Refresh the fits and indicators, and show the top-ranked stocks of both portfolios."""
    research.run_portfolio_study(inputs, start or STUDY_START).orderBy(
        "rank_no", "list_name"
    ).show()


def _publish(store: Store, inputs: Inputs, as_of: date) -> None:
    """Rebuild the dashboard's stock table and price panel from the stored tables."""
    research.publish_dashboard(inputs, as_of)


def _compact(store: Store, inputs: Inputs) -> None:
    """Compact the small files that incremental loads leave in partitioned tables."""
    for table in tables.ALL_TABLES:
        if table.partition and store.is_written(table):
            store.compact(table)


def _stream_prices(
    store: Store, inputs: Inputs, landing: str, every: str | None
) -> None:
    """Stream bars from the landing directory into the price history."""
    feed = read_landing(store.spark, landing, schemas.PRICE_FEED)
    stream_price_load(store, feed, inputs.tickers, every).awaitTermination()


def _stream_trend(
    store: Store, inputs: Inputs, landing: str, min_rows: int, every: str | None
) -> None:
    """Stream bars into the price history and refit the trend model after each load."""
    feed = read_landing(store.spark, landing, schemas.PRICE_FEED)
    stream_trend_refresh(
        store, feed, inputs.tickers, min_rows, every
    ).awaitTermination()


def _stream_completeness(
    store: Store, inputs: Inputs, landing: str, every: str | None
) -> None:
    """Maintain a running count of symbols received per trading day."""
    feed = read_landing(store.spark, landing, schemas.PRICE_FEED)
    summaries.stream_feed_completeness(store, feed, every).awaitTermination()


def _stream_consensus(
    store: Store, inputs: Inputs, landing: str, every: str | None
) -> None:
    """Update the monthly consensus from the ratings stream."""
    ratings = read_landing(store.spark, landing, schemas.RATINGS)
    summaries.stream_monthly_consensus(store, ratings, every).awaitTermination()


def _superseded(store: Store, inputs: Inputs) -> None:
    """List superseded store directories, which are no longer read."""
    for table in tables.ALL_TABLES:
        for directory in store.superseded(table):
            print(directory)


JOBS = {
    "tickers": _tickers,
    "import-history": _import_history,
    "backfill": _backfill,
    "nightly": _nightly,
    "catch-up": _catch_up,
    "merge": _merge,
    "trend": _trend,
    "trend-backfill": _trend_backfill,
    "research": _research,
    "analyst-research": _analyst_research,
    "portfolios": _portfolios,
    "publish": _publish,
    "compact": _compact,
    "stream-prices": _stream_prices,
    "stream-trend": _stream_trend,
    "stream-completeness": _stream_completeness,
    "stream-consensus": _stream_consensus,
    "superseded": _superseded,
}


def _get_job_options(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)[2:]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="marketloom", description="Equity market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    data_parser = ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="the folder of input tables")
    store_parser = ArgumentParser(add_help=False, parents=[data_parser])
    store_parser.add_argument(
        "--store", help="where the jobs keep their tables; default: DATA/store"
    )

    subparsers.add_parser("list", help="List the reports.")
    report_parser = subparsers.add_parser(
        "report",
        parents=[data_parser],
        help="Show the top of a report, or save all of it.",
    )
    report_parser.add_argument("name", choices=discover_reports(), metavar="name")
    report_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="PARAMETER=VALUE",
        help="override the defaults",
    )
    report_parser.add_argument(
        "--out", help="a new folder to save the report in, as Parquet"
    )
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, parents=[store_parser], help=job.__doc__
        )
        for option in _get_job_options(job):
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", **JOB_OPTIONS[option]
            )
        job_parser.set_defaults(run_time=datetime.now(UTC))
    return parser


def _parse_value(text: str, target_type: type) -> object:
    """Parse `text` as `target_type`. Sequence items are comma-separated."""
    if get_origin(target_type) is Sequence:
        return [_parse_value(item, *get_args(target_type)) for item in text.split(",")]
    if get_args(target_type):
        return _parse_value(text, get_args(target_type)[0])
    if target_type is bool:
        return bool(("false", "true").index(text.lower()))
    return (
        target_type.fromisoformat(text)
        if issubclass(target_type, date)
        else target_type(text)
    )


def _parse_report_arguments(report: Callable, overrides: Sequence[str]) -> dict:
    """Parse PARAMETER=VALUE strings into keyword arguments using the report's type hints."""
    hints, kwargs = get_type_hints(report), {}
    for name, _, text in (override.partition("=") for override in overrides):
        if name not in _get_job_options(report):
            raise ValueError(
                f"{report.__name__} has no parameter {name!r}; it has {_get_job_options(report)}"
            )
        kwargs[name] = _parse_value(text, hints[name])
    return kwargs


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _run_report(parser: ArgumentParser, args: Namespace) -> None:
    report = discover_reports()[args.name]
    try:
        kwargs = _parse_report_arguments(report, args.set)
    except ValueError as error:
        parser.error(str(error))
    report_df = report(_get_or_create_session(), args.data, **kwargs)
    if args.out:
        report_df.write.parquet(args.out)
    else:
        report_df.show(truncate=30)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    if args.command == "list":
        for name, report in discover_reports().items():
            print(f"{name}({', '.join(_get_job_options(report))}): {report.__doc__}")
    elif args.command == "report":
        _run_report(parser, args)
    else:
        inputs = Inputs(_get_or_create_session(), args.data, args.store)
        job = JOBS[args.command]
        job(
            inputs.store,
            inputs,
            *(getattr(args, name) for name in _get_job_options(job)),
        )
