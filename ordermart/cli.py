"""The command line: ``python -m ordermart <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.constraints import ConstraintViolation
from ordermart.plans.backfill import replay_requests, run_backfill
from ordermart.plans.change_capture import CapturedEvents, apply_changes
from ordermart.plans.compaction import compact_log
from ordermart.plans.daily import RetryPolicy, run_daily, run_daily_from_database
from ordermart.plans.refresh import refresh_all, refresh_affected_days
from ordermart.plans.staged import process_extract
from ordermart.schema import RUN_REQUEST_SCHEMA, RUN_METADATA_COLUMNS, SUMMARY_KEY
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.extract import export_window, extract_path
from ordermart.sinks.lock import LockHeld
from ordermart.sinks.marts import (
    CsvMart,
    DatabaseMart,
    Mart,
    ParquetMart,
    TableMart,
    publish,
    read_summary_csv,
)
from ordermart.sources.database import Database, read_events
from ordermart.sources.staged_csv import read_extract
from ordermart.window import DEFAULT_LOOKBACK_DAYS, RunWindow, parse_day
from ordermart.workspace import scratch_scope

QUERY_PACKAGES = (
    "plans",
    "sinks",
    "sources",
    "operators",
    "reports",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query of ``(spark, data_dir)``, by name."""
    modules = (
        import_module(f"ordermart.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_marts(spark: SparkSession, args: argparse.Namespace) -> list[Mart]:
    folders = (
        (CsvMart, args.csv_mart),
        (TableMart, args.table_mart),
        (ParquetMart, args.parquet_mart),
    )
    marts: list[Mart] = [kind(spark, path) for kind, path in folders if path]
    if args.jdbc_mart:
        url, table = args.jdbc_mart
        marts.append(DatabaseMart(Database(spark, url), table))
    if not marts:
        raise ValueError(
            "name a mart with --table-mart, --csv-mart, --parquet-mart or --jdbc-mart"
        )
    return marts


def _read_events(
    spark: SparkSession, args: argparse.Namespace, window: RunWindow
) -> DataFrame:
    if args.jdbc_events:
        url, table = args.jdbc_events
        return read_events(Database(spark, url), table, window)
    return EventLog(spark, args.log).existing().read(window.days)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered events into the log; a repeated load changes nothing."""
    log = EventLog(spark, args.log)
    (log.reset if args.reset else log.append)(spark.read.parquet(args.deliveries))


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the log from an existing Parquet table of events, without copying it."""
    EventLog(spark, args.log).adopt(args.events)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a run's events as sorted CSV."""
    log = _read_events(
        spark, args, RunWindow.ending(args.process_date, args.lookback_days)
    )
    count = export_window(log, args.staging, args.process_date, args.lookback_days)
    print(f"staged {count} events in {extract_path(args.staging, args.process_date)}")


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarise a staged extract and replace its window in the marts."""
    marts = _build_marts(spark, args)
    records = read_extract(spark, args.extract)
    count = process_extract(
        records, marts, args.rejects, args.process_date, args.lookback_days
    )
    print(f"published; set {count} unsound records aside in {args.rejects}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """The whole daily job: load or fetch, stage, summarise and publish."""
    job = (
        args.staging,
        _build_marts(spark, args),
        args.process_date,
        args.lookback_days,
    )
    retries = RetryPolicy(delay_seconds=args.retry_delay)
    if args.jdbc_events:
        if args.deliveries or args.reset:
            raise ValueError("--deliveries and --reset need --log")
        url, table = args.jdbc_events
        report = run_daily_from_database(
            Database(spark, url), table, *job, retries=retries
        )
    else:
        deliveries = spark.read.parquet(args.deliveries) if args.deliveries else None
        log = EventLog(spark, args.log)
        report = run_daily(
            log, *job, deliveries=deliveries, reset_log=args.reset, retries=retries
        )
    print(f"published {report.summary_rows} rows from {report.extracted_events} events")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Redo a range of process dates in one pass, each with the data known then."""
    log = _read_events(
        spark,
        args,
        RunWindow.spanning(args.first_date, args.last_date, args.lookback_days),
    )
    run_backfill(
        log,
        _build_marts(spark, args),
        args.first_date,
        args.last_date,
        args.lookback_days,
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet list of run requests, skipping those with bad parameters."""
    requests = spark.read.schema(RUN_REQUEST_SCHEMA).parquet(args.requests)
    refused = replay_requests(
        EventLog(spark, args.log).existing().read(),
        _build_marts(spark, args),
        requests,
        args.refusals,
    )
    for request in refused.orderBy("run_id").toLocalIterator():
        print(f"refused run {request.run_id}: {request.refusal}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the days that were appended to since the last refresh, or the whole mart."""
    log = EventLog(spark, args.log).existing()
    marts = _build_marts(spark, args)
    if args.all:
        refresh_all(log.read(), marts)
    else:
        print(f"refreshed {len(refresh_affected_days(log, marts))} days")


def _capture(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply captured inserts, updates and deletes to the stored events, and restate the days that they touch."""
    events = CapturedEvents(spark, args.events, args.snapshot)
    report = apply_changes(
        spark.read.parquet(args.changes),
        events,
        _build_marts(spark, args),
        args.rejects,
    )
    print(
        f"restated {len(report.restated_days)} days; set {report.rejected_changes} changes aside in {args.rejects}"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Shrink the log to the events that some run could pick."""
    compact_log(EventLog(spark, args.log).existing())


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace all content of the marts with an existing summary in header CSV."""
    publish(read_summary_csv(spark, args.summary), None, _build_marts(spark, args))


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a mart's figures by day and status."""
    figures = (
        _build_marts(spark, args)[0]
        .read()
        .drop(*RUN_METADATA_COLUMNS)
        .orderBy(*SUMMARY_KEY)
    )
    print(*figures.columns, sep="\t")
    for row in figures.toLocalIterator():
        print(*row, sep="\t")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    log, events, marts, lookback, day = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    log.add_argument(
        "--log", required=True, metavar="FOLDER", help="the stored event log"
    )
    source = events.add_mutually_exclusive_group(required=True)
    source.add_argument("--log", metavar="FOLDER", help="the stored event log")
    source.add_argument(
        "--jdbc-events",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="a database table of events",
    )
    marts.add_argument(
        "--table-mart", metavar="FOLDER", help="the mart as one versioned Parquet table"
    )
    marts.add_argument(
        "--csv-mart",
        metavar="FOLDER",
        help="the mart as sorted CSV files in this folder",
    )
    marts.add_argument(
        "--parquet-mart",
        metavar="FOLDER",
        help="the mart as Parquet with one folder per day",
    )
    marts.add_argument(
        "--jdbc-mart",
        nargs=2,
        metavar=("URL", "TABLE"),
        help="the mart as a database table",
    )
    lookback.add_argument(
        "--lookback-days",
        type=int,
        default=DEFAULT_LOOKBACK_DAYS,
        help="default: %(default)s",
    )
    day.add_argument("--process-date", required=True, type=_day, metavar="YYYY-MM-DD")
    return log, events, marts, lookback, day


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermart", description="Incremental daily order marts on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    log, events, marts, lookback, day = _build_parent_parsers()

    def command(
        action: Callable, *parents: argparse.ArgumentParser, **layout
    ) -> Callable:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary, **layout
        )
        added.set_defaults(action=action)
        return added.add_argument

    option = command(_run, events, marts, day, lookback)
    option(
        "--staging",
        required=True,
        metavar="FOLDER",
        help="where extracts are kept, one folder per date",
    )
    option("--deliveries", metavar="PARQUET", help="events to load first")
    option(
        "--reset",
        action="store_true",
        help="replace the log with the deliveries instead of appending",
    )
    option(
        "--retry-delay",
        type=float,
        default=RetryPolicy.delay_seconds,
        metavar="SECONDS",
    )

    option = command(_ingest, log)
    option("--deliveries", required=True, metavar="PARQUET")
    option(
        "--reset",
        action="store_true",
        help="replace the log with the deliveries instead of appending",
    )

    option = command(_adopt, log)
    option("--events", required=True, metavar="PARQUET")

    option = command(_extract, events, day, lookback)
    option(
        "--staging",
        required=True,
        metavar="FOLDER",
        help="where extracts are kept, one folder per date",
    )

    option = command(_process, marts, day, lookback)
    option(
        "--extract",
        required=True,
        metavar="CSV",
        help="a header CSV file, or a folder of them",
    )
    option(
        "--rejects",
        required=True,
        metavar="FOLDER",
        help="where unsound records are set aside",
    )

    option = command(_backfill, events, marts, lookback)
    option("--first-date", required=True, type=_day, metavar="YYYY-MM-DD")
    option("--last-date", required=True, type=_day, metavar="YYYY-MM-DD")

    option = command(_replay, log, marts)
    option("--requests", required=True, metavar="PARQUET")
    option(
        "--refusals",
        metavar="FOLDER",
        help="keep the refused requests in this new folder",
    )

    option = command(_refresh, log, marts)
    option(
        "--all", action="store_true", help="rebuild the whole mart from the whole log"
    )

    option = command(_capture, marts)
    option(
        "--changes",
        required=True,
        metavar="PARQUET",
        help="position, operation and the event columns",
    )
    option(
        "--events",
        required=True,
        metavar="FOLDER",
        help="where the applied changes are kept",
    )
    option(
        "--snapshot",
        metavar="PARQUET",
        help="the events before any change; the first run records it",
    )
    option(
        "--rejects",
        required=True,
        metavar="FOLDER",
        help="where unusable changes are set aside",
    )

    option = command(_seed, marts)
    option("--summary", required=True, metavar="CSV")

    command(_compact, log)
    command(_show, marts)

    queries = discover_queries()
    catalogue = "\n".join(
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    option = command(
        _query,
        epilog=f"queries:\n{catalogue}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    option("name", choices=queries, metavar="name", help="one of the queries below")
    option(
        "data_dir", help="the folder with orders_raw.parquet and the other input tables"
    )
    option(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new folder instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one as ``spark-submit`` configures it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.action(SparkSession.builder.appName("ordermart").getOrCreate(), args)
    except (ConstraintViolation, LockHeld) as error:
        parser.exit(1, f"{error}\n")
    except ValueError as error:
        parser.error(str(error))
