"""Query wrappers that take ``(spark, data_dir)``, run a batch job and return its output.

The tables in ``data_dir`` are never modified; they seed logs and marts in a scratch folder. Runs use their scheduled
time as the run timestamp so that results are reproducible.
"""

from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermart.functions.temporal import date_literal
from ordermart.operators.filters import on_days
from ordermart.operators.ingest import find_new_events
from ordermart.operators.parsing import parse_events
from ordermart.plans.backfill import replay_requests, run_backfill
from ordermart.plans.compaction import COMPACTED_SCHEMA, compact_log
from ordermart.plans.order_state import OrderStateTable
from ordermart.plans.refresh import refresh_all, refresh_affected_days, run_adaptive
from ordermart.plans.staged import process_extract
from ordermart.plans.typed_log import TypedLog
from ordermart.schema import RUN_METADATA_COLUMNS
from ordermart.sinks.marts import (
    CsvMart,
    DatabaseMart,
    Mart,
    ParquetMart,
    TableMart,
    publish,
)
from ordermart.sinks.scratch import (
    create_empty_mart,
    create_scratch_log,
    create_scratch_marts,
)
from ordermart.sources.database import Database, copy_events, get_session_database
from ordermart.sources.tables import DEFAULT_PROCESS_DATE, read_log, read_table
from ordermart.window import Day, RunWindow, get_scheduled_time, parse_day
from ordermart.workspace import create_scratch_folder, make_scratch_path, scratch_scope


def _union_mart_copies(**marts: Mart) -> DataFrame:
    labelled = (
        mart.read().selectExpr(f"'{name}' AS destination", "*")
        for name, mart in marts.items()
    )
    return reduce(DataFrame.union, labelled)


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    first_date: Day = "2026-02-01",
    last_date: Day = DEFAULT_PROCESS_DATE,
) -> DataFrame:
    """Backfill a range of process dates using the data as of each date, and return the mart."""
    marts = create_scratch_marts(spark, data_dir, TableMart)
    run_backfill(
        read_log(spark, data_dir),
        marts,
        first_date,
        last_date,
        processed_at=get_scheduled_time(last_date),
    )
    return marts[0].read()


def backfill(
    spark: SparkSession, data_dir: str, process_date: Day = "2026-03-01"
) -> DataFrame:
    """Backfill one process date using the data as of that date, and return the mart."""
    return backfill_range(spark, data_dir, process_date, process_date)


def run_history_replay(
    spark: SparkSession, data_dir: str, refusals_path: str | None = None
) -> DataFrame:
    """Replay all scheduled and manual run requests and return the mart. Invalid requests go to a rejects table."""
    marts = create_scratch_marts(spark, data_dir, TableMart)
    replay_requests(
        read_log(spark, data_dir),
        marts,
        read_table(spark, data_dir, "run_requests"),
        refusals_path,
    )
    return marts[0].read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the mart from the full log, including all late-arriving events."""
    mart = create_empty_mart(spark, ParquetMart)
    refresh_all(read_log(spark, data_dir), [mart])
    return mart.read().drop(*RUN_METADATA_COLUMNS)


def touched_days_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries, recompute only the days affected by new events, and return the mart."""
    log = create_scratch_log(spark, data_dir)
    marts = create_scratch_marts(spark, data_dir, TableMart)
    log.append(read_table(spark, data_dir, "order_deliveries"))
    days = refresh_affected_days(log, marts)
    return (
        marts[0]
        .read()
        .drop(*RUN_METADATA_COLUMNS)
        .withColumn("refreshed", on_days(days))
    )


def adaptive_lookback_run(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return the rows published by a run whose lookback adapts to the lag of events ingested on ``process_date``."""
    mart = create_empty_mart(spark)
    window = run_adaptive(read_log(spark, data_dir), [mart], process_date)
    return (
        mart.read()
        .drop("processed_at")
        .withColumn("lookback_days", lit(window.lookback_days))
    )


def typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed log and return all events, flagging those quarantined for an unparseable date or timestamp."""
    log = TypedLog(spark, create_scratch_folder(spark, "typed"))
    log.rebuild(read_log(spark, data_dir))
    quarantined = parse_events(log.read_quarantine()).selectExpr(
        "*", "true AS quarantined"
    )
    return quarantined.union(log.read().selectExpr("*", "false"))


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new deliveries into the order state table and return each state with its merge action."""
    log = read_log(spark, data_dir)
    state_table = OrderStateTable(spark, create_scratch_folder(spark, "states"))
    state_table.merge(log)
    version = state_table.merge(
        find_new_events(read_table(spark, data_dir, "order_deliveries"), log)
    )
    return state_table.read_with_actions(version)


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log and return each retained event with the number of events it superseded."""
    log = create_scratch_log(spark, data_dir)
    compact_log(log)
    return log.read(schema=COMPACTED_SCHEMA)
