"""Queries for each source type. Each takes ``(spark, data_dir)`` and runs over a directory of tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.parsing import parse_events
from ordermart.schema import EVENT_COLUMNS
from ordermart.sources.database import (
    Database,
    copy_events,
    read_window,
    get_session_database,
)
from ordermart.sources.messages import get_invalid_messages, validate_messages
from ordermart.sources.tables import DEFAULT_PROCESS_DATE, read_for_parsing, read_log
from ordermart.window import Day, RunWindow
from ordermart.workspace import checkpoint, make_scratch_path


def relational_scan(
    spark: SparkSession,
    data_dir: str,
    process_date: Day = DEFAULT_PROCESS_DATE,
    database: Database | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read the run's typed events directly from the event table of a relational database.

    If ``table`` is omitted, the event log in ``data_dir`` is first copied into a new table. ``database`` defaults to
    the one configured for the session, falling back to an embedded database that works only in local mode.
    """
    window = RunWindow.ending(process_date)
    database = database or get_session_database(spark)
    if table is None:
        table = f"orders_raw_{uuid4().hex[:8]}"
        copy_events(read_log(spark, data_dir), database, table)
    return read_window(database, table, window)


def message_schema_validation(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return the topic's deduplicated messages with their verdict and event columns, and quarantine invalid ones."""
    messages = checkpoint(
        validate_messages(read_for_parsing(spark, data_dir, "order_messages"))
    )
    get_invalid_messages(messages).write.parquet(
        quarantine_path or make_scratch_path(spark, "quarantine")
    )
    return messages.drop("received_at", "payload").distinct()
