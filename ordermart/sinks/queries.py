"""Queries that take ``(spark, data_dir)``, perform one type of write and read the result back.

The tables in ``data_dir`` are never modified. Logs and marts are initialised from them in a scratch folder, and runs
use their scheduled time as the processing timestamp, so that results are deterministic.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.summary import summarise_window
from ordermart.schema import RUN_METADATA_COLUMNS
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.marts import CsvMart, DatabaseMart, Mart, ParquetMart, publish
from ordermart.sinks.scratch import create_scratch_log, create_scratch_marts
from ordermart.sources.database import Database, get_session_database
from ordermart.sources.tables import DEFAULT_PROCESS_DATE, read_log, read_table
from ordermart.window import Day, RunWindow, get_scheduled_time
from ordermart.workspace import create_scratch_folder

# Default process date for the window replacement queries.
DEFAULT_REPLACE_DATE = "2026-02-18"


def _replace_window(
    spark: SparkSession, data_dir: str, mart: Mart, process_date: Day
) -> None:
    window = RunWindow.ending(process_date)
    publish(
        summarise_window(
            read_log(spark, data_dir), window, get_scheduled_time(process_date)
        ),
        window.days,
        [mart],
    )


def ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deliveries and return the log, keeping existing events and the first delivery of each new id."""
    log = create_scratch_log(spark, data_dir)
    log.append(read_table(spark, data_dir, "order_deliveries"))
    return log.read()


def log_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the log, reload it from the deliveries and return its events."""
    log = create_scratch_log(spark, data_dir)
    log.reset(read_table(spark, data_dir, "order_deliveries"))
    return log.read()


def table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a log by appending the deliveries, reset it from ``orders_raw`` and return its events."""
    log = EventLog(spark, create_scratch_folder(spark, "log"))
    log.append(read_table(spark, data_dir, "order_deliveries"))
    log.reset(read_log(spark, data_dir))
    return log.read()


def parquet_window_replace(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_REPLACE_DATE
) -> DataFrame:
    """Replace the run window in the day-partitioned Parquet mart and return the mart's rows."""
    (mart,) = create_scratch_marts(spark, data_dir, ParquetMart)
    _replace_window(spark, data_dir, mart, process_date)
    return mart.read()


def csv_window_replace(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_REPLACE_DATE
) -> DataFrame:
    """Replace the run window in the CSV mart and return the mart's records as strings, with their positions."""
    (mart,) = create_scratch_marts(spark, data_dir, CsvMart)
    _replace_window(spark, data_dir, mart, process_date)
    return mart.read_records()


def table_window_replace(
    spark: SparkSession,
    data_dir: str,
    process_date: Day = DEFAULT_REPLACE_DATE,
    database: Database | None = None,
) -> DataFrame:
    """Load the stored summary into a new database table, replace the run window in one transaction and read it back.

    ``database`` defaults to the session's database. If none is configured, it falls back to an embedded database,
    which only works in local mode.
    """
    mart = DatabaseMart(
        database or get_session_database(spark), f"summary_{uuid4().hex[:8]}"
    )
    publish(read_table(spark, data_dir, "stored_summary"), None, [mart])
    _replace_window(spark, data_dir, mart, process_date)
    return mart.read()


def mart_scan(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_REPLACE_DATE
) -> DataFrame:
    """Replace the run window in the CSV mart and return the mart's typed rows without the run metadata columns."""
    (mart,) = create_scratch_marts(spark, data_dir, CsvMart)
    _replace_window(spark, data_dir, mart, process_date)
    return mart.read().drop(*RUN_METADATA_COLUMNS)
