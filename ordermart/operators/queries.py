"""Standalone queries for each step of the daily run, called with ``(spark, data_dir)`` on a directory of tables.

Use them to inspect intermediate results, for example when debugging an incorrect metric.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from ordermart.functions.money import to_decimal, round_to_cents
from ordermart.functions.temporal import end_of_day, parse_day, parse_instant
from ordermart.operators.constraints import count_summary_violations
from ordermart.operators.filters import (
    extract_window,
    filter_to_window,
    filter_as_of,
    exclude_days,
)
from ordermart.operators.ingest import find_new_events
from ordermart.operators.latest import get_latest_events
from ordermart.operators.parsing import parse_events_with_valid_date, parse_valid_events
from ordermart.operators.summary import (
    overwrite_days,
    add_run_metadata,
    summarise_events,
    summarise_window,
    cast_summary_to_strings,
)
from ordermart.schema import EVENT_COLUMNS, EXTRACT_ORDER, SUMMARY_KEY
from ordermart.sources.tables import DEFAULT_PROCESS_DATE, read_log, read_table
from ordermart.window import DEFAULT_LOOKBACK_DAYS, Day, RunWindow, get_scheduled_time
from ordermart.workspace import checkpoint, create_local_dataframe


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw business date and its parsed value, which is null if malformed."""
    return read_log(spark, data_dir).select(
        "event_id", "business_date", parse_day("business_date").alias("day")
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw ingestion time and its parsed UTC timestamp, which is null if malformed."""
    return read_log(spark, data_dir).select(
        "event_id", "ingested_at", parse_instant("ingested_at").alias("instant")
    )


def round_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's amount and its value rounded to cents, half away from zero."""
    return read_log(spark, data_dir).select(
        "event_id", "amount", round_to_cents(to_decimal()).alias("rounded_amount")
    )


def date_offsets(
    spark: SparkSession, data_dir: str, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the window start and cutoff of the run on each event's arrival date, and whether that run extracts it."""
    arrival_date = col("ingested_at").cast("date")
    window_start = date_sub(arrival_date, lookback_days)
    return parse_valid_events(read_log(spark, data_dir)).select(
        "event_id",
        window_start.alias("window_start"),
        end_of_day(arrival_date).alias("cutoff"),
        col("business_date").between(window_start, arrival_date).alias("extracted"),
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight event columns from the deliveries, in log schema order."""
    return read_table(spark, data_dir, "order_deliveries").selectExpr(*EVENT_COLUMNS)


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered events that would be appended to the log."""
    return find_new_events(
        read_table(spark, data_dir, "order_deliveries"), read_log(spark, data_dir)
    )


def lookback_filter(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return the events whose business date is in the run's window, regardless of ingestion time."""
    return parse_events_with_valid_date(
        filter_to_window(read_log(spark, data_dir), RunWindow.ending(process_date))
    )


def ingestion_cutoff(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return the events ingested by the end of the process date, regardless of business date."""
    return filter_as_of(read_log(spark, data_dir), process_date)


def extract_sort(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return the run's events in the sort order of the staged extract."""
    return extract_window(
        read_log(spark, data_dir), RunWindow.ending(process_date)
    ).orderBy(*EXTRACT_ORDER)


def extract_count(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Count the events that the run extracts, including resends."""
    events = extract_window(read_log(spark, data_dir), RunWindow.ending(process_date))
    return events.selectExpr("count(*) AS extracted_events")


def window_days(
    spark: SparkSession, data_dir: str, process_date: Day = "2026-02-18"
) -> DataFrame:
    """Count events for every date in the run's window, flagging the empty dates that the run clears."""
    window = RunWindow.ending(process_date)
    date_spine = create_local_dataframe(
        spark, [(day,) for day in window.days], "business_date date"
    )
    event_counts = (
        extract_window(read_log(spark, data_dir), window)
        .groupBy("business_date")
        .count()
    )
    return date_spine.join(event_counts, "business_date", "left").selectExpr(
        "business_date", "coalesce(count, 0) AS events", "count IS NULL AS cleared"
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every order: its latest event for each valid business date."""
    return get_latest_events(parse_events_with_valid_date(read_log(spark, data_dir)))


def daily_status_summary(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Aggregate orders, customers, amount and freshness by date and status, over all events without deduplication."""
    return add_run_metadata(
        summarise_events(parse_events_with_valid_date(read_log(spark, data_dir))),
        process_date,
    ).drop("processed_at")


def _compute_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    """Compute a metric that does not depend on ``ingested_at``, without reading or parsing that column."""
    events = read_log(spark, data_dir).withColumn(
        "ingested_at", lit(None).cast("timestamp_ntz")
    )
    return summarise_events(parse_events_with_valid_date(events)).select(
        *SUMMARY_KEY, metric
    )


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders across all events, by date and status."""
    return _compute_metric(spark, data_dir, "orders_count")


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers across all events, by date and status."""
    return _compute_metric(spark, data_dir, "customers_count")


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all event amounts exactly by date and status, rounding only the total to cents."""
    return _compute_metric(spark, data_dir, "total_amount")


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid ingestion timestamp for each date and status."""
    return daily_status_summary(spark, data_dir).select(*SUMMARY_KEY, "max_ingested_at")


def run_stamp(
    spark: SparkSession,
    data_dir: str,
    process_date: Day = DEFAULT_PROCESS_DATE,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Return a run's mart rows with run metadata; ``processed_at`` defaults to the scheduled time."""
    window = RunWindow.ending(process_date)
    return summarise_window(
        read_log(spark, data_dir),
        window,
        processed_at or get_scheduled_time(process_date),
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that pre-publish validation would find per date in a summary of the raw deliveries."""
    summary = summarise_events(read_table(spark, data_dir, "order_deliveries"))
    return count_summary_violations(add_run_metadata(summary, DEFAULT_PROCESS_DATE))


def format_summary(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Format a run's mart rows as strings for the CSV export."""
    return cast_summary_to_strings(run_stamp(spark, data_dir, process_date))


def outside_window(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return the existing mart rows outside the run's window, which the run leaves unchanged."""
    return exclude_days(
        read_table(spark, data_dir, "stored_summary"),
        RunWindow.ending(process_date).days,
    )


def window_merge(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Preview the mart after the run overwrites its window, without writing anything."""
    existing_summary = read_table(spark, data_dir, "stored_summary")
    return overwrite_days(
        existing_summary,
        run_stamp(spark, data_dir, process_date),
        RunWindow.ending(process_date).days,
    )
