"""Daily summary of orders, customers, amount and freshness per business day and status."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ordermart.functions.money import format_amount, total
from ordermart.functions.temporal import (
    date_literal,
    end_of_day,
    format_instant,
    timestamp_literal,
)
from ordermart.operators.filters import extract_window, on_days, exclude_days
from ordermart.operators.latest import get_latest_events
from ordermart.operators.parsing import parse_valid_events, parse_events
from ordermart.schema import ARRIVAL_ORDER, SUMMARY_COLUMNS, SUMMARY_KEY
from ordermart.window import Day, RunWindow, resolve_run_time, parse_day
from ordermart.workspace import create_local_dataframe


def _aggregate_metrics(
    events: DataFrame, orders_count_expr: str, keys: Sequence[str]
) -> DataFrame:
    # Spark shuffles exact distinct counts by grouping key and value, so a large day or status does not cause skew.
    return events.groupBy(*keys).agg(
        expr(f"{orders_count_expr} AS orders_count"),
        expr("count(DISTINCT customer_id) AS customers_count"),
        total().alias("total_amount"),
        expr("max(ingested_at) AS max_ingested_at"),
    )


def summarise_events(events: DataFrame, keys: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Summarise events without deduplication. Duplicates add to the amount but not to the distinct counts."""
    return _aggregate_metrics(parse_events(events), "count(DISTINCT order_id)", keys)


def summarise_orders(
    events: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    keys: Sequence[str] = SUMMARY_KEY,
) -> DataFrame:
    """Summarise the latest event per order-day. Orders are deduplicated first, so they need no distinct count."""
    return _aggregate_metrics(
        get_latest_events(events, order=order), "count(order_id)", keys
    )


def add_run_metadata(
    summary: DataFrame, process_date: Day | Column, processed_at: datetime | None = None
) -> DataFrame:
    """Add the process date and a UTC run timestamp that stays constant when the plan is re-evaluated."""
    date_col = (
        process_date
        if isinstance(process_date, Column)
        else date_literal(parse_day(process_date))
    )
    return summary.withColumns(
        {
            "processed_for_date": date_col,
            "processed_at": timestamp_literal(resolve_run_time(processed_at)),
        }
    )


def summarise_window(
    log: DataFrame, window: RunWindow, processed_at: datetime | None = None
) -> DataFrame:
    """Compute the mart rows for one run from the log in a single query plan."""
    return add_run_metadata(
        summarise_orders(extract_window(log, window)), window.process_date, processed_at
    )


def summarise_as_of(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarise multiple business days in one pass, each as of the end of its own process date.

    ``runs`` has one row per ``business_date``, with a ``processed_for_date``; any extra columns are passed through.
    It is broadcast because its size is bounded by the number of calendar days.
    """
    run_rows = runs.collect()
    broadcast_runs = broadcast(
        create_local_dataframe(log.sparkSession, run_rows, runs.schema)
    )
    events = parse_valid_events(
        log.where(on_days([row.business_date for row in run_rows]))
    )
    as_of_events = events.join(broadcast_runs, "business_date").where(
        col("ingested_at") < end_of_day(col("processed_for_date"))
    )
    return summarise_orders(as_of_events).join(broadcast_runs, "business_date")


def overwrite_days(
    existing_rows: DataFrame, new_rows: DataFrame, days: Collection[date]
) -> DataFrame:
    """Replace the mart rows for ``days`` with ``new_rows``, dropping statuses and days that no longer have data."""
    return exclude_days(existing_rows, days).unionByName(new_rows)


def cast_summary_to_strings(summary: DataFrame) -> DataFrame:
    """Format every mart column as a string for the CSV copy, preserving nulls."""
    formatters = {
        "total_amount": format_amount,
        "max_ingested_at": format_instant,
        "processed_at": format_instant,
    }
    return summary.select(
        *(
            (
                formatters[name](name).alias(name)
                if name in formatters
                else expr(f"CAST({name} AS STRING) AS {name}")
            )
            for name in SUMMARY_COLUMNS
        )
    )
