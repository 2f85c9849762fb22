"""Backfill multiple runs in a single pass over the log.

The last run to cover a business day overwrites all earlier results for it, so each day is computed only once, using
that run's cutoff.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, least

from ordermart.functions.temporal import date_literal
from ordermart.operators.filters import extract_window, filter_on_time_events
from ordermart.operators.requests import last_run_per_day, write_rejected_requests
from ordermart.operators.summary import (
    add_run_metadata,
    summarise_as_of,
    summarise_orders,
)
from ordermart.sinks.marts import Mart, publish
from ordermart.window import DEFAULT_LOOKBACK_DAYS, Day, RunWindow
from ordermart.workspace import create_local_dataframe


def summarise_range(
    log: DataFrame,
    first_date: Day,
    last_date: Day,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Return the final mart rows that daily runs from ``first_date`` to ``last_date`` would produce."""
    window = RunWindow.spanning(first_date, last_date, lookback_days)
    events = filter_on_time_events(extract_window(log, window), lookback_days)
    last_run_date = least(
        date_add("business_date", lookback_days), date_literal(window.process_date)
    )
    return add_run_metadata(summarise_orders(events), last_run_date, processed_at)


def run_backfill(
    log: DataFrame,
    marts: Sequence[Mart],
    first_date: Day,
    last_date: Day,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    processed_at: datetime | None = None,
) -> None:
    """Rerun a range of process dates using the data as of each date, and overwrite the days they cover."""
    days = RunWindow.spanning(first_date, last_date, lookback_days).days
    publish(
        summarise_range(log, first_date, last_date, lookback_days, processed_at),
        days,
        marts,
    )


def replay_requests(
    log: DataFrame,
    marts: Sequence[Mart],
    requests: DataFrame,
    rejects_path: str | None = None,
) -> DataFrame:
    """Update the marts as if all ``requests`` had run in trigger order; write and return the rejected requests."""
    rejected_requests = write_rejected_requests(requests, rejects_path)
    last_runs = last_run_per_day(requests)
    # Safe to collect: one row per covered calendar day.
    run_rows = last_runs.collect()
    summary = summarise_as_of(
        log, create_local_dataframe(log.sparkSession, run_rows, last_runs.schema)
    )
    publish(summary, [run.business_date for run in run_rows], marts)
    return rejected_requests
