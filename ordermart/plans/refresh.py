"""Refresh strategies for late-arriving events that a fixed lookback would miss."""

from collections.abc import Collection, Sequence
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from ordermart.functions.temporal import lag_days
from ordermart.operators.filters import filter_by_arrival_date
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.summary import add_run_metadata, summarise_orders
from ordermart.plans.daily import recompute_window
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.lock import exclusive
from ordermart.sinks.marts import Mart, publish
from ordermart.window import DEFAULT_LOOKBACK_DAYS, Day, RunWindow, resolve_run_time

MAX_LOOKBACK_DAYS = 30


def _summarise_without_cutoff(
    log: DataFrame, processed_at: datetime | None
) -> DataFrame:
    run_time = resolve_run_time(processed_at)
    return add_run_metadata(
        summarise_orders(parse_valid_events(log)), run_time.date(), run_time
    )


def refresh_all(
    log: DataFrame, marts: Sequence[Mart], processed_at: datetime | None = None
) -> None:
    """Fully overwrite the marts with a summary of the entire log, using the run date as the process date."""
    publish(_summarise_without_cutoff(log, processed_at), None, marts)


def refresh_days(
    events: DataFrame,
    days: Collection[date],
    marts: Sequence[Mart],
    processed_at: datetime | None = None,
) -> None:
    """Overwrite ``days`` with a summary of all their ``events``. Do nothing if ``days`` is empty."""
    if days:
        publish(_summarise_without_cutoff(events, processed_at), days, marts)


def refresh_affected_days(
    log: EventLog,
    marts: Sequence[Mart],
    consumer: str = "mart",
    processed_at: datetime | None = None,
) -> list[date]:
    """Recompute and return the business days with events appended since the last refresh.

    The log tracks which loads ``consumer`` has processed, and loads are acknowledged only after the marts are written.
    A failure between an append and its refresh therefore skips no days, even though re-appending the batch is a no-op.
    """
    with exclusive(*(mart.lock for mart in marts)):
        loads = log.unacknowledged_loads(consumer)
        affected_dates = (
            parse_valid_events(log.read_loads(loads)).select("business_date").distinct()
        )
        days = sorted(day for (day,) in affected_dates.collect())
        refresh_days(log.read(days), days, marts, processed_at)
        log.acknowledge(loads, consumer)
    return days


def choose_lookback(
    log: DataFrame,
    process_date: Day,
    coverage: Fraction = Fraction(99, 100),
    min_days: int = DEFAULT_LOOKBACK_DAYS,
    max_days: int = MAX_LOOKBACK_DAYS,
) -> int:
    """Return the shortest lookback, clamped to the bounds, that includes ``coverage`` of the date's ingested events."""
    required_lookback = least(greatest(lag_days(), lit(min_days)), lit(max_days))
    counts_by_lookback = dict(
        filter_by_arrival_date(log, process_date)
        .groupBy(required_lookback)
        .count()
        .collect()
    )
    covered_count = 0
    for lookback_days in range(min_days, max_days):
        covered_count += counts_by_lookback.get(lookback_days, 0)
        if covered_count >= coverage * sum(counts_by_lookback.values()):
            return lookback_days
    return max_days


def run_adaptive(
    log: DataFrame,
    marts: Sequence[Mart],
    process_date: Day,
    processed_at: datetime | None = None,
) -> RunWindow:
    """Recompute and return a window sized by the lag of the events ingested on ``process_date``."""
    window = RunWindow.ending(process_date, choose_lookback(log, process_date))
    recompute_window(log, marts, window, processed_at)
    return window
