"""Property-based tests comparing backfill and replay with a sequential pure-Python reference implementation."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ordermart.plans.backfill import replay_requests, summarise_range
from ordermart.schema import RUN_REQUEST_SCHEMA
from ordermart.sinks.scratch import create_empty_mart
from ordermart.window import RunWindow
from ordermart.workspace import create_local_dataframe
from tests.rows import event, make_log_df, values


class Event(NamedTuple):
    arrival: datetime
    event_id: int
    order: int
    day: date
    customer: int
    status: str
    amount: Decimal


DAYS = st.dates(date(2026, 3, 6), date(2026, 3, 10))
HALF_DAY_TIMESTAMPS = st.integers(0, 12).map(
    lambda half_days: datetime(2026, 3, 6) + timedelta(hours=12 * half_days)
)
SMALL_IDS = st.integers(1, 3)
STATUSES = st.sampled_from(["paid", "pending"])
AMOUNTS = st.decimals(-2, 9, places=3)
EVENTS = st.builds(
    Event,
    HALF_DAY_TIMESTAMPS,
    st.integers(0, 999),
    SMALL_IDS,
    DAYS,
    SMALL_IDS,
    STATUSES,
    AMOUNTS,
)
LOGS = st.lists(EVENTS, min_size=25, unique_by=lambda e: e.event_id)

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)


def run_sequentially(events: list[Event], runs: list[tuple[date, int]]) -> list[tuple]:
    mart = {}
    for process_date, lookback_days in runs:
        for day in RunWindow.ending(process_date, lookback_days).days:
            ingested_events = (
                e
                for e in sorted(events)
                if e.day == day and e.arrival.date() <= process_date
            )
            by_status = defaultdict(list)
            for latest_event in {e.order: e for e in ingested_events}.values():
                by_status[latest_event.status].append(latest_event)
            mart[day] = [
                (day, status, *compute_expected_metrics(orders), process_date)
                for status, orders in by_status.items()
            ]
    return sorted(row for rows in mart.values() for row in rows)


def compute_expected_metrics(orders: list[Event]) -> tuple:
    total = sum(order.amount for order in orders).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return (
        len(orders),
        len({order.customer for order in orders}),
        float(total),
        max(orders).arrival,
    )


def create_log_df(spark, events: list[Event]):
    rows = (
        event(
            event_id,
            order_id,
            status,
            str(day),
            str(ingested_at),
            customer_id,
            float(amount),
        )
        for ingested_at, event_id, order_id, day, customer_id, status, amount in events
    )
    return make_log_df(spark, *rows)


@property_test_settings
@given(LOGS, st.tuples(DAYS, DAYS).map(sorted), st.integers(0, 3))
def test_backfill_matches_sequential_runs(spark, log, dates, lookback_days):
    runs = [
        (day, lookback_days) for day in RunWindow.spanning(*dates, lookback_days=0).days
    ]
    summary_df = summarise_range(create_log_df(spark, log), *dates, lookback_days)
    assert values(summary_df.drop("processed_at")) == run_sequentially(log, runs)


@property_test_settings
@given(LOGS, st.lists(st.tuples(DAYS, st.integers(-1, 3)), min_size=3))
def test_replay_matches_sequential_runs_of_accepted_requests(spark, log, runs):
    requests = [
        (run_id, datetime(2026, 4, 1), "manual", day, None, lookback)
        for run_id, (day, lookback) in enumerate(runs)
    ]
    mart = create_empty_mart(spark)
    replay_requests(
        create_log_df(spark, log),
        [mart],
        create_local_dataframe(spark, requests, RUN_REQUEST_SCHEMA),
    )
    accepted_runs = [(day, lookback) for day, lookback in runs if lookback >= 0]
    assert values(mart.read().drop("processed_at")) == run_sequentially(
        log, accepted_runs
    )
