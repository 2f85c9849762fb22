import pytest
from pyspark.sql.functions import expr, to_date

from ordermart.operators.filters import extract_window
from ordermart.operators.latest import get_latest_events
from ordermart.operators.queries import extract_sort
from ordermart.operators.summary import (
    summarise_events,
    summarise_orders,
    summarise_window,
)
from ordermart.sources.tables import read_log
from ordermart.window import RunWindow
from tests.comparison import assert_same_table
from tests.rows import (
    event,
    collect_metrics,
    make_log_df,
    get_physical_plan,
    make_typical_batch,
    values,
)


@pytest.mark.parametrize(
    ("process_date", "lookback_days", "expected"),
    [
        (
            "2026-03-16",
            2,
            [("2026-03-14", "paid", 1, 150.0), ("2026-03-15", "paid", 3, 400.0)],
        ),
        ("2026-03-16", 1, [("2026-03-15", "paid", 3, 400.0)]),
        ("2026-03-16", 0, []),
        (
            "2026-03-15",
            2,
            [("2026-03-15", "paid", 2, 200.0), ("2026-03-15", "pending", 1, 200.0)],
        ),
        ("2026-03-17", 2, [("2026-03-15", "paid", 3, 400.0)]),
    ],
)
def test_summarises_window_as_of_process_date(
    spark, process_date, lookback_days, expected
):
    log_df = make_log_df(spark, *make_typical_batch("2026-03-16"))
    assert (
        collect_metrics(
            summarise_window(log_df, RunWindow.ending(process_date, lookback_days))
        )
        == expected
    )


def test_cutoff_is_exclusive_and_timezone_aware(spark):
    before_cutoff = ["2026-03-16 23:59:59.999999", "2026-03-17T01:00:00+02:00"]
    at_or_after_cutoff = ["2026-03-17 00:00:00", "2026-03-16 22:00:00-02:00"]
    log_df = make_log_df(
        spark,
        *(
            event(event_id, at=ts)
            for event_id, ts in enumerate(before_cutoff + at_or_after_cutoff)
        )
    )
    assert values(
        extract_window(log_df, RunWindow.ending("2026-03-16")), "event_id"
    ) == [0, 1]


@pytest.mark.parametrize(
    ("events", "winners"),
    [
        ([event(6, at="2026-03-15 08:10:00"), event(1, at="2026-03-16 09:05:00")], [1]),
        ([event(2**40), event(2)], [2**40]),
        ([event(1), event(2, at="soon")], [1]),
        ([event(1, at="soon")], [1]),
        ([event(1), event(2, day="2026-03-14")], [1, 2]),
    ],
    ids=[
        "later arrival",
        "greater id on a tie",
        "readable time",
        "only event",
        "one per day",
    ],
)
def test_keeps_latest_event_per_order_and_day(spark, events, winners):
    assert values(get_latest_events(make_log_df(spark, *events)), "event_id") == winners


def test_deduplication_is_idempotent_and_independent_of_partitioning(spark, odd_dir):
    log_df = read_log(spark, odd_dir)
    deduplicated_twice_df = get_latest_events(
        get_latest_events(log_df.repartition(5, "source_file"))
    )
    assert_same_table(
        deduplicated_twice_df.toArrow(), get_latest_events(log_df).toArrow()
    )


def test_summary_uses_customer_status_and_amount_from_latest_event(spark):
    log_df = make_log_df(
        spark,
        event(1, status="pending"),
        event(2, customer=2, amount=7.0),
        event(3, order=2, customer=2),
    )
    summary_df = summarise_orders(log_df)
    assert values(
        summary_df, "status", "orders_count", "customers_count", "total_amount"
    ) == [("paid", 2, 1, 17.0)]


def test_summary_accepts_timezone_aware_timestamps_and_missing_event_id_column(spark):
    log_df = make_log_df(
        spark,
        event(1, amount=120.0),
        event(2, order=2, customer=2, amount=80.0, at="2026-03-08 02:30:00"),
    )
    typed_df = log_df.drop("event_id", "source_file").withColumns(
        {
            "business_date": to_date("business_date"),
            "ingested_at": expr("timestamp(ingested_at || 'Z')"),
        }
    )
    summary_df = summarise_events(typed_df)
    assert values(
        summary_df,
        "orders_count",
        "customers_count",
        "total_amount",
        "string(max_ingested_at)",
    ) == [(2, 2, 200.0, "2026-03-15 10:00:00")]


def test_run_plan_prunes_the_scan_and_deduplicates_before_the_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        summarise_window(read_log(spark, odd_dir), RunWindow.ending("2026-03-16"))
    )
    assert "GreaterThanOrEqual(business_date,2026-03-14)" in plan
    assert "row_number(), 1, Partial" in plan
    for unexpected in ("source_file", "Expand", "Python"):
        assert unexpected not in plan
