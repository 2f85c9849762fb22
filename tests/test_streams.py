"""Streaming job tests on hand-built micro-batches. ``feed`` fails each batch after its writes to force a replay."""

import csv
import io
import json
import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from ordermart.files import Location
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.summary import summarise_orders
from ordermart.schema import (
    DELIVERY_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    STAGING_LINE_SCHEMA,
)
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.marts import TableMart
from ordermart.sql import get_query_sql
from ordermart.streaming import queries
from ordermart.streaming.extracts import ExtractStream
from ordermart.streaming.ingest import DeliveryStream, TopicStream
from ordermart.streaming.job import StreamJob
from ordermart.streaming.ledger import OrderLedger
from ordermart.streaming.monitors import (
    ArrivalWindowStream,
    ResendBurstStream,
    _merge_bursts,
)
from ordermart.streaming.orders import OrderStateStream, PaymentTimeoutStream
from ordermart.streaming.summaries import DailySummaryStream, DayClosingStream
from ordermart.workspace import cached, create_local_dataframe, materialise_table
from tests.comparison import assert_matches_sql
from tests.rows import (
    event,
    collect_metrics,
    make_log_df,
    march_dates,
    get_physical_plan,
    values,
)


def feed(job: StreamJob, *rows: tuple, schema=EVENT_SCHEMA) -> None:
    """Run ``job`` on one micro-batch, fail it just before Spark commits the batch, then restart it."""
    landing_dir = str(Path(job.folder.path).with_name("landing"))
    create_local_dataframe(job.spark, rows, schema).coalesce(1).write.parquet(
        landing_dir, mode="append"
    )
    stream_df = job.spark.readStream.schema(schema).parquet(landing_dir)
    original_on_batch = job.on_batch

    def write_and_fail(batch_df, batch_id):
        original_on_batch(batch_df, batch_id)
        raise OSError("stopped for the test")

    job.on_batch = write_and_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.start(stream_df).awaitTermination()
    job.on_batch = original_on_batch
    job.start(stream_df).awaitTermination()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def mart(spark, tmp_path) -> TableMart:
    return TableMart(spark, str(tmp_path / "mart"))


@pytest.fixture
def log(spark, tmp_path) -> EventLog:
    return EventLog(spark, str(tmp_path / "log"))


def test_deliveries_are_appended_exactly_once(folder, log):
    job = DeliveryStream(folder, log)
    feed(job, (1, *event(1)), (2, *event(2, status=None)), schema=DELIVERY_SCHEMA)
    feed(job, (3, *event(1, day="2020-01-01")), (4, *event(2)), schema=DELIVERY_SCHEMA)
    assert values(log.read()) == [event(1), event(2)]


def test_topic_stream_writes_log_mart_and_quarantine_exactly_once(folder, log, mart):
    def make_message(message_id: int, fields: tuple) -> tuple:
        return (
            message_id,
            datetime(2026, 3, 15),
            json.dumps(dict(zip(EVENT_COLUMNS, fields, strict=True))),
        )

    job = TopicStream(folder, log, [mart])
    feed(
        job,
        make_message(1, event(1, status="pending")),
        make_message(2, event(2, amount=None)),
        schema=MESSAGE_SCHEMA,
    )
    assert collect_metrics(mart.read()) == [("2026-03-15", "pending", 1, 10.0)]
    feed(
        job,
        make_message(3, event(1, order=9)),
        make_message(4, event(2, at="2026-06-01 00:00:00")),
        schema=MESSAGE_SCHEMA,
    )
    assert collect_metrics(mart.read()) == [("2026-03-15", "paid", 1, 10.0)]
    assert values(job.quarantine.read(), "message_id", "bad_field") == [(2, "amount")]


def test_order_update_retracts_previous_metrics(spark, folder, mart):
    job = DailySummaryStream(spark, folder, [mart])
    feed(
        job,
        event(2, status="pending"),
        event(5, status="refunded", at="2026-03-18 00:00:00"),
    )
    assert collect_metrics(mart.read()) == [("2026-03-15", "pending", 1, 10.0)]
    feed(job, event(3, at="2026-03-17 23:59:59"), event(1, status="failed"))
    assert collect_metrics(mart.read()) == [("2026-03-15", "paid", 1, 10.0)]
    assert values(job.backfill_queue.read(), "event_id") == [5]


def test_ledger_matches_full_recompute_even_after_failure(spark, folder, monkeypatch):
    def fail_commit(location: Location) -> None:
        raise OSError("stopped for the test")

    def make_random_event(event_id: int) -> tuple:
        day = f"2026-03-1{rng.randint(4, 5)}"
        ingested_at = f"2026-03-15 10:0{rng.randint(0, 3)}:0{rng.randint(0, 2)}"
        amount = rng.choice([0.005, 19.99, -3.0])
        return event(
            event_id,
            rng.randint(1, 12),
            rng.choice("abcd"),
            day,
            ingested_at,
            rng.randint(1, 4),
            amount,
        )

    rng = Random(2)
    ledger = OrderLedger(Location(spark, folder))
    events = [make_random_event(event_id) for event_id in rng.sample(range(120), 120)]
    for end in (30, 60, 90, 120):
        if end == 60:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="stopped"
            ):
                patch.setattr(Location, "mark_complete", fail_commit)
                ledger.post(parse_valid_events(make_log_df(spark, *events[100:])))
        ledger.post(
            parse_valid_events(make_log_df(spark, *events[max(end - 40, 0) : end]))
        )
        assert values(ledger.summary(march_dates(14, 15))) == values(
            summarise_orders(make_log_df(spark, *events[:end]))
        )


def get_shuffle_bytes_written(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    return (
        sc.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .METRIC_SHUFFLE_BYTES_WRITTEN()
        .getCount()
    )


def get_input_records_read(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    return (
        sc.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .METRIC_INPUT_RECORDS_READ()
        .getCount()
    )


@pytest.mark.parametrize(
    "kind", [DailySummaryStream, DayClosingStream, PaymentTimeoutStream]
)
def test_small_batch_does_not_shuffle_or_rewrite_existing_state(
    spark, folder, mart, kind
):
    def get_file_stats() -> dict[Path, tuple[int, int]]:
        return {
            file: (file.stat().st_size, file.stat().st_mtime_ns)
            for file in Path(folder).rglob("*.parquet")
        }

    job = (
        kind(spark, folder)
        if kind is PaymentTimeoutStream
        else kind(spark, folder, [mart])
    )
    id_exprs = (
        "id AS event_id",
        "xxhash64(id) AS order_id",
        "xxhash64(id, 1) AS customer_id",
    )
    pending_fields = list(zip(EVENT_COLUMNS, event(0, status="pending"), strict=True))
    literal_exprs = (
        f"{value!r} AS {name}" for name, value in pending_fields[len(id_exprs) :]
    )
    large_batch_df = (
        spark.range(200_000).selectExpr(*id_exprs, *literal_exprs).to(EVENT_SCHEMA)
    )
    job.on_batch(large_batch_df, 0)
    updates = [
        event(-row.event_id, row.order_id, at="2026-03-15 11:00:00")
        for row in large_batch_df.take(10)
    ]
    files_before = get_file_stats()
    shuffle_bytes_before = get_shuffle_bytes_written(spark)
    job.on_batch(make_log_df(spark, *updates), 1)
    assert get_shuffle_bytes_written(spark) - shuffle_bytes_before < 100_000
    assert get_file_stats().items() >= files_before.items()
    assert (
        sum(
            size
            for file, (size, _) in get_file_stats().items()
            if file not in files_before
        )
        < 100_000
    )


def test_backfilled_events_are_retained_in_later_batches(spark, folder, mart):
    job = DailySummaryStream(spark, folder, [mart])
    feed(job, event(1, status="refunded", at="2026-04-01 00:00:00"))
    assert mart.read().count() == 0
    assert [job.drain_backfill_queue() for _ in range(2)] == [march_dates(15), []]
    feed(job, event(2))
    assert values(mart.read(), "status", "string(processed_for_date)") == [
        ("refunded", "2026-04-01")
    ]


def test_header_only_extract_clears_its_window(spark, folder, mart):
    def make_extract(day: int, *records: tuple) -> list[tuple]:
        buffer = io.StringIO()
        csv.writer(buffer).writerows([EVENT_COLUMNS, *records])
        lines = buffer.getvalue().splitlines()
        return [
            (f"{day}.csv", line_no, *march_dates(day), line)
            for line_no, line in enumerate(lines, 1)
        ]

    job = ExtractStream(spark, folder, [mart])
    feed(
        job,
        *make_extract(15, event(1), event(2, day="2026-03-13"), event(3)[:4]),
        schema=STAGING_LINE_SCHEMA,
    )
    feed(job, *make_extract(16), schema=STAGING_LINE_SCHEMA)
    assert collect_metrics(mart.read()) == [("2026-03-13", "paid", 1, 10.0)]
    assert values(job.rejects.read(), "line_no") == [4]


def test_out_of_order_event_does_not_overwrite_newer_state(spark, folder):
    job = OrderStateStream(spark, folder)
    feed(job, event(1), event(2, order=2))
    feed(job, event(3, status="pending", at="2020-01-01 00:00:00"))
    assert values(job.states(), "event_id", "events", "year(first_ingested_at)") == [
        (1, 2, 2020),
        (2, 1, 2026),
    ]
    assert values(job.changes.read(), "batch_id", "order_id") == [
        (0, 1),
        (0, 2),
        (1, 1),
    ]


@pytest.mark.parametrize(("counted", "lookups"), [(False, 0), (True, 100)])
def test_state_writes_skip_lookups_unless_row_tracking_is_enabled(
    spark, folder, tmp_path, counted, lookups
):
    session = spark.newSession()
    landing_dir = str(tmp_path / "landing")
    if counted:
        session.conf.set(
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
        )
    make_log_df(session, *(event(i, i) for i in range(100))).write.parquet(landing_dir)
    query = OrderStateStream(session, folder).start(
        session.readStream.schema(EVENT_SCHEMA).parquet(landing_dir)
    )
    query.awaitTermination()
    state_metrics = query.lastProgress.stateOperators[0].customMetrics
    assert (state_metrics["rocksdbPutCount"], state_metrics["rocksdbGetCount"]) == (
        100,
        lookups,
    )


def test_order_state_handles_null_keys_duplicate_ids_and_empty_batches(spark, folder):
    job = OrderStateStream(spark, folder)
    # These edge cases, including the unparseable values, are synthetic.
    feed(job, event(1, day=None), event(2, at="n/a"))
    assert job.states().isEmpty()
    feed(
        job,
        event(3, None),
        event(4, None, None, amount=None),
        event(5, 2, ""),
        event(5, 2, ""),
        event(None, 2),
    )
    states = values(job.states(), "event_id", "order_id", "status", "amount", "events")
    assert states == [(4, None, None, None, 2), (5, 2, "", 10.0, 3)]


def test_arrival_windows_include_late_events(spark, folder):
    job = ArrivalWindowStream(spark, folder)
    feed(job, event(1), event(2, at="2026-04-01 00:00:00"))
    feed(job, event(3, day="n/a", at="2026-03-15 09:59:59"))
    windows = values(
        job.windows().where("day(window_start) = 15"),
        "window_start",
        "events",
        "bad_day_events",
    )
    assert [counts for _, *counts in windows] == [
        [1, 1],
        [2, 1],
        [2, 1],
        [2, 1],
        [1, 0],
    ]
    assert job.changes.read().where("batch_id = 1").count() == 4


def test_batch_boundary_never_splits_a_burst(spark, folder):
    job = ResendBurstStream(spark, folder)
    feed(job, event(1), event(2), event(3, order=2, at="2026-03-15 10:10:00"))
    open_burst_events = (
        event(event_id, at="2026-03-15 10:20:00.000001") for event_id in (5, 6, 7)
    )
    feed(job, event(4, at="2026-03-15 10:10:00"), *open_burst_events)
    assert values(
        job.bursts(), "minute(burst_start)", "minute(burst_end)", "events"
    ) == [(0, 10, 3), (20, 20, 3)]


def test_burst_watermark_diverts_late_events_and_ignores_outlier_timestamp(
    spark, folder
):
    job = ResendBurstStream(spark, folder, min_events=1)
    feed(
        job,
        event(1),
        event(2, order=2, at="2062-03-15 10:00:00"),
        event(3, order=3, at="2026-03-15 10:09:00"),
    )
    feed(job, event(4), event(5, order=3, at="2026-03-15 12:00:00"))
    feed(job, event(6))
    assert values(job.bursts(), "order_id", "events") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 1),
    ]
    assert values(job.diverted.read(), "event_id") == [6]


@pytest.fixture
def burst_caches(monkeypatch) -> list[tuple[list, str]]:
    """Capture the rows and optimised plan of each DataFrame the burst job caches."""
    captured = []

    @contextmanager
    def spy_on_cached(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        with cached(df) as cached_df:
            captured.append((cached_df.collect(), plan))
            yield cached_df

    monkeypatch.setattr("ordermart.streaming.monitors.cached", spy_on_cached)
    return captured


def test_burst_cache_excludes_payloads_and_closed_bursts_below_min_events(
    spark, folder, burst_caches
):
    job = ResendBurstStream(spark, folder)
    isolated_events = [event(i, i) for i in range(10, 60)]
    burst_events = [event(1), event(2), event(3)]
    job.on_batch(
        make_log_df(
            spark,
            *isolated_events,
            *burst_events,
            event(4, 2, at="2026-03-15 12:00:00"),
        ),
        0,
    )
    (cached_events, _), (cached_bursts, _) = burst_caches
    assert "web_1" not in str(cached_events)
    assert sorted(burst.order_id for burst in cached_bursts) == [1, 2]
    assert values(job.bursts(), "order_id", "events") == [(1, 3)]


def test_burst_timestamps_are_converted_once_and_round_trip_exactly(
    spark, folder, burst_caches
):
    job = ResendBurstStream(spark, folder, min_events=1)
    timestamps = [
        "0001-01-01 00:00:00",
        "2026-03-08 02:30:00.000001",
        "9999-12-31 23:59:59.999999",
    ]
    job.on_batch(
        make_log_df(
            spark, *(event(event_id, at=ts) for event_id, ts in enumerate(timestamps))
        ),
        0,
    )
    # Each conversion to microseconds casts through this type.
    assert [plan.count("decimal(18,6)") for _, plan in burst_caches] == [1, 1]
    job.on_batch(make_log_df(spark), 1)
    assert values(job.bursts(), "string(burst_start)", "string(burst_end)") == [
        (ts, ts) for ts in timestamps
    ]


def test_merge_bursts_sorts_once_without_reaggregating(spark):
    # The first interval contains the next two and ends exactly one session gap before the fourth.
    intervals = [
        (0, 50, 6),
        (12, 12, 1),
        (30, 31, 2),
        (60, 60, 1),
        (71, 71, 1),
        (90, 90, 1),
        (100, 100, 1),
    ]
    rows = [
        (order_id, None, *interval) for order_id in (1, None) for interval in intervals
    ]
    bursts_df = create_local_dataframe(
        spark,
        rows,
        "order_id long, business_date date, burst_start long, burst_end long, events long",
    )
    merged_df = _merge_bursts(bursts_df, 10)
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|Sort)$", get_physical_plan(merged_df), re.MULTILINE
    )
    assert operators == ["HashAggregate", "HashAggregate", "Sort"]
    assert values(merged_df, "burst_start", "burst_end", "events") == sorted(
        [(0, 60, 10), (71, 71, 1), (90, 100, 2)] * 2
    )


def test_burst_stream_handles_null_keys_duplicate_ids_and_empty_batches(
    spark, folder, caplog
):
    # These edge cases, including the unparseable values, are synthetic.
    malformed_events = [
        event(None, None),
        event(1, None, None),
        event(2, None, ""),
        event(3, day=None),
        event(4, at="n/a"),
    ]
    late_events = [
        event(7, 3, source="app_2"),
        event(None, None, None, customer=None, amount=None, source=None),
    ]
    noon_event = event(6, 2, at="2026-03-15 12:00:00")
    job = ResendBurstStream(spark, folder)
    for batch_id, events in enumerate(
        [
            [],
            [*malformed_events, event(5), event(5), noon_event],
            [],
            [*late_events, noon_event, noon_event],
        ]
    ):
        job.on_batch(make_log_df(spark, *events), batch_id)
    assert values(job.bursts(), "hour(burst_start)", "order_id", "events") == [
        (10, None, 3),
        (12, 2, 3),
    ]
    diverted_rows = job.diverted.read().drop("batch_id").collect()
    assert sorted(diverted_rows, key=str) == sorted(
        parse_valid_events(make_log_df(spark, *late_events)).collect(), key=str
    )
    assert "diverted 2 event(s) of batch 3" in caplog.text


def test_payments_match_across_batches_and_each_timeout_alerts_once(spark, folder):
    job = PaymentTimeoutStream(spark, folder)
    deadline = "2026-03-17 10:00:00"
    past_deadline = "2026-03-17 10:00:01"
    feed(
        job,
        event(1, 1, "pending"),
        event(2, 2, "pending"),
        event(3, 3, "paid", at=deadline),
    )
    assert values(job.outcomes(), "outcome") == ["waiting", "waiting"]
    feed(
        job,
        event(4, 1, "paid", at=deadline),
        event(5, 3, "pending", at=deadline),
        event(6, 4, "pending", at=past_deadline),
    )
    feed(
        job,
        event(7, 1, "pending", at=past_deadline),
        event(8, 2, "pending", at=past_deadline),
        event(9, 2, "paid", at=past_deadline),
    )
    assert values(job.outcomes(), "order_id", "outcome") == [
        (1, "paid"),
        (2, "timed_out"),
        (3, "paid"),
        (4, "waiting"),
    ]
    assert values(job.alerts.read(), "order_id", "batch_id") == [(2, 1)]


def test_payment_matching_scans_each_batch_once(spark, folder, tmp_path):
    events = [event(i, i % 100, "pending") for i in range(10_000)]
    batch_df = materialise_table(make_log_df(spark, *events), str(tmp_path / "batch"))
    job = PaymentTimeoutStream(spark, folder)
    records_read_before = get_input_records_read(spark)
    job.on_batch(batch_df, 0)
    assert (
        len(events)
        <= get_input_records_read(spark) - records_read_before
        < 1.1 * len(events)
    )
    assert values(job.outcomes(), "outcome") == ["waiting"] * 100


def test_payment_matching_prunes_unused_columns(spark, folder, tmp_path):
    landing_dir = str(tmp_path / "landing")
    make_log_df(spark, event(1, status="pending")).write.parquet(landing_dir)
    query = PaymentTimeoutStream(spark, folder).start(
        spark.readStream.schema(EVENT_SCHEMA).parquet(landing_dir)
    )
    query.awaitTermination()
    scanned_columns = re.search(
        r"FileScan parquet \[(.*?)\]", query._jsq.explainInternal(False)
    )[1]
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "event_id",
        "order_id",
        "status",
        "business_date",
        "ingested_at",
    ]


def test_payment_matching_handles_null_keys_duplicate_ids_out_of_order_events_and_empty_batches(
    spark, folder
):
    # These edge cases, including the unparseable values, are synthetic.
    pending_events = [
        event(1, None, "pending"),
        event(2, 2, "pending"),
        event(2, 2, "pending"),
        event(None, 3, "pending"),
    ]
    batches = [
        [],
        [
            *pending_events,
            event(4, 4, None),
            event(5, 5, "pending", day=None),
            event(6, 6, "pending", at="n/a"),
        ],
        [event(7, 7, "pending", day="")],
        [
            event(8, None, at="2026-03-15 11:00:00"),
            event(9, 3, "pending", at="2026-03-15 09:00:00"),
        ],
        [event(10, 10, "failed", "2026-03-17", "2026-03-17 09:30:00")],
        [event(11, 11, None, "2026-03-18", "2026-03-18 00:00:00")],
    ]
    job = PaymentTimeoutStream(spark, folder)
    for batch_id, events in enumerate(batches):
        job.on_batch(make_log_df(spark, *events), batch_id)
    outcomes = values(
        job.outcomes(), "coalesce(order_id, 0)", "hour(pending_at)", "outcome"
    )
    assert outcomes == [(0, 10, "timed_out"), (2, 10, "timed_out"), (3, 9, "timed_out")]
    assert values(job.alerts.read(), "coalesce(order_id, 0)", "batch_id") == [
        (0, 5),
        (2, 5),
        (3, 4),
    ]


def test_day_is_published_once_and_not_closed_by_outlier_timestamp(spark, folder, mart):
    def make_daily_orders(day: str, first_id: int) -> list[tuple]:
        return [
            event(i, order=i, day=day, at=f"{day} 10:00:00")
            for i in range(first_id, first_id + 10)
        ]

    job = DayClosingStream(spark, folder, [mart])
    feed(job, *make_daily_orders("2026-03-10", 0), event(90, at="2062-03-01 00:00:00"))
    assert mart.read().count() == 0
    feed(job, *make_daily_orders("2026-03-13", 10))
    published_rows = values(mart.read())
    assert collect_metrics(mart.read()) == [("2026-03-10", "paid", 10, 100.0)]
    feed(job, event(91, day="2026-03-10", at="2026-03-10 11:00:00"))
    assert values(mart.read()) == published_rows
    assert values(job.diverted.read(), "event_id") == [90, 91]
    assert set(values(job.open_orders(), "business_date")) == set(march_dates(13))


@pytest.mark.parametrize("batch_size", [1, 9, 1000])
def test_batch_size_does_not_change_which_days_close(spark, folder, mart, batch_size):
    days = march_dates(1, 1, 2, 3, 4, 5, 8, 9, 12, 14)
    events = [
        event(i, i, day=str(day), at=f"{day} 10:00:00") for i, day in enumerate(days)
    ]
    job = DayClosingStream(spark, folder, [mart])
    for batch_id, start in enumerate(range(0, len(events), batch_size)):
        job.on_batch(make_log_df(spark, *events[start : start + batch_size]), batch_id)
    expected_counts = [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1), (8, 1), (9, 1)]
    assert values(mart.read(), "day(business_date)", "orders_count") == expected_counts


def test_multiple_outlier_timestamps_do_not_close_days(spark, folder, mart):
    future_timestamp_events = [
        event(i, i, at=f"2062-03-1{i} 10:00:00") for i in range(10)
    ]
    future_date_events = [
        event(10 + i, i, day="2062-03-15", at="2062-03-15 10:00:00") for i in range(10)
    ]
    job = DayClosingStream(spark, folder, [mart])
    job.on_batch(
        make_log_df(
            spark, *future_timestamp_events, *future_date_events, event(20, 20)
        ),
        0,
    )
    job.on_batch(make_log_df(spark, event(21, 21)), 1)
    assert mart.read().isEmpty()
    job.on_batch(
        make_log_df(spark, event(22, day="2026-03-18", at="2026-03-18 00:00:00")), 2
    )
    assert collect_metrics(mart.read()) == [("2026-03-15", "paid", 2, 20.0)]
    assert values(job.diverted.read(), "event_id") == list(range(10))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_watermark_close_on_ordered_stream_matches_daily_runs(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = queries.stream_watermark_close(spark, data_dir)
    summary_df = report_df.where("orders_count > 0").drop("diverted_events", "closed")
    assert_matches_sql(
        summary_df, get_query_sql(queries.stream_daily_summary), data_dir
    )
    late_count_sql = (
        "WITH $events SELECT count(*) AS diverted FROM events WHERE lag_days > 2"
    )
    assert_matches_sql(
        report_df.selectExpr("sum(diverted_events) AS diverted"),
        late_count_sql,
        data_dir,
    )
    assert set(values(report_df, "closed")) == {False, True}
