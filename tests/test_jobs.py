import pytest

from ordermart.plans.backfill import replay_requests, run_backfill
from ordermart.plans.order_state import OrderStateTable
from ordermart.plans.queries import run_history_replay
from ordermart.plans.refresh import choose_lookback, refresh_affected_days
from ordermart.plans.typed_log import TypedLog
from ordermart.reports.queries import run_window_days
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.marts import TableMart
from ordermart.sources.tables import read_log, read_table
from tests.comparison import assert_matches_sql
from tests.rows import (
    make_deliveries_df,
    event,
    collect_metrics,
    make_log_df,
    march_dates,
    make_typical_batch,
    values,
)

EXPECTED_METRICS = [("2026-03-14", "paid", 1, 150.0), ("2026-03-15", "paid", 3, 400.0)]


class FlakyMart(TableMart):
    failures = 0
    attempts = 0

    def apply(self, replacement):
        self.attempts += 1
        if self.attempts <= self.failures:
            raise OSError("storage is away")
        super().apply(replacement)


@pytest.fixture
def log(spark, tmp_path) -> EventLog:
    return EventLog(spark, str(tmp_path / "log"))


@pytest.fixture
def mart(spark, tmp_path) -> FlakyMart:
    return FlakyMart(spark, str(tmp_path / "mart"))


def test_rerunning_earlier_process_date_rolls_back_its_window(spark, mart):
    events_df = make_log_df(spark, *make_typical_batch("2026-03-16"))
    for process_date in march_dates(16, 15):
        run_backfill(events_df, [mart], process_date, process_date)
    assert collect_metrics(mart.read()) == [
        ("2026-03-15", "paid", 2, 200.0),
        ("2026-03-15", "pending", 1, 200.0),
    ]


def test_rejected_requests_are_reported_with_reason(spark, odd_dir, mart, caplog):
    rejected_df = replay_requests(
        read_log(spark, odd_dir), [mart], read_table(spark, odd_dir, "run_requests")
    )
    assert set(values(rejected_df, "refusal")) == {
        "negative_lookback",
        "unreadable_process_date",
    }
    assert "negative_lookback" in caplog.text


@pytest.mark.parametrize("query", [run_history_replay, run_window_days])
def test_all_rejected_requests_are_stored(spark, odd_dir, tmp_path, query):
    query(spark, odd_dir, refusals_path=str(tmp_path / "refusals"))
    rejected_sql = "WITH $request_days SELECT run_id FROM run_requests ANTI JOIN request_days USING (run_id)"
    stored_df = spark.read.parquet(str(tmp_path / "refusals")).where(
        "refusal IS NOT NULL"
    )
    assert stored_df.count() > 2
    assert_matches_sql(stored_df.select("run_id"), rejected_sql, odd_dir)


def test_refresh_recovers_affected_days_after_failure(spark, log, mart):
    log.append(make_deliveries_df(spark, event(1, day="2026-03-01")))
    assert refresh_affected_days(log, [mart]) == march_dates(1)

    batch_df = make_deliveries_df(
        spark,
        event(1, day="2026-03-02"),
        event(2, day="2026-03-03"),
        event(3, at="unknown"),
    )
    log.append(batch_df)
    mart.failures = mart.attempts + 1
    with pytest.raises(OSError, match="away"):
        refresh_affected_days(log, [mart])
    log.append(batch_df)

    assert refresh_affected_days(log, [mart]) == march_dates(3)
    assert refresh_affected_days(log, [mart]) == []
    assert values(mart.read(), "business_date") == march_dates(1, 3)


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([], 2),
        (["2026-03-15"] * 99 + ["2026-03-01"], 2),
        (["2026-03-15"] * 98 + ["2026-03-05", "2026-03-01"], 10),
        (["2026-03-15", "2020-01-01"], 30),
    ],
)
def test_chooses_shortest_lookback_covering_late_arrivals(spark, days, expected):
    events_df = make_log_df(
        spark, *(event(event_id, day=day) for event_id, day in enumerate(days))
    )
    assert choose_lookback(events_df, "2026-03-15") == expected


def test_order_state_merge_is_idempotent(spark, tmp_path):
    table = OrderStateTable(spark, str(tmp_path))
    table.merge(
        make_log_df(
            spark,
            event(1, order=1),
            event(2, order=2),
            event(3, order=3, day="2026-03-01"),
        )
    )
    batch_df = make_log_df(
        spark,
        event(4, order=1),
        event(5, order=2, at="2026-03-15 09:00:00"),
        event(6, order=4),
    )
    first, second = (
        values(table.read_with_actions(table.merge(batch_df)), "event_id", "action")
        for _ in range(2)
    )
    assert first == [(2, "kept"), (3, "kept"), (4, "updated"), (6, "inserted")]
    assert second == [(2, "kept"), (3, "kept"), (4, "kept"), (6, "kept")]


def test_uncommitted_merge_leaves_order_state_unchanged(spark, tmp_path):
    table = OrderStateTable(spark, str(tmp_path))
    for event_id in (1, 2):
        table.merge(make_log_df(spark, event(event_id)))
    max(tmp_path.glob("version=*/_SUCCESS")).unlink()
    assert values(table.read(), "event_id") == [1]


def test_quarantine_preserves_raw_values(spark, tmp_path):
    malformed_events = [event(2, day="15/03/2026"), event(3, at="unknown")]
    typed_log = TypedLog(spark, str(tmp_path))
    typed_log.rebuild(make_log_df(spark, event(1), *malformed_events))
    assert values(typed_log.read_quarantine()) == malformed_events
    assert [
        partition.name for partition in tmp_path.glob("events/business_date=*")
    ] == ["business_date=2026-03-15"]
