"""Test change data capture (CDC) against applying the changes sequentially in plain Python."""

from random import Random

import pytest

from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.summary import summarise_orders
from ordermart.plans.change_capture import CapturedEvents, apply_changes
from ordermart.plans.refresh import refresh_all
from ordermart.schema import EVENT_SCHEMA, RUN_METADATA_COLUMNS
from ordermart.sinks.marts import TableMart
from ordermart.workspace import create_local_dataframe
from tests.rows import event, collect_metrics, make_log_df, march_dates, values


@pytest.fixture
def mart(spark, tmp_path) -> TableMart:
    return TableMart(spark, str(tmp_path / "mart"))


@pytest.fixture
def events(spark, tmp_path, mart) -> CapturedEvents:
    snapshot_df = make_log_df(
        spark, event(1, status="pending"), event(2), event(3, day="2026-03-01")
    )
    snapshot_df.write.parquet(str(tmp_path / "snapshot"))
    refresh_all(snapshot_df, [mart])
    return CapturedEvents(spark, str(tmp_path / "events"), str(tmp_path / "snapshot"))


def make_changes_df(spark, *rows: tuple):
    return create_local_dataframe(
        spark, rows, f"position bigint, operation string, {EVENT_SCHEMA.toDDL()}"
    )


def test_retry_of_interrupted_delete_restates_mart_from_previous_event(
    spark, events, mart, tmp_path
):
    deletion = (1, "delete", 2, *[None] * 7)
    events.apply(make_changes_df(spark, deletion))
    invalid = [
        (2, "update", *event(None)),
        (3, "insert", *event(4, amount=None)),
        (4, None, *event(5)),
    ]
    reopened = CapturedEvents(spark, events.root.path)
    report = apply_changes(
        make_changes_df(spark, deletion, *invalid),
        reopened,
        [mart],
        str(tmp_path / "rejects"),
    )
    assert (report.rejected_changes, report.restated_days) == (3, march_dates(15))
    assert collect_metrics(mart.read()) == [
        ("2026-03-01", "paid", 1, 10.0),
        ("2026-03-15", "pending", 1, 10.0),
    ]


def test_apply_changes_is_idempotent_and_order_independent(
    spark, events, mart, tmp_path
):
    random = Random(3)
    days = ["2026-03-01", "2026-03-14", "2026-03-15", "n/a"]
    changes = []
    for position, operation in enumerate(
        random.choices(["insert", "update", "delete"], k=45)
    ):
        fields = event(
            random.randint(1, 12),
            random.randint(1, 3),
            random.choice("ab"),
            random.choice(days),
        )
        changes.append((position, operation, *fields))
    expected = {row[0]: row for row in values(events.read())}
    expected |= {
        fields[0]: None if operation == "delete" else tuple(fields)
        for _, operation, *fields in changes
    }
    for batch in (changes[:15], changes[30:], changes[10:35]):
        apply_changes(
            make_changes_df(spark, *batch), events, [mart], str(tmp_path / "rejects")
        )
    active_rows = sorted(filter(None, expected.values()))
    assert values(events.read()) == active_rows
    assert values(mart.read().drop(*RUN_METADATA_COLUMNS)) == values(
        summarise_orders(parse_valid_events(make_log_df(spark, *active_rows)))
    )
