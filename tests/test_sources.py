import csv
import json
from datetime import datetime
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import spark_partition_id
from ordermart.reports.quality import profile_payload_fields
from ordermart.schema import EVENT_COLUMNS, MESSAGE_SCHEMA
from ordermart.sources import database
from ordermart.sources.csv_files import assemble_records
from ordermart.sources.database import copy_events, get_embedded_database, read_window
from ordermart.sources.messages import validate_messages
from ordermart.sources.queries import message_schema_validation, relational_scan
from ordermart.window import RunWindow
from ordermart.workspace import create_local_dataframe
from tests.rows import event, make_log_df, make_typical_batch, values


def read_csv_files(directory: str) -> list[list[list[str]]]:
    rows_per_file = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows_per_file.append(list(csv.reader(csv_file)))
    return rows_per_file


def test_truncated_record_closed_by_later_quote_parses_as_multiline_csv():
    lines = [
        b'1,1,1,paid,1.0,day,time,"cut',
        b'2,1,1,"',
        b'starts with a line break",1.0,day,time,web',
    ]
    assert list(assemble_records(lines)) == [(0, b"\n".join(lines[:2])), (2, lines[2])]


def test_jdbc_read_skips_oversized_dates_and_avoids_skew_from_outlier_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(database, "ROWS_PER_FETCH", 300)
    source_db = get_embedded_database(spark)
    table = f"events_{uuid4().hex[:8]}"
    padding = "x" * 40_000
    valid_events = [
        *(event(4 * i) for i in range(1009)),
        event(-(2**63)),
        event(2**62, status=padding),
    ]
    malformed_events = [
        event(1, day=f"2026-03-15{padding}"),
        event(2, day=""),
        event(3, at=padding),
    ]
    copy_events(make_log_df(spark, *valid_events, *malformed_events), source_db, table)
    events_df = read_window(source_db, table, RunWindow.ending("2026-03-16"))
    assert values(events_df, "event_id", "status") == sorted(
        (row[0], row[3]) for row in valid_events
    )
    assert max(values(events_df.groupBy(spark_partition_id()).count(), "count")) < 300


def test_reads_externally_created_database_table(spark):
    source_db = get_embedded_database(spark)
    table = f"events_{uuid4().hex[:8]}"
    source_db.run_transaction(
        [
            f"""CREATE TABLE {table} (note INT, event_id INT, order_id INT, customer_id INT, status VARCHAR(9),
                amount DOUBLE, business_date VARCHAR(10), ingested_at VARCHAR(30), source_file VARCHAR(9))""",
            *(
                f"INSERT INTO {table} VALUES {(0, *row)}"
                for row in make_typical_batch("2026-03-16")
            ),
        ]
    )
    assert values(
        read_window(source_db, table, RunWindow.ending("2026-03-15")), "order_id"
    ) == [1001, 1001, 1002, 1003]


def test_invalid_messages_are_quarantined_with_their_payload(spark, odd_dir, tmp_path):
    path = str(tmp_path / "quarantine")
    invalid_df = message_schema_validation(spark, odd_dir, path).where(
        "verdict <> 'valid'"
    )
    quarantine_df = spark.read.parquet(path)
    assert values(quarantine_df, "message_id", "verdict") == values(
        invalid_df, "message_id", "verdict"
    )
    assert values(quarantine_df.where("payload = 'ping'"), "verdict") == ["not_object"]


def test_validation_does_not_raise_on_pathological_payloads(spark):
    base_payload = json.dumps(dict(zip(EVENT_COLUMNS, event(1), strict=True)))
    amounts = [
        "0." + "0" * 37 + "1",
        "1" + "0" * 37 + ".0",
        "9" * 60,
        "-0.0",
        "0.1000000000000000055511",
        "1E+2",
    ]
    # Synthetic adversarial inputs: deep nesting, a lone surrogate, control characters and a very long number.
    extra_values = [
        "[" * 900 + "]" * 900,
        r'"\ud800"',
        '[1, 0.5, "x", {"a": 1e400}, null]',
    ]
    invalid_payloads = [
        "[" * 100_000,
        "\0",
        base_payload.replace("paid", "pa\nid"),
        "9" * 5000,
    ]
    valid_payloads = [
        *(base_payload.replace("10.0", amount) for amount in amounts),
        *(f'{base_payload[:-1]}, "x": {value}}}' for value in extra_values),
    ]
    rows = [
        (i, datetime(2026, 3, 15), payload)
        for i, payload in enumerate(valid_payloads + invalid_payloads)
    ]
    messages_df = create_local_dataframe(spark, rows, MESSAGE_SCHEMA)
    results = [
        row[1:]
        for row in values(
            validate_messages(messages_df), "message_id", "verdict", "amount"
        )
    ]
    assert results == [
        *(("valid", float(amount)) for amount in amounts + [10] * 3),
        *[("not_object", None)] * 4,
    ]
    assert values(
        profile_payload_fields(messages_df).where("field_name = 'x'"), "json_type"
    ) == ["array", "string"]
