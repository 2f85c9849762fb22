"""Input tables with edge cases, malformed values and data skew that still conform to their schemas.

All data is synthetic, including the deliberately corrupted text. One order accounts for a third of the log, one
customer for most of the orders, and half of the deliveries share one event id or are duplicates of one row.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.schema import EVENT_COLUMNS
from ordermart.sources.tables import TABLE_SCHEMAS, table_path

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "*",
        "null",
        "paid ",
        " Paid",
        "PAID",
        "paid\u00a0",
        "\tpaid",
        "pending ",
        "#x",
        "it's",
        "\ufeffx",
    ],
    *[
        'a,"b"',
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\u00e9",
        "e\u0301",
        "\u00c9",
        "\uffee",
        "\U0001f4e6",
    ],
    "long " * 400,
]
UNPARSEABLE_DATES = [
    *[
        "",
        "  ",
        "n/a",
        "2026-3-15",
        "2026-02-30",
        "2026-02-29",
        "0000-01-01",
        "15/03/2026",
        "20260315",
        "2026-03",
    ],
    *[
        "2026-03-15 ",
        " 2026-03-15",
        "2026-03-15\n",
        "2026-03-15T00:00:00",
        "+2026-03-15",
        "\uff12026-03-15",
    ],
]
EXTREME_DATES = [
    "0001-01-01",
    "1582-10-10",
    "1969-12-31",
    "2024-02-29",
    "2062-03-01",
    "9999-12-31",
]
UNPARSEABLE_TIMESTAMPS = [
    *[
        "",
        "unknown",
        "1773561600",
        "2026-03-15",
        "2026-03-15 10:00",
        "2026-03-15 24:00:00",
        "2026-03-15 23:59:60",
    ],
    *[
        "2026-02-29 10:00:00",
        "2026-03-15 10:00:00.",
        "2026-03-15 10:00:00.1234567",
        "2026-03-15t10:00:00",
    ],
    *[
        "2026-03-15 10:00:00+18:01",
        "2026-03-15 10:00:00+0100",
        "2026-03-15 10:00:00 UTC",
        "2026-03-15 10:00:00\n",
    ],
]
BOUNDARY_TIMESTAMPS = [
    *[
        "2026-03-16 23:59:59.999999",
        "2026-03-17 00:00:00",
        "2026-03-17T05:29:59+05:30",
        "2026-03-16 21:00:00-03:00",
    ],
    *[
        "2026-03-16T23:45:00-00:30",
        "2026-03-17 17:59:59.5+18:00",
        "2026-03-08 02:30:00",
        "2025-11-02 01:30:00Z",
    ],
    *[
        "1969-12-31 23:59:59.25",
        "1970-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2062-03-01 10:00:00",
    ],
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    1.005,
    -1.005,
    0.004999,
    0.3,
    0.1 + 0.2,
    -25.0,
    1e-6,
    123456789.125,
]
STATUSES = ["pending", "pending", "paid", "paid", "failed", "refunded"]
# Intervals between an order's events, at and around every threshold used by a report or a stream.
STEP_SECONDS = [
    0,
    0,
    0.000001,
    120,
    600,
    600,
    600.000001,
    1800,
    3600,
    3601,
    86400,
    172800,
    172800.000001,
    400000,
]


def _generate_typical_orders(random: Random) -> list[list]:
    def maybe_replace(default, edge_cases: list, probability: float = 0.04):
        return random.choice(edge_cases) if random.random() < probability else default

    events = []
    for _ in range(900):
        order = random.randrange(800)
        customer = random.randrange(2, 90)
        amount = random.choice([9.9, 20.0, 35.5, 900.0])
        day = date(2026, 3, 19) - timedelta(
            days=random.choice([random.randrange(7), random.randrange(55)])
        )
        arrival = datetime.combine(day, datetime.min.time()) + timedelta(
            minutes=30 * random.randrange(-5, 70)
        )
        for _ in range(random.choice([1, 1, 2, 3, 6])):
            status = maybe_replace(random.choice(STATUSES), EDGE_CASE_STRINGS, 0.08)
            date_str = maybe_replace(
                maybe_replace(str(day), UNPARSEABLE_DATES), EXTREME_DATES, 0.02
            )
            timestamp_str = maybe_replace(
                maybe_replace(str(arrival), UNPARSEABLE_TIMESTAMPS), BOUNDARY_TIMESTAMPS
            )
            source = maybe_replace(
                f"{random.choice(['web', 'app'])}_{arrival:%m%d}", EDGE_CASE_STRINGS
            )
            payload = [
                maybe_replace(customer, range(2, 400)),
                status,
                maybe_replace(amount, EDGE_CASE_AMOUNTS, 0.1),
            ]
            if day != date(2026, 2, 17):
                events.append([order, *payload, date_str, timestamp_str, source])
            arrival += timedelta(seconds=random.choice(STEP_SECONDS))
    return events


def _generate_hot_key_events(random: Random) -> list[list]:
    events, start = [], datetime(2026, 3, 15, 8)
    arrival = start
    for _ in range(2600):
        arrival += timedelta(seconds=random.choice([0, 0, 0, 0, 5, 601]))
        timestamp = start if random.random() < 0.3 else arrival
        status = random.choice(["pending"] * 4 + ["paid", "failed"])
        events.append(
            [
                2**40,
                random.choice([1, 1, 1, 500]),
                status,
                10.0,
                "2026-03-15",
                str(timestamp),
                "web_loop",
            ]
        )
    arrival = start
    for order in range(10_000, 11_300):
        arrival += timedelta(
            seconds=random.choice([0] * 20 + [1] * 20 + [120, 120.000001])
        )
        paid_at = arrival + timedelta(seconds=random.randrange(50))
        events.append(
            [order, 1, "pending", 9.99, "2026-03-15", str(arrival), "web_guest"]
        )
        events.append(
            [
                order,
                1,
                "paid",
                random.choice([9.99] * 40 + [99.9, 99.91]),
                "2026-03-15",
                str(paid_at),
                "app",
            ]
        )
    return events


def _generate_edge_case_events() -> list[list]:
    customer_chain = [
        [
            20_000 + edge,
            1000 + (edge + endpoint) * 37 % 61,
            "paid",
            5.0,
            "2026-03-10",
            "unknown",
            "merge",
        ]
        for edge in range(60)
        for endpoint in (0, 1)
    ]
    pre_epoch = [
        [-7, -7, "pending", 1.0, "1969-07-20", f"1969-07-20 20:1{minute}:00", "old"]
        for minute in range(4)
    ]
    return [*customer_chain, *pre_epoch]


def _generate_log(random: Random) -> list[tuple]:
    events = [
        *_generate_typical_orders(random),
        *_generate_hot_key_events(random),
        *_generate_edge_case_events(),
    ]
    random.shuffle(events)
    ids = [-(2**63), 2**63 - 1, *range(2**33, 2**33 + 3 * len(events), 3)]
    return [(event_id, *event) for event_id, event in zip(ids, events, strict=False)]


def _generate_deliveries(random: Random, log: list[tuple]) -> list[tuple]:
    new_events = _generate_typical_orders(random)
    incoming = [(random.randrange(1500), *event) for event in new_events]
    incoming += [(7, *random.choice(new_events[:3])) for _ in range(1400)]
    incoming += random.sample(log, 200) + [
        (random.choice(log)[0], *random.choice(new_events)) for _ in range(100)
    ]
    random.shuffle(incoming)
    rows = [
        (seq, *(None if random.random() < 0.02 else value for value in row))
        for seq, row in enumerate(incoming)
    ]
    return rows + random.sample(rows, 150) + rows[:1] * 1200


def _format_csv_record(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_staging_lines(random: Random) -> list[tuple]:
    rest = "2026-03-15,2026-03-15 10:00:00,web"
    amounts = ["", "5.", ".5", "1e2", "-1.5E-2", "1e999", "NaN", "5d", '"5,0"']
    edge_case_lines = [
        *[
            "",
            ",,,,,,,",
            ",".join(EVENT_COLUMNS),
            "1,2,3,paid,5",
            f"1,2,3,paid,5,{rest},",
            f'1,2,3,"paid,5,{rest}',
        ],
        *[
            f'1,2,3,pa"id,5,{rest}',
            f'1,2,3,"paid"x,5,{rest}',
            f"1,2,3,pa\nid,5,{rest}",
            "1,2,3,,5,2026-03-15,,",
        ],
        *(
            f"{event_id},2,3,paid,5,{rest}"
            for event_id in ["+1", " 1", "1.0", "-007", 2**63 - 1, 2**63, "1L"]
        ),
        *(f"1,4,3,paid,{amount},{rest}" for amount in amounts),
    ]
    events = [
        (random.randrange(900), *event) for event in _generate_typical_orders(random)
    ]
    rows = []
    for day, size in [
        (2, 0),
        (13, 900),
        (14, 900),
        (15, 0),
        (16, 1500),
        (17, 900),
        (19, 900),
    ]:
        for part in ("a", "b"):
            quoting = csv.QUOTE_ALL if part == "b" else csv.QUOTE_MINIMAL
            records = [
                _format_csv_record(event, quoting)
                for event in random.sample(events, size // 2)
            ]
            lines = [
                ",".join(EVENT_COLUMNS),
                *records,
                *(edge_case_lines if size else []),
            ]
            rows += [
                (f"{day}/{part}.csv", line_no, date(2026, 3, day), line)
                for line_no, line in enumerate(lines, 1)
            ]
    return rows


def _generate_messages(random: Random) -> list[tuple]:
    event_rows = [
        (random.randrange(900), *event) for event in _generate_typical_orders(random)
    ]
    events = [dict(zip(EVENT_COLUMNS, event, strict=True)) for event in event_rows]
    field_names = [*EVENT_COLUMNS, "Status", "a.b", ""]
    valid = json.dumps(events[0])
    edge_cases = [
        None,
        "5",
        5,
        5.0,
        1e30,
        2**63 - 1,
        2**63,
        -(2**63),
        True,
        [],
        {"status": "paid"},
    ]
    payloads = [
        *(
            json.dumps(
                event,
                indent=random.choice([None, 2]),
                ensure_ascii=random.random() < 0.5,
            )
            for event in events
        ),
        *(
            json.dumps(events[1] | {name: value})
            for name in field_names
            for value in edge_cases
        ),
        *(
            json.dumps({key: value for key, value in events[2].items() if key != name})
            for name in EVENT_COLUMNS
        ),
        *[
            None,
            "",
            " ",
            "null",
            "5",
            "ping",
            "{}",
            json.dumps(valid),
            valid[:-1],
            f"[{valid}]",
            f" \n{valid}\t",
        ],
        *[
            f"{valid} x",
            valid + valid,
            f"{valid},{valid}",
            f"{valid}]",
            f"{valid},1]",
            valid.replace('"', "'"),
        ],
    ]
    random.shuffle(payloads)
    rows = [
        (n, datetime(2026, 3, 7) + timedelta(minutes=2 * n), payload)
        for n, payload in enumerate(payloads)
    ]
    return rows + random.sample(rows, 100)


def _generate_stored_summary(random: Random) -> list[tuple]:
    days = [
        date(2026, 2, 14) + timedelta(days=offset)
        for offset in range(35)
        if offset % 9 != 8
    ]
    ingestion_times = [
        None,
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 1, 1, 2, 3, 450000),
    ]
    rows = []
    for day in days:
        for status in ["paid", "gone", *random.sample(EDGE_CASE_STRINGS, 4)]:
            metrics = (
                random.randint(1, 3),
                random.randint(1, 2),
                random.choice([0.0, 20.0, -0.5, 19.95, 12345678.9]),
            )
            metadata = (
                day + timedelta(days=random.randrange(4)),
                datetime(2026, 3, 20, 0, 5, 0, random.choice([0, 7])),
            )
            rows.append(
                (day, status, *metrics, random.choice(ingestion_times), *metadata)
            )
    return rows


def _generate_run_requests(random: Random) -> list[tuple]:
    overrides = [None] * 12 + [
        "2026-02-18",
        "2026-03-15",
        "2026-03-30",
        "2025-12-31",
        "",
        "2026-3-5",
        "2026-02-30",
    ]
    rows = []
    for run_id in random.sample(range(100), 40):
        offset = timedelta(days=random.randrange(20))
        lookback = random.choice([None, None, -1, 0, 1, 5])
        triggered_at = datetime(2026, 3, 1) + offset
        logical_date = date(2026, 2, 28) + offset
        rows.append(
            (
                run_id,
                triggered_at,
                "manual",
                logical_date,
                random.choice(overrides),
                lookback,
            )
        )
    return rows


def build_tables(seed: int = 1) -> dict[str, list[tuple]]:
    random = Random(seed)
    log = _generate_log(random)
    return {
        "orders_raw": log,
        "order_deliveries": _generate_deliveries(random, log),
        "staging_lines": _generate_staging_lines(random),
        "order_messages": _generate_messages(random),
        "stored_summary": _generate_stored_summary(random),
        "run_requests": _generate_run_requests(random),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
