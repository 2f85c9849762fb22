import csv
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from ordermart.files import Location
from ordermart.operators.constraints import ConstraintViolation
from ordermart.schema import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from ordermart.sinks.lock import FolderLock, LeaseLost, Lock, LockHeld, exclusive
from ordermart.sinks.marts import (
    CsvMart,
    DatabaseMart,
    ParquetMart,
    Replacement,
    TableMart,
    publish,
)
from ordermart.sources.database import Database, get_embedded_database
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.rows import march_dates, make_mart_row, make_summary_df, values


@pytest.fixture
def database_mart(spark) -> DatabaseMart:
    return DatabaseMart(get_embedded_database(spark), f"mart_{uuid4().hex[:8]}")


@pytest.fixture(params=[ParquetMart, TableMart, CsvMart, DatabaseMart])
def mart(request, spark, tmp_path):
    if request.param is DatabaseMart:
        return request.getfixturevalue("database_mart")
    return request.param(spark, str(tmp_path / "mart"))


def test_new_mart_is_empty_and_round_trips_edge_case_strings(spark, mart):
    assert mart.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in SUMMARY_SCHEMA
    ]
    assert mart.read().count() == 0
    rows = [
        make_mart_row(15, status, 12345678901.25, datetime(2026, 3, 8, 2, 30, 0, 120))
        for status in ["paid", *EDGE_CASE_STRINGS]
    ]
    publish(make_summary_df(spark, *rows), march_dates(15), [mart])
    assert values(mart.read()) == sorted(rows)
    assert mart.read().where("status = 'paid'").count() == 1


def test_publish_overwrites_by_business_date(spark, mart):
    publish(
        make_summary_df(spark, *(make_mart_row(day, "old") for day in range(12, 18))),
        None,
        [mart],
    )
    publish(
        make_summary_df(spark, make_mart_row(15, "new")),
        march_dates(13, 15, 16),
        [mart],
    )
    assert values(mart.read(), "day(business_date)", "status") == [
        (12, "old"),
        (14, "old"),
        (15, "new"),
        (17, "old"),
    ]
    publish(make_summary_df(spark), march_dates(14, 15, 16), [mart])
    assert values(mart.read(), "day(business_date)") == [12, 17]
    publish(make_summary_df(spark, make_mart_row(1)), None, [mart])
    assert values(mart.read()) == [make_mart_row(1)]


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        ([make_mart_row(15, status=None)], "required"),
        ([make_mart_row(15, total=None)], "required"),
        ([make_mart_row(15), make_mart_row(15, total=1.0)], "repeat"),
        ([make_mart_row(15), make_mart_row(16)], "outside"),
    ],
)
def test_invalid_summary_is_rejected_before_any_write(spark, tmp_path, rows, fault):
    with pytest.raises(ConstraintViolation, match=fault):
        publish(
            make_summary_df(spark, *rows),
            march_dates(15),
            [CsvMart(spark, str(tmp_path / "mart"))],
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_parquet_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    def get_other_partition_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("mart/business_date=2026-03-01/*.parquet")
        }

    mart = ParquetMart(spark, str(tmp_path / "mart"))
    publish(
        make_summary_df(spark, make_mart_row(1), make_mart_row(14), make_mart_row(15)),
        None,
        [mart],
    )
    mtimes_before = get_other_partition_mtimes()
    publish(
        make_summary_df(spark, make_mart_row(15, "new")), march_dates(14, 15), [mart]
    )
    assert mtimes_before and get_other_partition_mtimes() == mtimes_before
    assert values(spark.read.parquet(mart.name), "day(business_date)") == [1, 15]


def test_csv_mart_writes_one_sorted_standard_csv_file(spark, tmp_path):
    mart = CsvMart(spark, str(tmp_path / "mart"))
    publish(
        make_summary_df(spark, make_mart_row(16), make_mart_row(14, 'a,"b"', 150.0)),
        None,
        [mart],
    )
    publish(
        make_summary_df(
            spark, make_mart_row(15, "", 19.95, datetime(2026, 3, 15, 1, 2, 3, 400))
        ),
        march_dates(15),
        [mart],
    )
    (csv_path,) = (tmp_path / "mart").glob("*.csv")
    assert csv_path.name == "part-00000.csv"
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert tuple(header) == SUMMARY_COLUMNS
    assert [record[:6] for record in records] == [
        ["2026-03-14", 'a,"b"', "1", "1", "150.0", ""],
        ["2026-03-15", "", "1", "1", "19.95", "2026-03-15 01:02:03.000400"],
        ["2026-03-16", "paid", "1", "1", "5.0", ""],
    ]


def test_uncommitted_version_is_never_visible(spark, tmp_path):
    mart = TableMart(spark, str(tmp_path / "mart"))
    publish(make_summary_df(spark, make_mart_row(1)), None, [mart])
    publish(make_summary_df(spark, make_mart_row(2)), march_dates(2), [mart])
    Path(mart.current_path(), "_SUCCESS").unlink()
    publish(make_summary_df(spark, make_mart_row(3)), march_dates(3), [mart])
    assert values(mart.read(), "day(business_date)") == [1, 3]


def test_failed_insert_rolls_back_delete(spark, database_mart):
    publish(make_summary_df(spark, make_mart_row(15)), None, [database_mart])
    invalid_replacement = Replacement(
        make_summary_df(spark, make_mart_row(15, total=None)),
        march_dates(15),
        dict.fromkeys(march_dates(15), 1),
    )
    with pytest.raises(Py4JJavaError, match="NULL"):
        database_mart.apply(invalid_replacement)
    assert values(database_mart.read()) == [make_mart_row(15)]
    tables = values(database_mart.database.read("SYS.SYSTABLES"), "lower(tablename)")
    assert [
        name.removeprefix(database_mart.name)
        for name in tables
        if database_mart.name in name
    ] == ["", "_lock"]


def test_database_constraint_rejects_duplicate_key(spark, database_mart):
    invalid_replacement = Replacement(
        make_summary_df(spark, make_mart_row(15), make_mart_row(15)),
        march_dates(15),
        dict.fromkeys(march_dates(15), 2),
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database_mart.apply(invalid_replacement)
    assert database_mart.read().isEmpty()


def test_rows_staged_twice_by_task_retry_are_published_once(
    spark, database_mart, monkeypatch
):
    original_write = Database.write
    pending_retries = [1]

    def write_with_simulated_retry(database, df, table, mode="error", **options):
        df = (
            df.union(df)
            if mode == "append" and pending_retries and pending_retries.pop()
            else df
        )
        original_write(database, df, table, mode, **options)

    monkeypatch.setattr(Database, "write", write_with_simulated_retry)
    publish(make_summary_df(spark, make_mart_row(15)), march_dates(15), [database_mart])
    assert not pending_retries
    assert values(database_mart.read()) == [make_mart_row(15)]


def acquire_lock_in_another_thread(lock: Lock, lease_seconds: float = 60) -> None:
    def acquire_and_release() -> None:
        with exclusive(lock, lease_seconds=lease_seconds):
            pass

    with ThreadPoolExecutor() as pool:
        pool.submit(acquire_and_release).result()


def test_lock_is_exclusive_and_released_on_failure(spark, tmp_path):
    lock = FolderLock(Location(spark, str(tmp_path)))
    with pytest.raises(LockHeld), exclusive(lock), exclusive(lock):
        acquire_lock_in_another_thread(lock)
    acquire_lock_in_another_thread(lock)


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path):
    lock = FolderLock(Location(spark, str(tmp_path)))
    stale_lock_file = tmp_path / "dead"
    stale_lock_file.touch()
    os.utime(stale_lock_file, (0, 0))
    with exclusive(lock, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(LockHeld):
            acquire_lock_in_another_thread(lock, lease_seconds=2)


def test_database_mart_lock_is_exclusive_across_sessions(spark, database_mart):
    other_session_mart = DatabaseMart(
        get_embedded_database(spark.newSession()), database_mart.name.upper()
    )
    with pytest.raises(LockHeld), exclusive(database_mart.lock):
        assert database_mart.database.read(f"{database_mart.name}_lock").count() == 1
        acquire_lock_in_another_thread(other_session_mart.lock)
    acquire_lock_in_another_thread(other_session_mart.lock)


def test_run_that_lost_its_lease_cannot_commit(spark, mart, monkeypatch):
    publish(make_summary_df(spark, make_mart_row(15)), None, [mart])
    with exclusive(mart.lock, lease_seconds=1):
        with monkeypatch.context() as heartbeat_patch:
            heartbeat_patch.setattr(type(mart.lock), "touch", lambda lock, token: None)
            time.sleep(1.2)
            acquire_lock_in_another_thread(mart.lock, lease_seconds=1)
        with pytest.raises(LeaseLost):
            publish(
                make_summary_df(spark, make_mart_row(15, "stale")),
                march_dates(15),
                [mart],
            )
    assert values(mart.read()) == [make_mart_row(15)]
