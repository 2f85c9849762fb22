from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from ordermart.files import Location
from ordermart.operators.id_ranges import RANGE_BITS, RANGES, in_spans
from ordermart.operators.ingest import already_logged
from ordermart.operators.summary import summarise_window
from ordermart.plans.compaction import COMPACTED_SCHEMA, compact_log
from ordermart.sinks.event_log import EventLog
from ordermart.sources.tables import read_log, read_table, table_path
from ordermart.window import RunWindow, get_scheduled_time
from tests.comparison import assert_matches_sql, assert_same_table
from tests.rows import make_deliveries_df, event, make_log_df, march_dates, values


@pytest.fixture
def log(spark, tmp_path) -> EventLog:
    return EventLog(spark, str(tmp_path / "log"))


def test_missing_log_reads_as_empty_and_is_created_on_first_append(spark, log):
    assert log.read().count() == 0
    log.append(make_deliveries_df(spark, event(1, status=" Paid ", day="n/a", at="")))
    assert values(log.read()) == [event(1, status=" Paid ", day="n/a", at="")]


def test_append_keeps_first_complete_delivery_and_never_overwrites_events(spark, log):
    log.append(make_deliveries_df(spark, event(1)))
    duplicate_id_events = [event(2, amount=amount) for amount in (None, 2.0, 1.0)]
    batch_df = make_deliveries_df(
        spark, event(1, day="2020-01-01"), *duplicate_id_events, event(None)
    )
    for _ in range(2):
        log.append(batch_df)
        assert values(log.read()) == [event(1), event(2, amount=2.0)]


def test_batch_without_delivery_seq_is_ranked_by_ingestion_time(spark, log):
    log.append(
        make_log_df(spark, event(1, at="2026-03-15 11:00:00"), event(1, order=9))
    )
    assert values(log.read()) == [event(1, order=9)]


def test_append_casts_deliveries_to_log_schema(spark, log):
    typed_columns = {
        "event_id": expr("int(event_id)"),
        "business_date": expr("date(business_date)"),
        "ingested_at": expr("timestamp(ingested_at || 'Z')"),
    }
    log.append(make_deliveries_df(spark, event(1)).withColumns(typed_columns))
    assert values(log.read()) == [event(1)]


def test_adopt_raises_if_log_exists(spark, log, odd_dir):
    log.append(make_deliveries_df(spark, event(1)))
    with pytest.raises(ValueError, match="already"):
        log.adopt(table_path(odd_dir, "orders_raw"))


@pytest.mark.parametrize("max_broadcast_ids", [0, 1000])
def test_already_logged_matches_sql_above_broadcast_threshold(
    spark, odd_dir, max_broadcast_ids
):
    events_df = read_log(spark, odd_dir)
    deliveries_df = read_table(spark, odd_dir, "order_deliveries")
    expected_sql = "SELECT * FROM orders_raw WHERE event_id IN (SELECT event_id FROM order_deliveries)"
    assert_matches_sql(
        already_logged(events_df, deliveries_df, max_broadcast_ids),
        expected_sql,
        odd_dir,
    )


def test_append_prunes_loads_by_id_range(spark, log):
    old_id, middle_id, recent_id, new_id = (
        index << RANGE_BITS for index in (-3, 5, 9, 9 + RANGES)
    )
    for first_id in (old_id, middle_id, recent_id):
        log.append(make_deliveries_df(spark, event(first_id), event(first_id + 2)))
    # Corrupt these files so that the append fails if it opens them.
    for file in (
        file for load in log.loads()[1:] for file in Path(load.path).rglob("*.parquet")
    ):
        file.write_bytes(b"not parquet")
    log.append(
        make_deliveries_df(
            spark, event(old_id), event(old_id + 1), event(middle_id + 3), event(new_id)
        )
    )
    assert values(log.read_loads(log.loads()[-1:]), "event_id") == [
        old_id + 1,
        middle_id + 3,
        new_id,
    ]


def test_filter_with_many_spans_covers_all_spans_and_excludes_wide_gaps(spark):
    spans = [*((start, start + 1) for start in range(0, 500, 5)), (3, 12), (900, 901)]
    matched_ids = set(
        values(spark.range(1000).toDF("event_id").where(in_spans(spans)), "event_id")
    )
    assert matched_ids >= {
        event_id for min_id, max_id in spans for event_id in range(min_id, max_id + 1)
    }
    assert matched_ids.isdisjoint(range(500, 900))


def test_uncommitted_load_is_ignored_and_retry_adds_no_duplicates(spark, log):
    log.append(make_deliveries_df(spark, event(1)))
    log.append(make_deliveries_df(spark, event(2)))
    Path(log.loads()[-1].path, "_SUCCESS").unlink()
    assert values(log.read(), "event_id") == [1]
    log.append(make_deliveries_df(spark, event(2)))
    assert values(log.read(), "event_id") == [1, 2]


def test_reset_clears_all_days_and_ids(spark, log):
    log.reset(make_deliveries_df(spark, event(1), event(2, day="2026-01-01")))
    log.reset(make_deliveries_df(spark, event(1, status="failed")))
    assert values(log.read()) == [event(1, status="failed")]


def test_only_high_volume_days_get_partitions_and_reads_prune_by_day(spark, tmp_path):
    log = EventLog(spark, str(tmp_path), min_events_per_day_folder=2)
    days = [
        "2026-03-01",
        "2026-03-01",
        "2026-03-15",
        "2026-03-15",
        "2026-03-14",
        "2026-03-02",
        "n/a",
        "n/a",
    ]
    log.append(
        make_deliveries_df(
            spark, *(event(event_id, day=day) for event_id, day in enumerate(days))
        )
    )
    assert log.read().count() == len(days)
    assert sorted(partition.name for partition in tmp_path.rglob("day=2*")) == [
        "day=2026-03-01",
        "day=2026-03-15",
    ]
    # Corrupt this partition so that the read fails unless it is pruned.
    for file in tmp_path.rglob("day=2026-03-01/*.parquet"):
        file.write_bytes(b"not parquet")
    assert values(log.read(march_dates(14, 15, 16)), "event_id") == [2, 3, 4]


def test_compaction_preserves_run_summaries(spark, log, odd_dir):
    log.adopt(table_path(odd_dir, "orders_raw"))
    compact_log(log)
    for process_date in march_dates(14, 16):
        run_args = (
            RunWindow.ending(process_date, 30),
            get_scheduled_time(process_date),
        )
        before, after = (
            summarise_window(df, *run_args).toArrow()
            for df in (read_log(spark, odd_dir), log.read())
        )
        assert_same_table(after, before)


def test_repeated_compaction_preserves_known_ids(spark, log):
    for batch_ids in ([1, 2], [1, 3], [1, 2, 3]):
        log.append(make_deliveries_df(spark, *map(event, batch_ids)))
        compact_log(log)
    assert values(log.read(schema=COMPACTED_SCHEMA), "event_id", "absorbed") == [(3, 2)]
    assert values(log.known_ids(), "event_id") == [1, 2, 3]


def test_compacted_load_is_unacknowledged_only_for_lagging_consumers(spark, log):
    log.append(make_deliveries_df(spark, event(1)))
    log.acknowledge(log.loads(), "behind")
    log.append(make_deliveries_df(spark, event(2)))
    log.acknowledge(log.loads(), "current")
    compact_log(log)
    assert log.unacknowledged_loads("current") == []
    assert log.unacknowledged_loads("behind") == log.loads()


def test_interrupted_compaction_loses_no_events(spark, log, monkeypatch):
    def fail_on_generation_commit(location: Location) -> None:
        if location.name.startswith("generation="):
            raise OSError("stopped")

    log.append(make_deliveries_df(spark, event(1), event(2)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "mark_complete", fail_on_generation_commit)
        compact_log(log)
    assert values(log.read(), "event_id") == [1, 2]
    compact_log(log)
    assert values(log.read(), "event_id") == [2]
