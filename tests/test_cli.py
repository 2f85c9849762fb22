import pytest

from ordermart.cli import main
from ordermart.schema import EVENT_COLUMNS, SUMMARY_COLUMNS
from ordermart.sources.database import copy_events, get_embedded_database
from ordermart.sources.tables import table_path
from tests.rows import make_deliveries_df, make_log_df, make_typical_batch


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns the captured stdout."""
    make_deliveries_df(spark, *make_typical_batch("2026-03-16")).write.parquet(
        str(tmp_path / "batch")
    )

    def run(command_line: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return capsys.readouterr().out

    return run


def test_individual_steps_produce_same_mart_as_full_run(command):
    date_option = "--process-date 2026-03-16"
    output = command(
        f"run --log @log --deliveries @batch --staging @staging --table-mart @whole {date_option}"
    )
    assert output == "published 2 rows from 6 events\n"
    report = command("show --table-mart @whole")
    assert report.splitlines()[1:] == [
        "2026-03-14\tpaid\t1\t1\t150.0\t2026-03-16 09:00:00",
        "2026-03-15\tpaid\t3\t3\t400.0\t2026-03-16 09:05:00",
    ]

    command("ingest --log @log --deliveries @batch --reset")
    assert command(f"extract --log @log --staging @staging {date_option}").startswith(
        "staged 6 events"
    )
    command(
        f"process --extract @staging/extract_2026-03-16 --rejects @rejects --csv-mart @steps {date_option}"
    )
    assert command("show --csv-mart @steps") == report


def test_maintenance_commands(command, odd_dir):
    command("adopt --log @log --events @batch")
    command("compact --log @log")
    assert (
        command("refresh --log @log --parquet-mart @refreshed") == "refreshed 2 days\n"
    )
    command(
        "backfill --log @log --table-mart @backfilled --first-date 2026-03-14 --last-date 2026-03-17"
    )
    assert command("show --parquet-mart @refreshed") == command(
        "show --table-mart @backfilled"
    )
    output = command(
        f"replay --log @log --table-mart @replayed --requests {table_path(odd_dir, 'run_requests')}"
    )
    assert "negative_lookback" in output


def test_migration_from_database_and_csv_summary(spark, command, tmp_path):
    database = get_embedded_database(spark, "moving_in")
    copy_events(
        make_log_df(spark, *make_typical_batch("2026-03-16")), database, "events"
    )
    legacy_row = "2026-01-01,paid,1,1,5.0,,2026-01-03,2026-01-04 00:05:00.250000"
    (tmp_path / "old.csv").write_text(
        f"{','.join(SUMMARY_COLUMNS)}\r\n{legacy_row}\r\n"
    )
    mart_option = f"--jdbc-mart {database.url} summary"
    events_option = f"--jdbc-events {database.url} events"

    command(f"seed --summary @old.csv {mart_option}")
    command(
        f"backfill {events_option} {mart_option} --first-date 2026-03-16 --last-date 2026-03-16"
    )

    days = [line.split()[0] for line in command(f"show {mart_option}").splitlines()[1:]]
    assert days == ["2026-01-01", "2026-03-14", "2026-03-15"]


def test_full_run_from_database_writes_csv_mart_to_stable_path(
    spark, command, tmp_path
):
    database = get_embedded_database(spark, "whole_run")
    copy_events(
        make_log_df(spark, *make_typical_batch("2026-03-16")), database, "events"
    )
    args = f"run --jdbc-events {database.url} events --jdbc-mart {database.url} mart --csv-mart @csv --staging @staging"
    for day, event_count, statuses in (
        (15, 4, ["paid", "pending"]),
        (16, 6, ["paid", "paid"]),
    ):
        assert (
            command(f"{args} --process-date 2026-03-{day}")
            == f"published 2 rows from {event_count} events\n"
        )
        lines = (tmp_path / "csv" / "part-00000.csv").read_text().splitlines()
        assert [line.split(",")[1] for line in lines[1:]] == statuses
    assert command(f"show --jdbc-mart {database.url} mart") == command(
        "show --csv-mart @csv"
    )


def test_header_only_extract_clears_window_but_invalid_extracts_do_not(
    command, tmp_path
):
    def process_extract(name: str, files: dict[str, str]) -> None:
        for file, text in files.items():
            (tmp_path / name / file).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name / file).write_text(text)
        command(
            f"process --extract @{name} --rejects @rejects --table-mart @mart --process-date 2026-03-16"
        )

    command(
        "run --log @log --deliveries @batch --staging @staging --table-mart @mart --process-date 2026-03-16"
    )
    before = command("show --table-mart @mart")
    header = ",".join(EVENT_COLUMNS)
    invalid_extracts = {
        "started": {"_temporary/0/attempt": ""},
        "half_committed": {"part-00000-1234-c000.csv": header},
        "without_files": {"_SUCCESS": ""},
        "empty_file": {"a.csv": ""},
        "headless": {"a.csv": "1,1,1,paid,10.0,2026-03-15,2026-03-15 10:00:00,web_1"},
    }
    for name, files in invalid_extracts.items():
        with pytest.raises(SystemExit, match="2"):
            process_extract(name, files)
    assert command("show --table-mart @mart") == before
    process_extract("bare_header", {"a.csv": header})
    assert len(command("show --table-mart @mart").splitlines()) == 1


def test_capture_command_restates_mart(spark, command, tmp_path):
    late_order_df = make_log_df(spark, *make_typical_batch("2026-03-16")).where(
        "order_id = 1004"
    )
    late_order_df.selectExpr(
        "*", "1 AS position", "'delete' AS operation"
    ).write.parquet(str(tmp_path / "changes"))
    output = command(
        "capture --changes @changes --events @events --snapshot @batch --rejects @no --table-mart @mart"
    )
    assert output.startswith("restated 1 days; set 0 changes aside")


def test_named_query_writes_all_rows(spark, command, odd_dir, tmp_path):
    command(f"query lookback_tradeoff {odd_dir} --output @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 15


@pytest.mark.parametrize(
    "options",
    [
        "--csv-mart @mart --process-date 2026-02-30",
        "--csv-mart @mart --process-date 2026-03-16 --lookback-days -1",
        "--process-date 2026-03-16",
    ],
)
def test_invalid_options_exit_with_usage_error(command, options):
    with pytest.raises(SystemExit, match="2"):
        command(f"run --log @log --deliveries @batch --staging @staging {options}")


@pytest.mark.parametrize(
    "job", ["refresh --all", "backfill --first-date 2026-03-16 --last-date 2026-03-16"]
)
def test_nonexistent_log_path_does_not_clear_mart(command, tmp_path, job):
    with pytest.raises(SystemExit, match="2"):
        command(f"{job} --log @mistyped --table-mart @mart")
    assert not (tmp_path / "mart").exists()
