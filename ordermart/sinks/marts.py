"""Mart sinks, all of which are written by overwriting whole business days.

Rows are replaced by day, not upserted by key. A status that no longer occurs on a day and a day that no longer has
rows are both cleared; all other days are unchanged. Replacements are idempotent, so any failure can be recovered
from by rerunning.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from ordermart.files import NO_SUCCESS_MARKER_OPTIONS, Location
from ordermart.operators.constraints import validate_summary
from ordermart.operators.numbering import number_file_rows
from ordermart.operators.summary import overwrite_days, cast_summary_to_strings
from ordermart.schema import (
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
    SUMMARY_REQUIRED_COLUMNS,
    SUMMARY_SCHEMA,
)
from ordermart.sinks.extract import write_csv
from ordermart.sinks.lock import FolderLock, Lock, TableLock, confirm_leases, exclusive
from ordermart.sinks.partitioned import read_or_empty
from ordermart.sources.database import Database
from ordermart.sources.staged_csv import CSV_DIALECT
from ordermart.workspace import cached, create_local_dataframe

_SUMMARY_STRING_SCHEMA = ", ".join(f"{name} string" for name in SUMMARY_COLUMNS)
_STATUS_KEY = "status_sha256"
# A mart within both limits is sorted and written by a single task, avoiding the sampling and shuffle of a global sort.
_SMALL_MART_BYTES = 4 << 20
_SMALL_MART_ROWS = 100_000


@dataclass(frozen=True)
class Replacement:
    """Validated mart rows and the ``days`` they replace; ``None`` means a full overwrite."""

    rows: DataFrame
    days: Collection[date] | None
    rows_per_day: dict[date, int]


@contextmanager
def checked(summary: DataFrame, days: Collection[date] | None) -> Iterator[Replacement]:
    """Cache and validate ``summary`` once for all sinks; raise ``ConstraintViolation`` if invalid for ``days``."""
    with cached(summary.to(SUMMARY_SCHEMA)) as df:
        yield Replacement(df, days, validate_summary(df, days))


class Mart(ABC):
    """A stored copy of the daily summary. A mart that does not exist yet reads as empty."""

    name: str
    lock: Lock

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all stored rows."""

    @abstractmethod
    def apply(self, replacement: Replacement) -> None:
        """Write a replacement. The caller must hold the mart's lock; a run that has lost it cannot commit."""


def publish(
    summary: DataFrame, days: Collection[date] | None, marts: Sequence[Mart]
) -> None:
    """Overwrite ``days`` with ``summary`` in every mart, or do a full overwrite if ``days`` is ``None``.

    The summary is validated before any mart is modified. The marts then commit sequentially.
    """
    with exclusive(*(mart.lock for mart in marts)), checked(
        summary, days
    ) as replacement:
        for mart in marts:
            mart.apply(replacement)


class _FileMart(Mart):
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.name = path
        self.root = Location(spark, path)
        self.lock = FolderLock(self.root / "_lock")


class ParquetMart(_FileMart):
    """A plain Parquet mart partitioned by business day. Writes modify only the partitions being replaced."""

    def read(self) -> DataFrame:
        return read_or_empty(self.root, SUMMARY_SCHEMA)

    def apply(self, replacement: Replacement) -> None:
        df = replacement.rows
        days = replacement.days
        rows_per_day = replacement.rows_per_day
        num_partitions = max(
            min(len(rows_per_day), self.spark.sparkContext.defaultParallelism), 1
        )
        writer = df.repartitionByRange(num_partitions, "business_date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        days_to_replace = self._stored_days() if days is None else set(days)
        confirm_leases()
        writer.parquet(self.root.path, mode="overwrite", partitionBy="business_date")
        # Dynamic partition overwrite skips days with no new rows, so clear those partitions explicitly.
        for day in days_to_replace - set(rows_per_day):
            folder = self.root / f"business_date={day}"
            if folder.exists():
                confirm_leases()
                df.drop("business_date").limit(0).write.parquet(
                    folder.path, mode="overwrite"
                )

    def _stored_days(self) -> set[date]:
        return {
            date.fromisoformat(folder.name.partition("=")[2])
            for folder in self.root.children("business_date=*")
        }


class _VersionedMart(_FileMart):
    """A mart that writes each update as a full, sorted snapshot in a new ``version=<number>`` folder.

    Readers use the latest committed version, so they never see a partial write, and a failed write loses no data.
    """

    @property
    def _versions(self) -> Location:
        return self.root

    def current_path(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        version = self._versions.last_complete_child("version")
        return version.path if version else None

    def read(self) -> DataFrame:
        path = self.current_path()
        return (
            self._read_version(path)
            if path
            else create_local_dataframe(self.spark, [], SUMMARY_SCHEMA)
        )

    def apply(self, replacement: Replacement) -> None:
        df, days = replacement.rows, replacement.days
        merged_df = df if days is None else overwrite_days(self.read(), df, days)
        stored_bytes = (
            Location(self.spark, path).size() if (path := self.current_path()) else 0
        )
        is_small = (
            stored_bytes <= _SMALL_MART_BYTES
            and sum(replacement.rows_per_day.values()) <= _SMALL_MART_ROWS
        )
        sorted_df = (
            merged_df.coalesce(1).sortWithinPartitions(*SUMMARY_KEY)
            if is_small
            else merged_df.orderBy(*SUMMARY_KEY)
        )
        version = self._versions.next_child("version")
        self._write_version(sorted_df, version.path)
        confirm_leases()
        version.mark_complete()

    @abstractmethod
    def _read_version(self, path: str) -> DataFrame: ...

    @abstractmethod
    def _write_version(self, df: DataFrame, path: str) -> None: ...


class TableMart(_VersionedMart):
    """An atomically updated Parquet table that serves as the mart table when there is no database."""

    def _read_version(self, path: str) -> DataFrame:
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(path)

    def _write_version(self, df: DataFrame, path: str) -> None:
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)


class CsvMart(_VersionedMart):
    """A mart stored as sorted UTF-8 CSV with a header, for human readers and non-Spark tools.

    Every run publishes the current rows to a stable path: ``part-00000.csv`` in the mart's root folder, with
    additional part files only if the mart is very large. Each file is replaced atomically.
    """

    @property
    def _versions(self) -> Location:
        # Hide versions from tools that read the folder, unless the mart already stores them directly under its root.
        return (
            self.root
            if self.root.last_complete_child("version")
            else self.root / "_versions"
        )

    def apply(self, replacement: Replacement) -> None:
        super().apply(replacement)
        parts = Location(self.spark, self.current_path()).children("part-*.csv")
        for index, part in enumerate(parts):
            part.copy_over(self.root / f"part-{index:05d}.csv")
        for stale_part in self.root.children("part-?????.csv")[len(parts) :]:
            stale_part.write_text(",".join(SUMMARY_COLUMNS) + "\n")

    def read_records(self) -> DataFrame:
        """Read the fields as raw, unquoted strings, along with each record's ``position``."""
        path = self.current_path()
        if path is None:
            return create_local_dataframe(
                self.spark, [], f"position bigint, {_SUMMARY_STRING_SCHEMA}"
            )
        return (
            number_file_rows(_scan_summary_csv(self.spark, path))
            .drop("file_name", "record_no")
            .fillna("")
        )

    def _read_version(self, path: str) -> DataFrame:
        return read_summary_csv(self.spark, path)

    def _write_version(self, df: DataFrame, path: str) -> None:
        write_csv(cast_summary_to_strings(df), path)


def _scan_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST").csv(
        path, _SUMMARY_STRING_SCHEMA
    )


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed mart rows from CSV with a header, written by ``CsvMart`` or an external tool."""
    columns = (
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in SUMMARY_SCHEMA
    )
    return _scan_summary_csv(spark, path).fillna("", ["status"]).selectExpr(*columns)


class DatabaseMart(Mart):
    """A mart stored in a relational database table, created on first use.

    The table enforces NOT NULL and primary key constraints. The key uses a hash of the status, because many databases
    either cannot index long text or treat ``'paid'`` and ``'paid '`` as equal. The ``<name>_lock`` table prevents
    concurrent writes.
    """

    def __init__(self, database: Database, table: str = "orders_daily_summary"):
        self.database = database
        self.name = table
        self.lock = TableLock(database, f"{table}_lock")

    def read(self) -> DataFrame:
        self._create_if_absent()
        # Disable predicate pushdown so that filters use Spark's exact string comparison.
        return self.database.read(self.name, pushDownPredicate=False).to(SUMMARY_SCHEMA)

    def apply(self, replacement: Replacement) -> None:
        """Load a staging table from the executors, then replace the target days with its rows in one transaction."""
        self._create_if_absent()
        staging_table = f"{self.name}_{uuid4().hex[:8]}"
        df = replacement.rows.withColumn(_STATUS_KEY, sha2("status", 256))
        self.database.write(
            df.limit(0),
            staging_table,
            createTableColumnTypes=f"{_STATUS_KEY} VARCHAR(64)",
        )
        try:
            self.database.fill(
                df, staging_table, sum(replacement.rows_per_day.values())
            )
            self.database.run_transaction(
                self._swap_statements(staging_table, replacement.days), confirm_leases
            )
        finally:
            self.database.run_transaction([f"DROP TABLE {staging_table}"])

    def _create_if_absent(self) -> None:
        quote = self.database.quote
        type_name = self.database.type_name
        column_ddls = [
            f"{quote(field.name)} {type_name(field.dataType)}{' NOT NULL' if field.name in SUMMARY_REQUIRED_COLUMNS else ''}"
            for field in SUMMARY_SCHEMA
        ]
        key_ddl = f"{quote(_STATUS_KEY)} CHAR(64) NOT NULL, PRIMARY KEY ({quote('business_date')}, {quote(_STATUS_KEY)})"
        self.database.create_if_absent(self.name, ", ".join([*column_ddls, key_ddl]))

    def _swap_statements(
        self, staging_table: str, days: Collection[date] | None
    ) -> list[str]:
        target_columns = self.database.quoted_columns(self.name)
        source_columns = self.database.quoted_columns(staging_table)
        delete_sql = f"DELETE FROM {self.name}"
        delete_statements = [delete_sql]
        if days is not None:
            predicates = (
                f"BETWEEN {{d '{start}'}} AND {{d '{end}'}}"
                for start, end in _group_consecutive_days(days)
            )
            delete_statements = [
                f"{delete_sql} WHERE {target_columns['business_date']} {predicate}"
                for predicate in predicates
            ]
        # A table created by an external tool has no status hash column.
        columns = [*SUMMARY_COLUMNS, *({_STATUS_KEY} & target_columns.keys())]
        insert_list, select_list = (
            ", ".join(quoted[name] for name in columns)
            for quoted in (target_columns, source_columns)
        )
        return [
            *delete_statements,
            f"INSERT INTO {self.name} ({insert_list}) SELECT {select_list} FROM {staging_table}",
        ]


def _group_consecutive_days(days: Collection[date]) -> Iterator[tuple[date, date]]:
    for _, group in groupby(
        enumerate(sorted(set(days))), key=lambda item: item[1].toordinal() - item[0]
    ):
        consecutive_days = [day for _, day in group]
        yield consecutive_days[0], consecutive_days[-1]
