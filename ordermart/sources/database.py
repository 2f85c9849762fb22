"""JDBC access to relational databases."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from math import ceil

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from ordermart.operators.filters import extract_window
from ordermart.operators.parsing import cast_to_log_schema
from ordermart.schema import EVENT_COLUMNS, TEXT_COLUMNS
from ordermart.window import RunWindow
from ordermart.workspace import is_local_mode

logger = logging.getLogger(__name__)

URL_CONFIG_KEY = "spark.ordermart.jdbc.url"
ROWS_PER_FETCH = 10_000
MAX_LOAD_ATTEMPTS = 3
MAX_VARCHAR_LENGTH = 32_000
# JDBC type codes for LONGVARCHAR, LONGNVARCHAR, CLOB and NCLOB, which many databases cannot compare.
LONG_TEXT_TYPES = (-1, -16, 2005, 2011)
# Reads are partitioned by event id modulo this value. A prime avoids skew from id strides and outliers.
ID_MODULUS = 1009


@dataclass(frozen=True)
class Database:
    """A JDBC database client. Each read or write opens at most ``max_connections`` concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False, hash=False)
    max_connections: int = 16

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table,
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def read(self, table: str, **options) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", **self._options(table), fetchsize=ROWS_PER_FETCH, **options
        )

    def write(
        self, rows: DataFrame, table: str, mode: str = "error", **options
    ) -> None:
        """Write ``rows`` from the executors. Each partition commits independently."""
        limits = {"batchsize": ROWS_PER_FETCH, "numPartitions": self.max_connections}
        rows.write.format("jdbc").mode(mode).options(
            **self._options(table), **limits, **options
        ).save()

    def fill(self, rows: DataFrame, table: str, expected_count: int) -> None:
        """Load ``rows`` into an empty table exactly once, verifying the result against ``expected_count``.

        If an executor is lost just after a task commits, the retried task inserts duplicates. On a row count
        mismatch, the table is cleared and reloaded.
        """
        for _ in range(MAX_LOAD_ATTEMPTS):
            self.write(rows, table, mode="append")
            (actual_count,) = self.read(
                f"(SELECT COUNT(*) AS stored_rows FROM {table}) counted"
            ).first()
            if actual_count == expected_count:
                return
            self.run_transaction([f"DELETE FROM {table}"])
        raise RuntimeError(
            f"{table} received {actual_count} rows instead of {expected_count}"
        )

    def _dialect(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def quote(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def type_name(self, data_type: DataType) -> str:
        """Return this database's SQL type for a Spark data type."""
        jdbc_utils = getattr(
            self.spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        java_type = self.spark._jsparkSession.parseDataType(data_type.json())
        return jdbc_utils.getJdbcType(
            java_type, self._dialect()
        ).databaseTypeDefinition()

    @contextmanager
    def connection(self) -> Iterator[JavaObject]:
        """Open a JDBC connection on the Spark driver, for statements that return few or no rows."""
        properties = getattr(self.spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()

    def column_types(self, table: str) -> dict[str, int]:
        """Map each column name, as reported by the database, to its JDBC type code."""
        with self.connection() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            return {
                metadata.getColumnName(i): metadata.getColumnType(i)
                for i in range(1, metadata.getColumnCount() + 1)
            }

    def quoted_columns(self, table: str) -> dict[str, str]:
        """Map each lowercase column name to its quoted SQL identifier."""
        return {name.lower(): self.quote(name) for name in self.column_types(table)}

    def has_table(self, table: str) -> bool:
        with self.connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def create_if_absent(self, table: str, definition: str) -> None:
        """Create ``table`` in one statement if it does not exist, tolerating concurrent creation by another run."""
        try:
            if not self.has_table(table):
                self.run_transaction([f"CREATE TABLE {table} ({definition})"])
        except Py4JJavaError:
            if not self.has_table(table):
                raise

    def run_transaction(
        self, statements: Sequence[str], before_commit: Callable[[], None] | None = None
    ) -> None:
        """Execute ``statements`` atomically. ``before_commit`` can raise to roll back the transaction."""
        with self.connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                if before_commit:
                    before_commit()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def get_embedded_database(spark: SparkSession, name: str = "ordermart") -> Database:
    """Return an in-memory Apache Derby database in Spark's JVM. It opens no port, so no other process can use it."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; name a real one in {URL_CONFIG_KEY}"
        )
    system = getattr(spark._jvm, "java.lang.System")
    if system.getProperty("derby.stream.error.file") is None:
        # Stop Derby from writing a log file to the working directory. Errors are still raised as exceptions.
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    return Database(spark, f"jdbc:derby:memory:{name};create=true")


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured in ``spark.ordermart.jdbc.url``, falling back to an embedded one."""
    if url := spark.conf.get(URL_CONFIG_KEY, None):
        return Database(spark, url)
    logger.warning(
        "%s is not set; standing in an embedded database that only this process sees",
        URL_CONFIG_KEY,
    )
    return get_embedded_database(spark)


def read_events(database: Database, table: str, window: RunWindow) -> DataFrame:
    """Read the window's business dates from a table with the eight event columns, leaving dates and times unparsed.

    The date filter is pushed down to the database, and the read is partitioned by ``event_id``.
    """
    columns = database.quoted_columns(table)
    date_expr = columns["business_date"]
    column_types = {
        name.lower(): code for name, code in database.column_types(table).items()
    }
    if column_types["business_date"] in LONG_TEXT_TYPES:
        # Longer strings with a date prefix pass this filter, but are dropped when parsed.
        date_expr = f"CAST({date_expr} AS CHAR(10))"
    from_where = f"FROM {table} WHERE {date_expr} BETWEEN '{window.first_day}' AND '{window.process_date}'"
    (event_count,) = database.read(
        f"(SELECT COUNT(*) AS events {from_where}) counted"
    ).first()
    num_partitions = max(
        min(database.max_connections, ceil(event_count / ROWS_PER_FETCH)), 1
    )
    partition_expr = (
        f"{{fn ABS({{fn MOD({columns['event_id']}, {ID_MODULUS})}})}} AS id_share"
    )
    query = f"(SELECT {', '.join(columns[name] for name in EVENT_COLUMNS)}, {partition_expr} {from_where}) window_events"
    partition_options = {
        "partitionColumn": "id_share",
        "lowerBound": 0,
        "upperBound": ID_MODULUS,
        "numPartitions": num_partitions,
    }
    # Disable further predicate pushdown, since Spark compares strings of any length exactly.
    return cast_to_log_schema(
        database.read(query, **partition_options, pushDownPredicate=False)
    )


def read_window(database: Database, table: str, window: RunWindow) -> DataFrame:
    """Read the typed events for a run.

    The arrival cutoff is applied in Spark, because timestamp strings do not sort chronologically.
    """
    return extract_window(read_events(database, table, window), window)


def copy_events(events: DataFrame, database: Database, table: str) -> None:
    """Create ``table`` from log events. String columns use ``VARCHAR`` if they fit, and a long text type otherwise."""
    max_lengths = events.selectExpr(
        *(f"greatest(max(octet_length({name})), 1) AS {name}" for name in TEXT_COLUMNS)
    ).first()
    column_types = [
        f"{name} VARCHAR({length})"
        for name, length in max_lengths.asDict().items()
        if length <= MAX_VARCHAR_LENGTH
    ]
    database.write(
        events.limit(0), table, createTableColumnTypes=", ".join(column_types)
    )
    database.fill(events, table, events.count())
