"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory and read with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from ordermart import schema

TABLE_SCHEMAS = {
    "orders_raw": schema.EVENT_SCHEMA,
    "order_deliveries": schema.DELIVERY_SCHEMA,
    "staging_lines": schema.STAGING_LINE_SCHEMA,
    "order_messages": schema.MESSAGE_SCHEMA,
    "stored_summary": schema.SUMMARY_SCHEMA,
    "run_requests": schema.RUN_REQUEST_SCHEMA,
}

# Default process date for the built-in queries.
DEFAULT_PROCESS_DATE = "2026-03-16"
STREAM_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of CSV or JSON text, which compresses well but is expensive to parse.

    The table is repartitioned if its splits would leave at least half the cores idle. Larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log, ``orders_raw``, from ``data_dir``."""
    return read_table(spark, data_dir, "orders_raw")


def stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log files in ``data_dir``, in micro-batches sized to the cluster."""
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema.EVENT_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob, because a literal streaming source path must be a directory and the table may be a single file.
    return reader.parquet(table_path(data_dir, "{orders_raw}"))
