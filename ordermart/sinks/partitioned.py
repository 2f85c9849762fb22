"""Read and write large Parquet event tables partitioned by business day."""

from collections.abc import Collection, Mapping
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ordermart.files import Location
from ordermart.operators.parsing import parse_events_with_valid_date
from ordermart.operators.skew import MIN_HOT_ROWS, PIECES_PER_TASK, task_count
from ordermart.workspace import create_local_dataframe


def count_events_by_day(events: DataFrame) -> dict[date, int]:
    """Count the events per valid ``business_date``, scanning only that column."""
    return dict(
        parse_events_with_valid_date(events.groupBy("business_date").count()).collect()
    )


def repartition_by_day(
    events: DataFrame, day_sizes: Mapping[date, int], salt_by: str = "event_id"
) -> DataFrame:
    """Repartition ``events`` so that a small day is written as one file and a large day is split across tasks.

    Days that exceed one task's share of ``day_sizes`` are salted. Adaptive query execution splits any partition that
    is still too large.
    """
    rows_per_task = max(
        sum(day_sizes.values()) / task_count(events.sparkSession), MIN_HOT_ROWS
    )
    hot_day_cases = " ".join(
        f"WHEN '{day}' THEN {ceil(size / rows_per_task * PIECES_PER_TASK)}"
        for day, size in day_sizes.items()
        if size > rows_per_task
    )
    salt = (
        f"pmod(hash({salt_by}), CASE business_date {hot_day_cases} ELSE 1 END)"
        if hot_day_cases
        else "0"
    )
    return (
        events.withColumn("_salt", expr(salt))
        .hint("rebalance", "business_date", "_salt")
        .drop("_salt")
    )


def write_by_day(
    events: DataFrame, path: str, day_sizes: Mapping[date, int], **options: str
) -> None:
    """Overwrite the table at ``path`` with typed ``events``. ``day_sizes`` gives approximate row counts per day."""
    writer = repartition_by_day(events, day_sizes).write.options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, mode="overwrite", partitionBy="business_date")


def read_partitions(
    root: Location, partitions: Collection[Location], schema: StructType
) -> DataFrame:
    """Read the given ``partitions`` of the Parquet table at ``root``, with columns in ``schema`` order."""
    if not partitions:
        return create_local_dataframe(root.spark, [], schema)
    reader = root.spark.read.schema(schema).option("basePath", root.path)
    return reader.parquet(*(partition.path for partition in partitions)).selectExpr(
        *schema.names
    )


def read_or_empty(table: Location, schema: StructType) -> DataFrame:
    """Read a whole Parquet table, or return an empty DataFrame if it does not exist."""
    return read_partitions(table, [table] if table.exists() else [], schema)
