"""Scratch copies of a data folder's log and mart, so that jobs can run without modifying the source data."""

from typing import TypeVar

from pyspark.sql import SparkSession

from ordermart.sinks.event_log import EventLog
from ordermart.sinks.marts import Mart, TableMart, publish
from ordermart.sources.tables import read_table, table_path
from ordermart.workspace import create_scratch_folder

SomeMart = TypeVar("SomeMart", bound=Mart)


def create_scratch_log(spark: SparkSession, data_dir: str) -> EventLog:
    """Create a scratch event log initialised from ``orders_raw`` in ``data_dir``."""
    log = EventLog(spark, create_scratch_folder(spark, "log"))
    log.adopt(table_path(data_dir, "orders_raw"))
    return log


def create_empty_mart(
    spark: SparkSession, mart_class: type[SomeMart] = TableMart
) -> SomeMart:
    """Create an empty file-based mart in a scratch folder."""
    return mart_class(spark, create_scratch_folder(spark, "mart"))


def create_scratch_marts(
    spark: SparkSession, data_dir: str, *mart_classes: type[SomeMart]
) -> list[SomeMart]:
    """Create one file-based mart per class, each initialised from ``stored_summary`` in ``data_dir``."""
    marts = [create_empty_mart(spark, mart_class) for mart_class in mart_classes]
    publish(read_table(spark, data_dir, "stored_summary"), None, marts)
    return marts
