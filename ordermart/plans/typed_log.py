"""A typed copy of the log, so downstream consumers do not have to parse dates and timestamps."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.files import Location
from ordermart.operators.parsing import (
    restore_raw_text,
    parse_valid_events,
    parse_events,
)
from ordermart.schema import EVENT_SCHEMA, TYPED_EVENT_SCHEMA
from ordermart.sinks.partitioned import count_events_by_day, read_or_empty, write_by_day


class TypedLog:
    """Valid events partitioned by business day in ``<folder>/events``; raw invalid events in ``<folder>/quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.events = Location(spark, folder) / "events"
        self.quarantine = Location(spark, folder) / "quarantine"

    def rebuild(self, log: DataFrame) -> None:
        write_by_day(
            parse_valid_events(log), self.events.path, count_events_by_day(log)
        )
        invalid_events = parse_events(log, keep_text=True).where(
            "business_date IS NULL OR ingested_at IS NULL"
        )
        restore_raw_text(invalid_events).hint("rebalance").write.parquet(
            self.quarantine.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        return read_or_empty(self.events, TYPED_EVENT_SCHEMA)

    def read_quarantine(self) -> DataFrame:
        return read_or_empty(self.quarantine, EVENT_SCHEMA)
