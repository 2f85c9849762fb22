"""A versioned table of the current state of every order, maintained by batch upserts.

::

    <table>/version=000000002/business_date=2026-03-14/part-....parquet

A merge writes the affected day partitions to a new version folder, and each day is read from the latest committed
version that contains it. Merges are therefore atomic, and a failure at any point loses no state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegerType, StringType

from ordermart.files import SUCCESS_MARKER, NO_SUCCESS_MARKER_OPTIONS, Location
from ordermart.operators.filters import on_days
from ordermart.operators.latest import latest_state
from ordermart.operators.parsing import parse_valid_events
from ordermart.schema import (
    EVENT_COLUMNS,
    ORDER_DAY_KEY,
    PAYLOAD_COLUMNS,
    TYPED_EVENT_SCHEMA,
    extend_schema,
)
from ordermart.sinks.lock import FolderLock, confirm_leases, exclusive
from ordermart.sinks.partitioned import (
    count_events_by_day,
    read_partitions,
    write_by_day,
)

_STORED_SCHEMA = extend_schema(
    TYPED_EVENT_SCHEMA, action=StringType(), version=IntegerType()
)


def merge_states(stored_states: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a typed batch into the typed stored states, keeping the latest event per order-day.

    ``action`` is ``inserted`` for a new order-day, ``updated`` if the batch replaced the state, and ``kept`` otherwise.
    """
    candidates = stored_states.selectExpr(*EVENT_COLUMNS, "true AS is_stored").union(
        batch.selectExpr(*EVENT_COLUMNS, "false")
    )
    # ``is_stored`` breaks ties between a stored event and its duplicate, so replaying a batch is idempotent.
    merged = candidates.groupBy(*ORDER_DAY_KEY).agg(
        latest_state("is_stored", *PAYLOAD_COLUMNS, "source_file").alias("latest"),
        expr("any(is_stored) AS was_stored"),
    )
    action_expr = "CASE WHEN is_stored THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action"
    return merged.selectExpr("*", "latest.*").selectExpr(*EVENT_COLUMNS, action_expr)


class OrderStateTable:
    """The order state table stored at ``path``. It starts empty; merge the full log to bootstrap it."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def read(self) -> DataFrame:
        """Return the latest event for each order-day."""
        return self._read_stored().selectExpr(*EVENT_COLUMNS)

    def merge(self, events: DataFrame) -> int:
        """Upsert the valid ``events`` and return the new version number. Older events never overwrite newer ones."""
        counts_by_day = count_events_by_day(events)
        with exclusive(FolderLock(self.root / "_lock")):
            stored_states = self.read().where(on_days(counts_by_day))
            for day, count in count_events_by_day(stored_states).items():
                counts_by_day[day] += count
            version = self.root.next_child("version")
            write_by_day(
                merge_states(stored_states, parse_valid_events(events)),
                version.path,
                counts_by_day,
                **NO_SUCCESS_MARKER_OPTIONS,
            )
            confirm_leases()
            version.mark_complete()
        return version.number

    def read_with_actions(self, last_version: int) -> DataFrame:
        """Return all states, each with the ``action`` applied by the merge that wrote ``last_version``."""
        return self._read_stored().selectExpr(
            *EVENT_COLUMNS, f"IF(version = {last_version}, action, 'kept') AS action"
        )

    def _read_stored(self) -> DataFrame:
        versions = self.root.children("version=*", holding=SUCCESS_MARKER)
        latest_partitions = {
            partition.name: partition
            for version in versions
            for partition in version.children("business_date=*")
        }
        return read_partitions(self.root, latest_partitions.values(), _STORED_SCHEMA)
