"""Change data capture (CDC) for a source whose events can be updated or deleted.

A change has a ``position``, an ``operation`` (``insert``, ``update`` or ``delete``) and the eight event columns. Storage
is append-only. Each batch adds a load of *versions*: the new event in its business day's partition, and a tombstone in
the previous version's partition. A day's events can therefore be reconstructed from that day's versions alone.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import BooleanType, DateType, LongType

from ordermart.files import SUCCESS_MARKER, NO_SUCCESS_MARKER_OPTIONS, Location
from ordermart.functions.temporal import parse_day
from ordermart.operators.filters import on_days
from ordermart.operators.id_ranges import profile_batch
from ordermart.operators.ingest import already_logged
from ordermart.operators.latest import first_per_key
from ordermart.plans.refresh import refresh_days
from ordermart.schema import EVENT_COLUMNS, EVENT_SCHEMA, extend_schema
from ordermart.sinks.lock import FolderLock, confirm_leases, exclusive
from ordermart.sinks.marts import Mart
from ordermart.sinks.partitioned import repartition_by_day, read_partitions
from ordermart.workspace import scratch_scope, create_scratch_table, materialise_table

_VERSION_SCHEMA = extend_schema(
    EVENT_SCHEMA, position=LongType(), gone=BooleanType(), day=DateType()
)
# If an update keeps the same business day, the tombstone and the new version tie on position; prefer the new version.
_LATEST_VERSION_ORDER = ("position DESC NULLS LAST", "gone")
_RESTATED = "_RESTATED"
_SNAPSHOT = "_SNAPSHOT"


class CapturedEvents:
    """A merge-on-read view of a Parquet ``snapshot``, which is read in place, and the changes stored at ``path``.

    The first load records the snapshot location, so later runs can omit it.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot: str | None = None):
        self.spark = spark
        self.root = Location(spark, path)
        self.snapshot = (
            (self.root / _SNAPSHOT).read_text()
            if (self.root / _SNAPSHOT).exists()
            else snapshot
        )
        self.lock = FolderLock(self.root / "_lock")

    def _versions(self, days: Collection[date] | None = None) -> DataFrame:
        versions = read_partitions(
            self.root,
            self.root.children("load=*", holding=SUCCESS_MARKER),
            _VERSION_SCHEMA,
        )
        versions = versions if days is None else versions.where(on_days(days, "day"))
        if self.snapshot:
            snapshot_events = (
                self.spark.read.schema(EVENT_SCHEMA)
                .parquet(self.snapshot)
                .withColumn("gone", lit(False))
            )
            versions = versions.unionByName(
                (
                    snapshot_events
                    if days is None
                    else snapshot_events.where(on_days(days))
                ),
                True,
            )
        return versions.drop("day")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the current events, optionally pruned to ``days``. The result may still include other days."""
        latest_versions = first_per_key(
            self._versions(days), ["event_id"], _LATEST_VERSION_ORDER
        )
        return latest_versions.where("NOT gone").select(*EVENT_COLUMNS)

    def apply(self, changes: DataFrame) -> None:
        """Store the latest change per event id, unless one with the same or a later position is already stored."""
        latest_changes = first_per_key(
            changes, ["event_id"], ["position DESC", "operation", *EVENT_COLUMNS[1:]]
        )
        latest_changes = create_scratch_table(
            latest_changes.selectExpr(
                *EVENT_COLUMNS, "bigint(position)", "operation = 'delete' AS gone"
            )
        )
        profile = profile_batch(latest_changes)
        stored_versions = self._versions().select(
            "event_id", "business_date", "position", "gone"
        )
        previous_versions = first_per_key(
            already_logged(stored_versions, latest_changes, profile=profile),
            ["event_id"],
            _LATEST_VERSION_ORDER,
        )
        joined = latest_changes.join(
            previous_versions.select("event_id", struct("*").alias("former")),
            "event_id",
            "left",
        )
        new_changes = create_scratch_table(
            joined.where("coalesce(position > former.position, true)")
        )
        tombstones = new_changes.where("gone OR NOT former.gone").selectExpr(
            "event_id",
            "IF(former.gone, NULL, former.business_date) AS business_date",
            "position",
            "true AS gone",
        )
        versions = (
            new_changes.where("NOT gone")
            .drop("former")
            .unionByName(tombstones, allowMissingColumns=True)
        )
        partitioned = repartition_by_day(
            versions.withColumn("day", parse_day("business_date")), profile.day_sizes
        )
        load = self.root.next_child("load")
        partitioned.sortWithinPartitions("day", "event_id").write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        ).parquet(load.path, partitionBy="day")
        confirm_leases()
        if self.snapshot and not (self.root / _SNAPSHOT).exists():
            (self.root / _SNAPSHOT).write_text(Location(self.spark, self.snapshot).uri)
        load.mark_complete()

    def restate(
        self, marts: Sequence[Mart], processed_at: datetime | None = None
    ) -> list[date]:
        """Recompute and return the days affected by loads since the last restatement."""
        pending_loads = takewhile(
            lambda load: not (load / _RESTATED).exists(), self.root.newest_first("load")
        )
        committed_loads = [
            load for load in pending_loads if (load / SUCCESS_MARKER).exists()
        ]
        partitions = (
            partition
            for load in committed_loads
            for partition in load.children("day=[0-9]*")
        )
        days = sorted(
            {
                date.fromisoformat(partition.name.removeprefix("day="))
                for partition in partitions
            }
        )
        refresh_days(self.read(days), days, marts, processed_at)
        if committed_loads:
            (committed_loads[0] / _RESTATED).write_text()
        return days


@dataclass(frozen=True)
class CaptureReport:
    rejected_changes: int
    restated_days: list[date]


def apply_changes(
    changes: DataFrame,
    events: CapturedEvents,
    marts: Sequence[Mart],
    rejects_folder: str,
    processed_at: datetime | None = None,
) -> CaptureReport:
    """Apply CDC ``changes`` to ``events`` and restate the old and new business days of each changed event.

    Changes without a position, an event id or a valid operation are written to a new ``batch=<number>`` table in
    ``rejects_folder``, as are inserts and updates with a null event column. Batches may arrive out of order or more
    than once. If a run fails before writing the marts, the next run completes it.
    """
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in EVENT_COLUMNS)
    is_valid_operation = f"coalesce(operation = 'delete' OR operation IN ('insert', 'update') AND {all_not_null}, false)"
    is_valid = expr(
        f"position IS NOT NULL AND event_id IS NOT NULL AND {is_valid_operation}"
    )
    with exclusive(events.lock, *(mart.lock for mart in marts)), scratch_scope():
        rejects_path = Location(events.spark, rejects_folder).next_child("batch").path
        rejected_count = materialise_table(
            changes.where(~is_valid), rejects_path
        ).count()
        events.apply(changes.where(is_valid))
        return CaptureReport(rejected_count, events.restate(marts, processed_at))
