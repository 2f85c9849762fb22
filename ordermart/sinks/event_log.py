"""Event log storage: append-only Parquet, deduplicated by event id.

::

    <log>/generation=000000001/load=000000001/day=2026-03-14/part-....parquet

Every append writes a new *load* folder, which becomes visible only once it has a success marker. Readers therefore
never see an interrupted append, and existing files are never modified. A reset or a compaction starts a new
*generation*, and readers use the latest complete one. Older generations are left to the storage retention policy.

Within a load, each high-volume business day has its own partition. Events from all other days, and events with an
unparseable date, share the null partition. This prevents a load from producing many small files.

Each load also writes an empty index file per id range, with the minimum and maximum id in its name::

    <log>/generation=000000001/_ids/range=17/load=000000001_4366270464_4366998213

An append uses this index to scan only the loads whose id bounds overlap the batch, regardless of the log's size.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import takewhile
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when
from pyspark.sql.types import DateType, StructType

from ordermart.files import SUCCESS_MARKER, NO_SUCCESS_MARKER_OPTIONS, Location
from ordermart.functions.temporal import parse_day
from ordermart.operators.filters import on_days
from ordermart.operators.id_ranges import BatchProfile, profile_batch
from ordermart.operators.ingest import deduplicate_deliveries, find_new_events
from ordermart.schema import EVENT_SCHEMA, extend_schema
from ordermart.sinks.lock import FolderLock, confirm_leases, exclusive
from ordermart.sinks.partitioned import repartition_by_day, read_partitions

MIN_EVENTS_PER_DAY_FOLDER = 100_000

_ADOPTED_TABLE = "_ADOPTED_TABLE"
_ID_INDEX = "_ids"
_RETIRED_IDS = "retired_ids"
_CONSUMER_MARKER_PREFIX = "_SEEN_BY_"


class EventLog:
    """The event log stored under ``path``. A log that does not exist yet reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_events_per_day_folder: int = MIN_EVENTS_PER_DAY_FOLDER,
    ):
        self.spark = spark
        self.min_events_per_day_folder = min_events_per_day_folder
        self.root = Location(spark, path)
        self.lock = FolderLock(self.root / "_lock")

    def existing(self) -> Self:
        """Return this log, or raise ``ValueError`` if it does not exist.

        This prevents a mistyped path from reading as empty and clearing a mart.
        """
        if self.generation() is None:
            raise ValueError(f"there is no log in {self.root.path}")
        return self

    def read(
        self, days: Collection[date] | None = None, schema: StructType = EVENT_SCHEMA
    ) -> DataFrame:
        """Read the raw events, optionally filtered to ``days`` with partition pruning."""
        return self._read(self.loads(), days, schema)

    def _read(
        self,
        loads: Sequence[Location],
        days: Collection[date] | None,
        schema: StructType,
    ) -> DataFrame:
        generation = self.generation()
        events = self.read_loads(loads, days, schema)
        if generation and (generation / _ADOPTED_TABLE).exists():
            adopted_events = self.spark.read.schema(schema).parquet(
                (generation / _ADOPTED_TABLE).read_text()
            )
            events = events.union(
                adopted_events if days is None else adopted_events.where(on_days(days))
            )
        return events

    def known_ids(self, profile: BatchProfile | None = None) -> DataFrame:
        """Return every ingested ``event_id``, including those of events dropped by compaction.

        If ``profile`` is given, skip the loads that cannot contain an id from that batch.
        """
        ids = self._read(
            self._loads_near(profile) if profile else self.loads(), None, EVENT_SCHEMA
        ).select("event_id")
        generation = self.generation()
        if generation and (generation / _RETIRED_IDS).exists():
            ids = ids.union(
                self.spark.read.schema(ids.schema).parquet(
                    (generation / _RETIRED_IDS).path
                )
            )
        return ids

    def loads(self) -> list[Location]:
        """List the committed loads, oldest first, excluding any adopted table."""
        generation = self.generation()
        return (
            generation.children("load=*", holding=SUCCESS_MARKER) if generation else []
        )

    def read_loads(
        self,
        loads: Sequence[Location],
        days: Collection[date] | None = None,
        schema: StructType = EVENT_SCHEMA,
    ) -> DataFrame:
        """Read the events in ``loads``, optionally filtered to ``days``."""
        events = read_partitions(
            self.root, loads, extend_schema(schema, day=DateType())
        )
        if days is not None:
            events = events.where(on_days(days, "day") | isnull("day")).where(
                on_days(days)
            )
        return events.selectExpr(*schema.names)

    def append(self, deliveries: DataFrame) -> None:
        """Append the first complete delivery of each new event id, creating the log if needed.

        ``deliveries`` is scanned more than once, so it must not change during the call.
        """
        with exclusive(self.lock):
            if generation := self.generation():
                profile = profile_batch(deliveries)
                self._add_load(
                    generation,
                    find_new_events(deliveries, self.known_ids(profile), profile),
                    profile,
                )
            else:
                self.reset(deliveries)

    def reset(self, deliveries: DataFrame) -> None:
        """Discard all stored events and ids, and reload the log from ``deliveries``."""
        with self._next_generation() as generation:
            self._add_load(
                generation,
                deduplicate_deliveries(deliveries),
                profile_batch(deliveries),
            )

    def adopt(self, table_path: str) -> None:
        """Create the log from an existing Parquet table of unique events, which is read in place."""
        if self.generation():
            raise ValueError(f"there is a log in {self.root.path} already")
        if not Location(self.spark, table_path).exists():
            raise ValueError(f"there is no table at {table_path}")
        with self._next_generation() as generation:
            (generation / _ADOPTED_TABLE).write_text(
                Location(self.spark, table_path).uri
            )

    def keep_only(self, events: DataFrame) -> None:
        """Compact the log to ``events``, retaining the ids of dropped events for deduplication.

        The caller must hold the log's lock from the time it reads ``events``, or a concurrent append would be lost.
        """
        with self._next_generation() as generation:
            load = self._add_load(generation, events, profile_batch(self.read()))
            retired_ids = self.known_ids().join(
                self.read_loads([load]), "event_id", "left_anti"
            )
            retired_ids.write.parquet((generation / _RETIRED_IDS).path)
            # Consumers that processed all previous loads do not need to reprocess the compacted one.
            for consumer in self._consumers_up_to_date():
                self.acknowledge([load], consumer)

    def unacknowledged_loads(self, consumer: str) -> list[Location]:
        """List the committed loads after the last one ``consumer`` acknowledged, oldest first."""
        generation = self.generation()
        loads_desc = generation.newest_first("load") if generation else ()
        pending_loads = takewhile(
            lambda load: not (load / f"{_CONSUMER_MARKER_PREFIX}{consumer}").exists(),
            loads_desc,
        )
        return [load for load in pending_loads if (load / SUCCESS_MARKER).exists()][
            ::-1
        ]

    def acknowledge(self, loads: Sequence[Location], consumer: str) -> None:
        for load in loads:
            (load / f"{_CONSUMER_MARKER_PREFIX}{consumer}").write_text()

    def _consumers_up_to_date(self) -> list[str]:
        markers = (
            marker
            for load in self.loads()[-1:]
            for marker in load.children(f"{_CONSUMER_MARKER_PREFIX}*")
        )
        consumers = (
            marker.name.removeprefix(_CONSUMER_MARKER_PREFIX) for marker in markers
        )
        return [
            consumer
            for consumer in consumers
            if not self.unacknowledged_loads(consumer)
        ]

    def generation(self) -> Location | None:
        """Return the current generation's folder, if any. A reset or a compaction starts a new one."""
        return self.root.last_complete_child("generation")

    @contextmanager
    def _next_generation(self) -> Iterator[Location]:
        with exclusive(self.lock):
            generation = self.root.next_child("generation")
            (generation / _ID_INDEX).mark_complete()
            yield generation
            confirm_leases()
            generation.mark_complete()

    def _loads_near(self, profile: BatchProfile) -> list[Location]:
        generation, load_names = self.generation(), set()
        if not generation or not (generation / _ID_INDEX / SUCCESS_MARKER).exists():
            # A generation created without an index needs a full scan until a compaction replaces it.
            return self.loads()
        for range_index, (batch_min_id, batch_max_id) in profile.spans.items():
            for entry in (generation / f"{_ID_INDEX}/range={range_index}").children(
                "load=*"
            ):
                name, load_min_id, load_max_id = entry.name.split("_")
                if (
                    int(load_min_id) <= batch_max_id
                    and int(load_max_id) >= batch_min_id
                ):
                    load_names.add(name)
        return [
            generation / name
            for name in sorted(load_names)
            if (generation / name / SUCCESS_MARKER).exists()
        ]

    def _add_load(
        self, generation: Location, events: DataFrame, profile: BatchProfile
    ) -> Location:
        """Write ``events`` as a new load. ``profile`` describes their source rows, which are cheaper to scan."""
        day_sizes = profile.day_sizes
        high_volume_days = [
            day
            for day, size in day_sizes.items()
            if size >= self.min_events_per_day_folder
        ]
        events_with_day = events.withColumn(
            "day", when(on_days(high_volume_days), parse_day("business_date"))
        )
        load = generation.next_child("load")
        # Sorting lets readers skip row groups within the shared null partition.
        sorted_events = repartition_by_day(
            events_with_day, day_sizes
        ).sortWithinPartitions("day", "business_date", "event_id")
        sorted_events.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            load.path, partitionBy="day"
        )
        for range_index, (min_id, max_id) in profile.spans.items():
            (
                generation
                / f"{_ID_INDEX}/range={range_index}/{load.name}_{min_id}_{max_id}"
            ).write_text()
        confirm_leases()
        load.mark_complete()
        return load
