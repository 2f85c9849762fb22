"""Streaming ingestion into the event log.

The log deduplicates by id, which gives exactly-once ingestion no matter how late an event is redelivered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from ordermart.operators.parsing import parse_valid_events
from ordermart.schema import MESSAGE_SCHEMA, extend_schema
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.marts import Mart
from ordermart.sinks.partitioned import count_events_by_day
from ordermart.sources.messages import (
    get_invalid_messages,
    get_valid_deliveries,
    validate_messages,
)
from ordermart.streaming.job import StreamJob
from ordermart.streaming.ledger import OrderLedger
from ordermart.streaming.summaries import MartStream
from ordermart.streaming.tables import BatchTable
from ordermart.workspace import cached


class DeliveryStream(StreamJob):
    """Appends a stream of deliveries to the event log."""

    def __init__(self, folder: str, log: EventLog):
        super().__init__(log.spark, folder)
        self.log = log

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch)


class TopicStream(MartStream):
    """Validates JSON messages, appends deduplicated events to the log, and updates affected dates of any age."""

    CONSUMER = "topic"

    def __init__(self, folder: str, log: EventLog, marts: Sequence[Mart]):
        super().__init__(log.spark, folder, marts)
        self.log = log
        self.quarantine = BatchTable(
            self.folder / "quarantine",
            extend_schema(MESSAGE_SCHEMA, verdict=StringType(), bad_field=StringType()),
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(validate_messages(batch)) as messages:
            self.quarantine.write(get_invalid_messages(messages), batch_id)
            self.log.append(get_valid_deliveries(messages))
        # Resetting or compacting the log starts a new ledger. Each day is backfilled from the log when first seen.
        ledger = OrderLedger(self.folder / "ledger" / self.log.generation().name)
        pending_loads = self.log.unacknowledged_loads(self.CONSUMER)
        affected_days = count_events_by_day(self.log.read_loads(pending_loads)).keys()
        known_days = ledger.known_days(affected_days)
        events = self.log.read_loads(pending_loads, known_days)
        if new_days := affected_days - known_days:
            events = events.union(self.log.read(new_days))
        self._post_and_publish(ledger, parse_valid_events(events))
        self.log.acknowledge(pending_loads, self.CONSUMER)
