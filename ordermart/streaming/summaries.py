"""Streaming jobs that maintain the mart.

Updating an order requires retracting it from its previous aggregates, which a streaming aggregation of exact distinct
counts cannot do. These jobs keep their state in their own append-only tables instead.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from ordermart.functions.temporal import lag_days
from ordermart.operators.filters import filter_on_time_events, on_days
from ordermart.operators.latest import get_latest_events
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.summary import add_run_metadata, summarise_orders
from ordermart.schema import RUN_METADATA_COLUMNS, SUMMARY_KEY, TYPED_EVENT_SCHEMA
from ordermart.sinks.marts import Mart, publish
from ordermart.streaming.job import StreamJob
from ordermart.streaming.ledger import OrderLedger
from ordermart.streaming.tables import BatchTable, DayTable, BatchMetadata
from ordermart.window import DEFAULT_LOOKBACK_DAYS
from ordermart.workspace import cached, scratch_scope


class MartStream(StreamJob):
    """Base class for streaming jobs that publish to ``marts``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        marts: Sequence[Mart],
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    ):
        if lookback_days < 0:
            raise ValueError(f"a lookback cannot be negative, got {lookback_days}")
        super().__init__(spark, folder)
        self.marts = marts
        self.lookback_days = lookback_days

    def _publish_days(self, summary: DataFrame, days: Collection[date]) -> None:
        """Replace ``days``. A row's process date is the end of its day's lookback, or of a later arrival."""
        process_date = expr(
            f"greatest(business_date + {self.lookback_days}, CAST(max_ingested_at AS DATE))"
        )
        publish(add_run_metadata(summary, process_date), days, self.marts)

    def _post_and_publish(self, ledger: OrderLedger, events: DataFrame) -> list[date]:
        if affected_days := ledger.post(events):
            self._publish_days(ledger.summary(affected_days), affected_days)
        return affected_days


class DailySummaryStream(MartStream):
    """Maintains the same mart that daily batch runs would produce, regardless of input order.

    Lateness depends only on an event's own arrival time. Events past the lookback window go to the backfill queue.
    """

    @property
    def backfill_queue(self) -> BatchTable:
        return BatchTable(self.folder / "backfill_queue", TYPED_EVENT_SCHEMA)

    @property
    def _ledger(self) -> OrderLedger:
        return OrderLedger(self.folder / "ledger")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_valid_events(batch_df)) as events:
            self.backfill_queue.write(
                events.where(lag_days() > self.lookback_days), batch_id
            )
            self._post_and_publish(
                self._ledger, filter_on_time_events(events, self.lookback_days)
            )

    def drain_backfill_queue(self) -> list[date]:
        """Apply the queued late events and return the restated days. Call this only while the stream is stopped.

        An interrupted drain is safe to retry. Batches from a completed drain are not reprocessed.
        """
        marker_dir = self.folder / "drained"
        last_drained_id = max(
            (marker.number for marker in marker_dir.children("through=*")), default=-1
        )
        queued_events = self.backfill_queue.read().where(
            f"batch_id > {last_drained_id}"
        )
        (max_batch_id,) = queued_events.selectExpr("max(batch_id)").first()
        if max_batch_id is None:
            return []
        with scratch_scope():
            restated_days = self._post_and_publish(self._ledger, queued_events)
        (marker_dir / f"through={max_batch_id}").write_text()
        return restated_days


class DayClosingStream(MartStream):
    """Publishes each business day once, after the stream passes its lookback window, and never reads it again.

    Events for a closed day are written to ``diverted``, whereas Spark's built-in watermark would drop them. A single
    bad timestamp could also advance that watermark by decades and close every day. This job instead tracks progress as
    the set of arrival dates of accepted events, ignoring arrivals before the event's own business date. A day closes
    once one of these dates is past its lookback window by at most ``max_jump_days``. Closing is therefore independent
    of batch size, and timestamps further in the future do not trigger it. Days preceding an outage longer than
    ``max_jump_days`` stay open until the limit is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        marts: Sequence[Mart],
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
        max_jump_days: int = 7,
    ):
        super().__init__(spark, folder, marts, lookback_days)
        self.max_jump_days = max_jump_days
        self.diverted = BatchTable(self.folder / "diverted", TYPED_EVENT_SCHEMA)
        self._orders = DayTable(self.folder / "orders", TYPED_EVENT_SCHEMA)
        self._progress = BatchMetadata(
            self.folder / "progress", {"reached": [], "open": []}
        )

    def _is_closed(self, day: date, arrival_days: set[int]) -> bool:
        first_late_day = day.toordinal() + self.lookback_days + 1
        return not arrival_days.isdisjoint(
            range(first_late_day, first_late_day + self.max_jump_days)
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        progress = self._progress.read(batch_id)
        arrival_days, open_days = set(progress["reached"]), set(
            map(date.fromordinal, progress["open"])
        )
        with cached(
            parse_valid_events(batch_df).withColumn("lag", lag_days())
        ) as events:
            on_time_by_day = events.where(f"lag <= {self.lookback_days}").groupBy(
                "business_date"
            )
            day_stats = on_time_by_day.agg(
                count("*"), expr("collect_set(IF(lag >= 0, lag, NULL))")
            ).collect()
            day_sizes = {
                day: row_count
                for day, row_count, _ in day_stats
                if not self._is_closed(day, arrival_days)
            }
            is_accepted = on_days(day_sizes) & (col("lag") <= self.lookback_days)
            self.diverted.write(events.where(~is_accepted), batch_id)
            self._orders.write(
                get_latest_events(events.where(is_accepted)), batch_id, day_sizes
            )
        arrival_days |= {
            day.toordinal() + lag
            for day, _, lags in day_stats
            if day in day_sizes
            for lag in lags
        }
        open_days |= day_sizes.keys()
        if days_to_close := {
            day for day in open_days if self._is_closed(day, arrival_days)
        }:
            self._publish_days(
                summarise_orders(self._orders.read(days_to_close)), days_to_close
            )
        remaining_open_days = sorted(
            day.toordinal() for day in open_days - days_to_close
        )
        self._progress.write(
            {"reached": sorted(arrival_days), "open": remaining_open_days}, batch_id
        )

    def open_orders(self) -> DataFrame:
        """Return the latest event per order and business date for the days that are still open."""
        return get_latest_events(
            self._orders.read(
                [date.fromordinal(day) for day in self._progress.read()["open"]]
            )
        )

    def report(self) -> DataFrame:
        """Return published metrics for ``closed`` days and provisional ones for open days, with diverted counts."""
        mart_df = self.marts[0].read().drop(*RUN_METADATA_COLUMNS)
        arrival_days = set(self._progress.read()["reached"])
        diverted_counts = (
            self.diverted.read()
            .groupBy(*SUMMARY_KEY)
            .agg(expr("count(*) AS diverted_events"))
        )
        days = (
            mart_df.select("business_date")
            .union(diverted_counts.select("business_date"))
            .distinct()
            .collect()
        )
        is_closed = on_days(
            [day for (day,) in days if self._is_closed(day, arrival_days)]
        )
        metrics = mart_df.where(is_closed).unionByName(
            summarise_orders(self.open_orders())
        )
        return (
            metrics.join(diverted_counts, list(SUMMARY_KEY), "full")
            .fillna(0)
            .withColumn("closed", is_closed)
        )
