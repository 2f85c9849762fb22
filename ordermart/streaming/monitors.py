"""Streaming monitors for event volume and lateness in sliding windows, and for resend bursts."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
    window,
)

from ordermart.functions.temporal import instant_at, lag_days, microseconds
from ordermart.operators.latest import first_per_key
from ordermart.operators.parsing import (
    parse_valid_events,
    parse_events_with_valid_timestamp,
)
from ordermart.schema import ORDER_DAY_KEY, TYPED_EVENT_SCHEMA
from ordermart.streaming.job import StreamJob
from ordermart.streaming.tables import BatchTable, BatchStateTable, BatchMetadata
from ordermart.window import DEFAULT_LOOKBACK_DAYS
from ordermart.workspace import cached

logger = logging.getLogger(__name__)

_MICROSECOND = timedelta(microseconds=1)
_MICROSECONDS_PER_DAY = timedelta(days=1) // _MICROSECOND
_BURST_SCHEMA = "order_id long, business_date date, burst_start timestamp_ntz, burst_end timestamp_ntz, events long"
_BURST_TIME_COLUMNS = ("burst_start", "burst_end")


class ArrivalWindowStream(StreamJob):
    """Counts arrivals in one-hour windows that slide every 15 minutes, and publishes the windows each batch updates.

    The state is only four counters per window, so no watermark is needed and late events are never dropped.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    ):
        super().__init__(spark, folder)
        self.lookback_days = lookback_days
        self.changes = BatchTable(
            self.folder / "changes",
            "window_start timestamp_ntz, events long, bad_day_events long, late_events long, too_late_events long",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            parse_events_with_valid_timestamp(stream)
            .withColumn("lag_days", lag_days())
            .groupBy(
                window("ingested_at", "60 minutes", "15 minutes")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                expr("count(*) AS events"),
                expr("count_if(business_date IS NULL) AS bad_day_events"),
                expr("count_if(lag_days > 0) AS late_events"),
                expr(f"count_if(lag_days > {self.lookback_days}) AS too_late_events"),
            )
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.write(batch, batch_id)

    def windows(self) -> DataFrame:
        """Return the latest published counts for each window."""
        return first_per_key(
            self.changes.read(), ["window_start"], ["batch_id DESC"]
        ).drop("batch_id")


def _day_number(time_column: str) -> Column:
    """Return the calendar day number for ``time_column``, which is given in ``microseconds``."""
    return call_function("div", col(time_column), lit(_MICROSECONDS_PER_DAY))


def _latest_arrival_near(
    time_column: str, max_arrivals: dict[int, int], days_ahead: int
) -> Column:
    """Return the latest arrival seen from the date of ``time_column`` to ``days_ahead`` days later, or 0 if none."""
    lookahead_arrivals = {
        day - offset: arrival
        for day, arrival in sorted(max_arrivals.items())
        for offset in range(days_ahead + 1)
    }
    map_entries = ", ".join(
        f"{day}L, {arrival}L"
        for day, arrival in sorted(lookahead_arrivals.items(), reverse=True)
    )
    return (
        coalesce(expr(f"map({map_entries})")[_day_number(time_column)], lit(0))
        if lookahead_arrivals
        else lit(0)
    )


def _merge_bursts(sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each order-day's sessions that are within ``gap`` of each other. All times are in ``microseconds``."""
    agg_exprs = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
    ]
    agg_exprs.append(F.sum("events").alias("events"))
    # Pre-aggregate sessions starting in the same gap-sized bucket, so a resend loop cannot skew the shuffle.
    bucket = call_function("div", col("burst_start"), lit(gap + 1))
    ordered_window = Window.partitionBy(*ORDER_DAY_KEY).orderBy("burst_start")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "first_start": F.min("burst_start").over(cumulative_window),
        "reach": F.max("burst_end").over(cumulative_window),
        "total": F.sum("events").over(cumulative_window),
        "next_start": lead("burst_start").over(ordered_window),
    }
    buckets = (
        sessions.groupBy(*ORDER_DAY_KEY, bucket)
        .agg(*agg_exprs)
        .withColumns(window_columns)
    )
    # Keep only each session's last bucket. Derive its start and event count from the previous session's last bucket.
    return buckets.where(f"next_start IS NULL OR next_start > reach + {gap}").select(
        *ORDER_DAY_KEY,
        coalesce(lag("next_start").over(ordered_window), "first_start").alias(
            "burst_start"
        ),
        col("reach").alias("burst_end"),
        (col("total") - lag("total", default=0).over(ordered_window)).alias("events"),
    )


class ResendBurstStream(StreamJob):
    """Detects bursts: sessions of at least ``min_events`` events for one order-day, at most ``gap`` apart.

    A session is kept in state across batches until the watermark passes it, and is then published. Events should be
    ordered by ascending arrival time, to within ``allowed_lateness``. Any later event might belong to a published
    session, so it is written to ``diverted`` and counted. The watermark uses only arrivals from the same day and the
    next few, so a timestamp with extreme clock skew neither closes sessions nor diverts events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=10),
        min_events: int = 3,
        allowed_lateness: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.min_events = min_events
        self.disorder = allowed_lateness
        self.finished = BatchTable(self.folder / "bursts", _BURST_SCHEMA)
        self.diverted = BatchTable(self.folder / "diverted", TYPED_EVENT_SCHEMA)
        self._open_runs = BatchStateTable(self.folder / "open_runs", _BURST_SCHEMA)
        # The latest arrival time seen for each calendar day.
        self._clocks = BatchMetadata(self.folder / "clocks", {})

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        gap = self.gap // _MICROSECOND
        allowed_lateness = self.disorder // _MICROSECOND
        days_ahead = (gap + allowed_lateness) // _MICROSECONDS_PER_DAY + 1
        max_arrivals = {
            int(day): arrival for day, arrival in self._clocks.read(batch_id).items()
        }
        # Look one day further ahead than when closing sessions, so events for a closed session are always diverted.
        is_too_late = col("arrival") + allowed_lateness < _latest_arrival_near(
            "arrival", max_arrivals, days_ahead + 1
        )
        # Only diverted events need the full row.
        late_event = when(is_too_late, struct("*")).alias("late_event")
        parsed_events = parse_valid_events(batch).withColumn(
            "arrival", microseconds("ingested_at")
        )
        with cached(
            parsed_events.select(*ORDER_DAY_KEY, "arrival", late_event)
        ) as events:
            self.diverted.write(
                events.where("late_event IS NOT NULL").select("late_event.*"), batch_id
            )
            daily_stats = (
                events.groupBy(_day_number("arrival"))
                .agg(F.max("arrival"), count("late_event"))
                .collect()
            )
            max_arrivals |= {
                day: max(arrival, max_arrivals.get(day, 0))
                for day, arrival, _ in daily_stats
            }
            new_sessions = events.where("late_event IS NULL").selectExpr(
                *ORDER_DAY_KEY, "arrival", "arrival", "1L"
            )
            open_sessions = self._open_runs.read(batch_id).withColumns(
                {name: microseconds(name) for name in _BURST_TIME_COLUMNS}
            )
            is_closed = col(
                "burst_end"
            ) + gap + allowed_lateness < _latest_arrival_near(
                "burst_end", max_arrivals, days_ahead
            )
            merged_sessions = _merge_bursts(
                open_sessions.union(new_sessions), gap
            ).withColumn("ended", is_closed)
            burst_candidates = merged_sessions.where(
                f"events >= {self.min_events} OR NOT ended"
            )
            with cached(
                burst_candidates.withColumns(
                    {name: instant_at(name) for name in _BURST_TIME_COLUMNS}
                )
            ) as sessions:
                self.finished.write(sessions.where("ended"), batch_id)
                self._open_runs.write(sessions.where("NOT ended"), batch_id)
        if diverted_count := sum(late_count for *_, late_count in daily_stats):
            logger.warning(
                "diverted %d event(s) of batch %d that were read too late",
                diverted_count,
                batch_id,
            )
        self._clocks.write(max_arrivals, batch_id)

    def bursts(self) -> DataFrame:
        """Return the published bursts and those that are still open."""
        next_batch_id = self._clocks.next_batch()
        closed_bursts = (
            self.finished.read().where(f"batch_id < {next_batch_id}").drop("batch_id")
        )
        return closed_bursts.union(
            self._open_runs.read(next_batch_id).where(f"events >= {self.min_events}")
        )
