"""Streaming jobs that track per-order state and payment timeouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from ordermart.functions.temporal import instant_at, microseconds
from ordermart.operators.latest import first_per_key, latest_state
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.payments import first_payments
from ordermart.operators.skew import measure_order_distribution
from ordermart.schema import (
    ARRIVAL_ORDER,
    ORDER_DAY_KEY,
    PAYLOAD_COLUMNS,
    TYPED_EVENT_SCHEMA,
    extend_schema,
)
from ordermart.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob
from ordermart.streaming.tables import (
    BatchTable,
    BatchStateTable,
    DayTable,
    BatchMetadata,
    filter_by_keys,
)
from ordermart.workspace import (
    cached,
    default_settings,
    create_local_dataframe,
    create_scratch_table,
)

_STATE_SCHEMA = extend_schema(
    TYPED_EVENT_SCHEMA, events=LongType(), first_ingested_at=TimestampNTZType()
)
_MATCHING_COLUMNS = (*ORDER_DAY_KEY, *ARRIVAL_ORDER, "status")
_MATCHING_SCHEMA = StructType([TYPED_EVENT_SCHEMA[name] for name in _MATCHING_COLUMNS])
_ALERT_SCHEMA = "order_id bigint, business_date date, pending_at timestamp_ntz"
_OUTCOME_SCHEMA = f"{_ALERT_SCHEMA}, paid_at timestamp_ntz, outcome string"


class OrderStateStream(StreamJob):
    """Tracks the latest event per order and business date, and writes the states updated by each batch.

    The latest event is a max aggregate, so the result is independent of input order. There is no watermark, so late
    events are never dropped.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.changes = BatchTable(self.folder / "changes", _STATE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_valid_events(stream_df)
            .groupBy(*ORDER_DAY_KEY)
            .agg(
                latest_state(*PAYLOAD_COLUMNS, "source_file").alias("latest"),
                expr("count(*) AS events"),
                expr("min(ingested_at) AS first_ingested_at"),
            )
            .selectExpr("* EXCEPT (latest)", "latest.*")
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.write(batch_df, batch_id)

    def states(self) -> DataFrame:
        """Read the current state of each order and business date from the state store.

        The store holds no history, so no shuffle is needed.
        """
        if not (self.folder / "checkpoint/commits").children("[0-9]*"):
            return create_local_dataframe(self.spark, [], _STATE_SCHEMA)
        with default_settings(self.spark, self.settings):
            state_df = (
                self.spark.read.format("statestore")
                .load(self.checkpoint_path)
                .select("key.*", "value.*")
            )
        aggregates = state_df.toDF(
            *ORDER_DAY_KEY, "latest", "events", "first_ingested_at"
        )
        return aggregates.select("*", "latest.*").to(_STATE_SCHEMA)


class PaymentTimeoutStream(StreamJob):
    """Matches pending orders to their payments in a stream ordered by arrival time.

    An order is ``paid`` if a payment arrives within ``timeout_hours`` of its earliest pending event. Otherwise it is
    ``timed_out``, with one row in ``alerts``, once any event arrives after that deadline. Timeouts are based on the
    events' arrival timestamps, not wall-clock time.

    The outcome history is append-only. Each batch processes only its own orders and those that expire during it.
    """

    def __init__(self, spark: SparkSession, folder: str, timeout_hours: int = 48):
        super().__init__(spark, folder)
        self.timeout_hours = timeout_hours
        self.alerts = BatchTable(self.folder / "alerts", _ALERT_SCHEMA)
        self._history = DayTable(self.folder / "history", _OUTCOME_SCHEMA)
        self._last_payments = BatchStateTable(
            self.folder / "last_payments", _MATCHING_SCHEMA
        )
        # Latest arrival time for each business date that may still have unexpired deadlines.
        self._clocks = BatchMetadata(self.folder / "clocks", {})

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Prune columns here, because a projection in ``on_batch`` is not pushed down to the source.
        return stream_df.select(*_MATCHING_COLUMNS)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        timeout_us = self.timeout_hours * 3_600_000_000
        prev_max_ts = {
            date.fromisoformat(day): ts
            for day, ts in self._clocks.read(batch_id).items()
        }
        new_events = parse_valid_events(batch_df.select(*_MATCHING_COLUMNS))
        with cached(
            new_events.unionByName(self._last_payments.read(batch_id))
        ) as events:
            day_stats = (
                events.groupBy("business_date")
                .agg(count("*"), F.max(microseconds("ingested_at")))
                .collect()
            )
            max_ts = prev_max_ts | {
                day: max(ts, prev_max_ts.get(day, 0)) for day, _, ts in day_stats
            }
            prev_us, now_us = (
                max(ts_by_day.values(), default=0)
                for ts_by_day in (prev_max_ts, max_ts)
            )
            history = self._history.read(max_ts).where(f"batch_id < {batch_id}")
            expired = history.where(
                microseconds("pending_at").between(
                    prev_us - timeout_us, now_us - timeout_us - 1
                )
            )
            pending = create_scratch_table(_to_pending_events(expired))
            candidates = events.where("status IN ('pending', 'paid')").unionByName(
                pending, allowMissingColumns=True
            )
            new_outcomes = create_scratch_table(
                self._new_outcomes(candidates, history, timeout_us, now_us)
            )
            self.alerts.write(new_outcomes.where("outcome = 'timed_out'"), batch_id)
            self._history.write(
                new_outcomes,
                batch_id,
                {day: row_count for day, row_count, _ in day_stats},
            )
            # Carry over payments at the latest timestamp, as they may match a pending event in the next batch.
            latest_payments = events.where("status = 'paid'").where(
                col("ingested_at") == instant_at(now_us)
            )
            self._last_payments.write(latest_payments, batch_id)
        self._clocks.write(
            {str(day): ts for day, ts in max_ts.items() if ts + timeout_us >= now_us},
            batch_id,
        )

    @staticmethod
    def _new_outcomes(
        events: DataFrame, history: DataFrame, timeout_us: int, now_us: int
    ) -> DataFrame:
        stats = measure_order_distribution(events)
        existing = create_scratch_table(
            filter_by_keys(history, events, ORDER_DAY_KEY, stats.total_rows)
        )
        payments = first_payments(
            events.unionByName(_to_pending_events(existing), allowMissingColumns=True),
            stats,
        )
        deadline = microseconds("pending_at") + timeout_us
        paid_on_time = microseconds("paid_at") <= deadline
        outcome = (
            when(paid_on_time, "paid")
            .when(deadline < now_us, "timed_out")
            .otherwise("waiting")
        )
        outcomes = payments.withColumns(
            {"paid_at": when(paid_on_time, col("paid_at")), "outcome": outcome}
        )
        # A resent event must not reopen a paid or timed-out order, or duplicate an existing waiting record.
        previous = _get_latest_outcomes(existing).select(
            *ORDER_DAY_KEY, struct("outcome", "pending_at").alias("former")
        )
        is_new_or_changed = "former IS NULL OR former.outcome = 'waiting' AND former <> struct(outcome, pending_at)"
        return (
            outcomes.join(previous, list(ORDER_DAY_KEY), "left")
            .where(is_new_or_changed)
            .drop("former")
        )

    def outcomes(self) -> DataFrame:
        """Return the latest outcome per order and business date that was ever pending, including ``waiting`` ones."""
        return _get_latest_outcomes(self._history.read())


def _get_latest_outcomes(history: DataFrame) -> DataFrame:
    return first_per_key(history, ORDER_DAY_KEY, ["batch_id DESC"]).drop("batch_id")


def _to_pending_events(history: DataFrame) -> DataFrame:
    waiting_orders = history.where("outcome = 'waiting'")
    return waiting_orders.selectExpr(
        *ORDER_DAY_KEY, "'pending' AS status", "pending_at AS ingested_at"
    )
