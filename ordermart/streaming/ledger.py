"""Incremental maintenance of the mart's aggregates, using signed deltas instead of recomputing whole days.

When an order-day gets a newer event, its previous state is retracted (sign -1) and the new one is added (sign +1).
Counts and amounts are additive. A customer is counted in a group while the signs of their entries there have a
positive sum. The latest arrival time is not additive, so totals are bucketed by arrival minute: the maximum lies in
the last bucket that still has orders, and only that bucket's entries are examined.

Both tables are append-only. Stored entries are looked up with key-filtered scans, so shuffle and write volume scale
with the size of the batch, not with the size of the affected days.
"""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from ordermart.files import Location
from ordermart.functions.money import to_decimal, round_to_cents
from ordermart.functions.temporal import time_bucket
from ordermart.operators.latest import get_latest_events
from ordermart.schema import ARRIVAL_ORDER, ORDER_DAY_KEY, PAYLOAD_COLUMNS, SUMMARY_KEY
from ordermart.sinks.partitioned import count_events_by_day
from ordermart.streaming.tables import DayTable, filter_by_keys
from ordermart.workspace import create_scratch_table

_STATE_COLUMNS = (*ORDER_DAY_KEY, *ARRIVAL_ORDER, *PAYLOAD_COLUMNS)
_ENTRY_SCHEMA = """order_id bigint, business_date date, ingested_at timestamp_ntz, event_id bigint, customer_id bigint,
    status string, amount double, minute bigint, sign int"""
_TOTAL_SCHEMA = """business_date date, status string, minute bigint, orders bigint, amounts bigint,
    amount decimal(38, 6), customers bigint"""
_ABANDONED = "abandoned"


class OrderLedger:
    """A changelog of signed order states and their totals, stored under ``folder``.

    Each posting gets a new id and becomes visible once it is marked complete. Posting events is idempotent.
    """

    def __init__(self, folder: Location):
        self._postings = folder / "postings"
        self._entries = DayTable(folder / "entries", _ENTRY_SCHEMA)
        self._totals = DayTable(folder / "totals", _TOTAL_SCHEMA, sorted_by="minute")

    def _last_posting(self) -> tuple[int, list[int]]:
        """Return the id of the last committed posting, and the ids of earlier postings that never committed."""
        posting = self._postings.last_complete_child("posting")
        return (
            (posting.number, json.loads((posting / _ABANDONED).read_text()))
            if posting
            else (0, [])
        )

    def _read(self, table: DayTable, days: Collection[date]) -> DataFrame:
        last_id, abandoned_ids = self._last_posting()
        return table.read(days).where(
            (col("batch_id") <= last_id) & ~col("batch_id").isin(abandoned_ids)
        )

    def known_days(self, days: Collection[date]) -> set[date]:
        """Return the subset of ``days`` that already have posted events."""
        return {
            day
            for (day,) in self._read(self._totals, days)
            .select("business_date")
            .distinct()
            .collect()
        }

    def post(self, events: DataFrame) -> list[date]:
        """Apply the parsed, valid ``events`` to the ledger and return their business dates."""
        incoming = create_scratch_table(
            get_latest_events(events.select(*_STATE_COLUMNS))
        )
        counts_by_day = count_events_by_day(incoming)
        if not counts_by_day:
            return []
        stored = self._read(self._entries, counts_by_day)
        incoming_count = sum(counts_by_day.values())
        previous_states = filter_by_keys(
            stored.where("sign = 1"), incoming, ORDER_DAY_KEY, incoming_count
        )
        changes = create_scratch_table(
            _compute_signed_changes(incoming, previous_states)
        )
        customer_history = filter_by_keys(
            stored, changes, ["business_date", "customer_id"], 2 * incoming_count
        )

        (last_id, abandoned_ids), posting = (
            self._last_posting(),
            self._postings.next_child("posting"),
        )
        (posting / _ABANDONED).write_text(
            json.dumps([*abandoned_ids, *range(last_id + 1, posting.number)])
        )
        self._totals.write(
            _compute_total_deltas(changes, customer_history), posting.number, {}
        )
        self._entries.write(changes, posting.number, counts_by_day)
        posting.mark_complete()
        return sorted(counts_by_day)

    def summary(self, days: Collection[date]) -> DataFrame:
        """Return the summary for ``days``, equivalent to running ``summarise_orders`` on all their posted events."""
        totals = self._read(self._totals, days)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("orders", "amounts", "amount", "customers")
        ]
        minute_totals = totals.groupBy(*SUMMARY_KEY, "minute").agg(*sum_exprs)
        group_totals = minute_totals.groupBy(*SUMMARY_KEY).agg(
            *sum_exprs, expr("max(IF(orders > 0, minute, NULL)) AS minute")
        )
        group_totals = create_scratch_table(group_totals.where("orders > 0"))
        last_bucket_entries = filter_by_keys(
            self._read(self._entries, days),
            group_totals,
            ["business_date", "minute"],
            group_totals.count(),
        )
        orders_by_timestamp = last_bucket_entries.groupBy(
            *SUMMARY_KEY, "ingested_at"
        ).agg(F.sum("sign").alias("orders"))
        latest_arrivals = (
            orders_by_timestamp.where("orders > 0")
            .groupBy(*SUMMARY_KEY)
            .agg(F.max("ingested_at").alias("max_ingested_at"))
        )
        return group_totals.join(latest_arrivals, list(SUMMARY_KEY)).select(
            *SUMMARY_KEY,
            col("orders").alias("orders_count"),
            col("customers").alias("customers_count"),
            when(col("amounts") > 0, round_to_cents("amount")).alias("total_amount"),
            "max_ingested_at",
        )


def _compute_signed_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming states newer than any stored for their order-day (+1), and the states they supersede (-1)."""
    previous = get_latest_events(stored.select(*_STATE_COLUMNS)).select(
        *ORDER_DAY_KEY, struct(*_STATE_COLUMNS).alias("former")
    )
    joined = incoming.select(*ORDER_DAY_KEY, struct(*_STATE_COLUMNS).alias("new")).join(
        previous, list(ORDER_DAY_KEY), "left"
    )
    upserts = joined.where(
        "former IS NULL OR (new.ingested_at, new.event_id) > (former.ingested_at, former.event_id)"
    )
    changes = upserts.selectExpr("stack(2, new, 1, former, -1) AS (state, sign)").where(
        "state IS NOT NULL"
    )
    return changes.select("state.*", "sign").withColumn(
        "minute", time_bucket("ingested_at", 60)
    )


def _compute_total_deltas(changes: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Aggregate ``changes`` into deltas to the totals. ``customer_history`` holds their customers' stored entries."""
    order_deltas = changes.groupBy(*SUMMARY_KEY, "minute").agg(
        F.sum("sign").alias("orders"),
        F.sum(when(to_decimal().isNotNull(), col("sign"))).alias("amounts"),
        F.sum(to_decimal("sign * amount")).alias("amount"),
    )
    customer_key = [*SUMMARY_KEY, "customer_id"]
    signs = changes.selectExpr(*customer_key, "sign", "0 AS before").union(
        customer_history.selectExpr(*customer_key, "sign", "sign")
    )
    by_customer = signs.where("customer_id IS NOT NULL").groupBy(*customer_key)
    customer_deltas = by_customer.agg(
        expr("int(sum(sign) > 0) - int(sum(before) > 0) AS joined")
    )
    return order_deltas.unionByName(
        customer_deltas.groupBy(*SUMMARY_KEY).agg(F.sum("joined").alias("customers")),
        True,
    )
