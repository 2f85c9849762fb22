"""Compact the log without changing the result of any run.

Every run's cutoff is at midnight, so only the latest event per order-day and UTC arrival date can ever be selected.
The superseded events are safe to drop.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType

from ordermart.operators.latest import latest_state
from ordermart.operators.parsing import restore_raw_text, parse_events
from ordermart.schema import ARRIVAL_ORDER, EVENT_SCHEMA, ORDER_DAY_KEY, extend_schema
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.lock import exclusive

# ``absorbed`` counts the events dropped in favour of a retained event; null for events loaded since the last compaction.
COMPACTED_SCHEMA = extend_schema(EVENT_SCHEMA, absorbed=LongType())


def compact_events(log: DataFrame) -> DataFrame:
    """Return the latest raw event per order-day and arrival date. All unparseable events are kept for later repair."""
    events = parse_events(log, keep_text=True)
    value_columns = [
        name
        for name in events.columns
        if name not in (*ORDER_DAY_KEY, *ARRIVAL_ORDER, "absorbed")
    ]
    prior_absorbed_expr = (
        "coalesce(sum(absorbed), 0)" if "absorbed" in log.columns else "0"
    )
    compacted = events.groupBy(
        *ORDER_DAY_KEY,
        expr("CAST(ingested_at AS DATE) AS arrival_date"),
        expr(
            "IF(business_date IS NULL OR ingested_at IS NULL, event_id, NULL) AS unreadable_id"
        ),
    ).agg(
        latest_state(*value_columns).alias("latest"),
        expr(f"count(*) - 1 + {prior_absorbed_expr} AS absorbed"),
    )
    return restore_raw_text(
        compacted.select(*ORDER_DAY_KEY, "latest.*", "absorbed")
    ).selectExpr(*COMPACTED_SCHEMA.names)


def compact_log(log: EventLog) -> None:
    """Compact the stored log. The old log stays active until the new log and the removed ids are fully written."""
    with exclusive(log.lock):
        log.keep_only(compact_events(log.read(schema=COMPACTED_SCHEMA)))
