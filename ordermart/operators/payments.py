"""Match pending orders with their payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.skew import (
    KeyDistribution,
    measure_order_distribution,
    with_group_aggregates,
)
from ordermart.schema import ORDER_DAY_KEY


def first_payments(
    event_log: DataFrame, distribution: KeyDistribution | None = None
) -> DataFrame:
    """Return the earliest ``pending_at`` and the first ``paid_at`` at or after it, per order and business date.

    Orders that were never pending are excluded. To save a scan, pass an existing ``measure_order_distribution``
    result for these events as ``distribution``.
    """
    events = event_log.where("status IN ('pending', 'paid')")
    distribution = distribution or measure_order_distribution(events)
    pending_at = expr("min(IF(status = 'pending', ingested_at, NULL))")
    return (
        with_group_aggregates(
            parse_valid_events(events),
            ORDER_DAY_KEY,
            ["event_id"],
            distribution,
            pending_at=pending_at,
        )
        .where("ingested_at >= pending_at")
        .groupBy(*ORDER_DAY_KEY, "pending_at")
        .agg(expr("min(IF(status = 'paid', ingested_at, NULL)) AS paid_at"))
    )
