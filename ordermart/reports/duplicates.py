"""Reports on duplicates that deduplication by order and business day mishandles or misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ordermart.functions.money import to_decimal, round_to_cents
from ordermart.operators.components import connected_components
from ordermart.operators.latest import (
    first_per_key,
    first_state,
    get_latest_events,
    latest_state,
    top_n_per_key,
)
from ordermart.operators.parsing import parse_events_with_valid_date, parse_valid_events
from ordermart.operators.sequences import (
    Sequences,
    lead_row,
    forward_fill,
    backward_fill,
    position,
    lag_row,
)
from ordermart.operators.skew import measure_order_distribution, with_group_aggregates
from ordermart.schema import ARRIVAL_ORDER, ORDER_DAY_KEY
from ordermart.workspace import checkpoint


def find_stale_overwrites(log: DataFrame) -> DataFrame:
    """Return order-days whose latest event repeats an older payload and may have reverted an intervening update."""
    payloads = (
        parse_valid_events(log)
        .groupBy(*ORDER_DAY_KEY, "customer_id", "status", to_decimal())
        .agg(
            first_state().alias("first"), latest_state("status", "amount").alias("last")
        )
    )
    # The most recent payload is the current one; the second most recent is the one it overwrote.
    payload_pairs = (
        top_n_per_key(
            payloads,
            ORDER_DAY_KEY,
            [f"last.{name} DESC" for name in ARRIVAL_ORDER],
            2,
            "recency",
        )
        .groupBy(*ORDER_DAY_KEY)
        .agg(
            expr("max(IF(recency = 1, first, NULL)) AS original"),
            expr("max(IF(recency = 1, last, NULL)) AS winning"),
            expr("max(IF(recency = 2, last, NULL)) AS overwritten"),
        )
    )
    stale_overwrites = payload_pairs.where(
        "original < struct(overwritten.ingested_at, overwritten.event_id)"
    )
    detail_exprs = (
        f"{event}.{name} AS {event}_{name}"
        for event in ("winning", "overwritten")
        for name in ("event_id", "status", "amount")
    )
    return stale_overwrites.selectExpr(
        *ORDER_DAY_KEY, "original.event_id AS original_event_id", *detail_exprs
    )


def find_cross_day_orders(log: DataFrame) -> DataFrame:
    """Return orders that the mart counts on multiple business days, with the excess over their latest amount."""
    orders = (
        get_latest_events(parse_valid_events(log))
        .groupBy("order_id")
        .agg(
            expr("count(*) AS days"),
            expr("min(business_date) AS first_date"),
            expr("max(business_date) AS last_date"),
            latest_state("business_date", "amount").alias("latest"),
            F.sum(to_decimal()).alias("counted"),
        )
    )
    return orders.where("days > 1").select(
        "order_id",
        "days",
        "first_date",
        "last_date",
        expr("latest.business_date AS current_business_date"),
        round_to_cents("counted").alias("counted_amount"),
        round_to_cents(col("counted") - to_decimal("latest.amount")).alias(
            "excess_amount"
        ),
    )


def find_double_submissions(log: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Group orders with the same customer, day and amount, each placed within ``within_seconds`` of the previous one.

    Only consecutive orders are compared, which avoids pairwise comparisons for high-volume customers.
    """
    first_events = first_per_key(parse_valid_events(log), ORDER_DAY_KEY, ARRIVAL_ORDER)
    first_events = checkpoint(
        first_events.select(
            *ORDER_DAY_KEY,
            "customer_id",
            "amount",
            "ingested_at",
            to_decimal().alias("value"),
        )
    )
    max_gap = f"INTERVAL {within_seconds} SECONDS"
    is_near_previous = f"ingested_at - before.ingested_at <= {max_gap}"
    is_near_next = f"after.ingested_at - ingested_at <= {max_gap}"
    duplicate_orders = (
        Sequences.of(
            first_events,
            ["customer_id", "business_date", "value"],
            ["ingested_at", "order_id"],
        )
        .annotate(
            place=position(),
            before=lag_row("ingested_at"),
            after=lead_row("ingested_at"),
        )
        .where(f"{is_near_previous} OR {is_near_next}")
        .annotate(
            opener=forward_fill(
                f"IF({is_near_previous}, NULL, struct(place, order_id))"
            ),
            last_place=backward_fill(f"IF({is_near_next}, NULL, place)"),
        )
    )
    return duplicate_orders.rows.selectExpr(
        *ORDER_DAY_KEY,
        "customer_id",
        "amount",
        "ingested_at",
        "opener.order_id AS first_order_id",
        "last_place - opener.place + 1 AS group_size",
    )


def group_linked_customers(log: DataFrame) -> DataFrame:
    """Group customer ids connected by reassigned orders; each group may be one person counted several times.

    Uses every event with a valid business date. The group id is the smallest customer id in the group.
    """
    events = parse_events_with_valid_date(
        log.select("event_id", *ORDER_DAY_KEY, "customer_id")
    )
    # An edge to the order-day's smallest customer id connects all its customers without generating every pair.
    with_min_customer = with_group_aggregates(
        events,
        ORDER_DAY_KEY,
        ["event_id"],
        measure_order_distribution(log),
        anchor=F.min("customer_id"),
    )
    edges = checkpoint(with_min_customer.select("customer_id", "anchor").distinct())
    components = with_group_aggregates(
        connected_components(edges).withColumnRenamed("node", "customer_id"),
        ["component"],
        ["customer_id"],
        group_id=F.min("customer_id"),
        group_size=count("*"),
    )
    customers = (
        edges.select("customer_id").distinct().join(components, "customer_id", "left")
    )
    return customers.selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
