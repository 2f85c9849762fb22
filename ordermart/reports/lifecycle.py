"""Order status transitions and wait times. Consecutive events with the same status form one status period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from ordermart.functions.money import to_decimal, round_to_cents
from ordermart.functions.temporal import seconds_between
from ordermart.operators.latest import get_latest_events
from ordermart.operators.markov import compute_absorption_probabilities
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.payments import first_payments
from ordermart.operators.sequences import Sequences, lead_row, position, lag_row, size
from ordermart.operators.skew import with_group_aggregates
from ordermart.reports.history import build_order_histories
from ordermart.schema import ORDER_DAY_KEY
from ordermart.window import DEFAULT_LOOKBACK_DAYS
from ordermart.workspace import checkpoint


def count_status_transitions(log: DataFrame) -> DataFrame:
    """Count transitions for each pair of statuses, with the mean time spent in the source status."""
    transitions = (
        build_order_histories(log)
        .annotate(before=lag_row("status"))
        .where("before IS NULL OR before.status <> status")
        .annotate(next_stay=lead_row("status", "ingested_at"))
        .where("next_stay IS NOT NULL")
    )
    transition_stats = transitions.rows.groupBy(
        expr("status AS from_status"), expr("next_stay.status AS to_status")
    ).agg(
        expr("count(*) AS transitions"),
        count_distinct(*ORDER_DAY_KEY).alias("orders"),
        F.sum(seconds_between("ingested_at", "next_stay.ingested_at"))
        .cast("double")
        .alias("seconds"),
    )
    transition_stats = with_group_aggregates(
        checkpoint(transition_stats),
        ["from_status"],
        ["to_status"],
        leaving=F.sum("transitions"),
    )
    return transition_stats.selectExpr(
        "* EXCEPT (seconds, leaving)",
        "seconds / transitions AS mean_seconds",
        "transitions / leaving AS share",
    )


def compute_outcome_probabilities(log: DataFrame) -> DataFrame:
    """Compute the probability that an order in ``status`` ends in ``final_status``, based on observed transitions."""
    period_ends = (
        build_order_histories(log)
        .annotate(after=lead_row("status"))
        .where("after IS NULL OR after.status <> status")
        .rows
    )
    transition_counts = period_ends.groupBy(
        expr("status AS source"), expr("after.status AS target")
    ).count()
    return compute_absorption_probabilities(transition_counts).toDF(
        "status", "final_status", "probability"
    )


def compute_daily_backlog(
    log: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Count the orders pending at the end of each date with arrivals, and how many belong to frozen days."""
    events = parse_valid_events(log).withColumn(
        "since", expr("CAST(ingested_at AS DATE)")
    )
    # Deduplicate to one state per order-day and calendar date so that resends do not inflate the window partitions.
    states = get_latest_events(events, keys=(*ORDER_DAY_KEY, "since")).selectExpr(
        "amount",
        "status = 'pending' AS pending",
        "since",
        f"lead(since) OVER (PARTITION BY {', '.join(ORDER_DAY_KEY)} ORDER BY since) AS until",
        f"greatest(since, business_date + {lookback_days + 1}) AS frozen_since",
    )
    intervals = states.groupBy(
        "since", "until", expr("least(frozen_since, until) AS frozen_since")
    ).agg(
        expr("count_if(pending) AS orders"),
        F.sum(to_decimal("IF(pending, amount, 0)")).alias("amount"),
    )
    deltas = intervals.selectExpr("""stack(3, since, true, orders, amount, 0L,
                    frozen_since, false, 0L, NULL, orders,
                    until, false, 0 - orders, 0 - amount, 0 - orders
           ) AS (as_of_date, has_arrivals, orders, amount, frozen)""")
    # The running sums use an unpartitioned window, but it holds only one row per calendar date.
    backlog = (
        deltas.where("as_of_date IS NOT NULL")
        .groupBy("as_of_date")
        .agg(
            expr("any(has_arrivals) AS has_arrivals"),
            expr("sum(sum(orders)) OVER (ORDER BY as_of_date) AS pending_orders"),
            round_to_cents(expr("sum(sum(amount)) OVER (ORDER BY as_of_date)")).alias(
                "pending_amount"
            ),
            expr("sum(sum(frozen)) OVER (ORDER BY as_of_date) AS frozen_orders"),
        )
    )
    return backlog.where("has_arrivals").drop("has_arrivals")


def compute_payment_wait_percentiles(log: DataFrame) -> DataFrame:
    """Return each business day's pending order count, how many were paid, and the exact p50 and p90 time to payment."""
    wait_seconds = seconds_between("pending_at", "paid_at").alias("wait_seconds")
    wait_times = checkpoint(
        first_payments(log).select(
            *ORDER_DAY_KEY, wait_seconds, expr("paid_at IS NOT NULL AS paid")
        )
    )
    ranked = Sequences.of(
        wait_times, ["business_date", "paid"], ["wait_seconds", "order_id"]
    )
    percentile_exprs = (
        f"CAST(max(IF(place = (waits * {percentile} + 99) DIV 100, wait_seconds, NULL)) AS DOUBLE) AS p{percentile}_seconds"
        for percentile in (50, 90)
    )
    return (
        ranked.annotate(place=position(), waits=size())
        .rows.groupBy("business_date")
        .agg(
            expr("count(*) AS pending_orders"),
            expr("count_if(paid) AS paid_orders"),
            *map(expr, percentile_exprs),
        )
    )
