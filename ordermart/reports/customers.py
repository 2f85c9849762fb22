"""Customer and multi-day metrics that cannot be derived from the daily mart because distinct counts are non-additive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermart.functions.money import to_decimal, round_to_cents, total, total_or_zero
from ordermart.functions.temporal import period_start
from ordermart.operators.latest import get_latest_events, top_n_per_key
from ordermart.operators.parsing import parse_valid_events
from ordermart.schema import ARRIVAL_ORDER, SUMMARY_KEY

ACTIVITY_WINDOW_DAYS = (1, 7, 28)
REVENUE_WINDOW_DAYS = 7
_MAX_PERIOD_DAYS = 31


def _get_current_orders(log: DataFrame) -> DataFrame:
    return get_latest_events(parse_valid_events(log))


def explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into one row each for the day, week and month of its ``business_date``."""
    periods = df.selectExpr("*", "explode(array('day', 'week', 'month')) AS period")
    return periods.withColumn("period_start", period_start("period", "business_date"))


def roll_up_by_period(log: DataFrame) -> DataFrame:
    """Compute exact distinct order and customer counts per day, week and month, by status and overall (``'*'``).

    An order or customer is counted on its first occurrence in a period, i.e. when its previous occurrence is before
    the period start. Each row therefore only needs the days since that occurrence, so the six grouping sets are
    computed from a small histogram of those intervals instead of from six copies of every order.
    """
    occurrences = (
        _get_current_orders(log)
        .selectExpr(
            *SUMMARY_KEY,
            "stack(2, true, order_id, amount, false, customer_id, NULL) AS (is_order, id, value)",
        )
        .groupBy("is_order", "id", *SUMMARY_KEY)
        .agg(F.sum(to_decimal("value")).alias("amount"))
    )

    # Window partitions stay small: one row per business day and status, regardless of a customer's order count.
    def days_since_previous(partition_by: str) -> str:
        previous_date = f"lag(business_date) OVER (PARTITION BY {partition_by} ORDER BY business_date, status)"
        return f"least(datediff(business_date, {previous_date}), {_MAX_PERIOD_DAYS})"

    histogram = (
        occurrences.selectExpr(
            "*", f"{days_since_previous('is_order, id')} AS since_any"
        )
        .selectExpr("*", f"{days_since_previous('is_order, id, status')} AS since_same")
        .groupBy("is_order", *SUMMARY_KEY, "since_any", "since_same")
        .agg(expr("count(*) AS appearances"), expr("sum(amount) AS amount"))
    )
    status_groups = histogram.selectExpr(
        "*",
        "stack(2, false, status, since_same, true, '*', since_any) AS (all_statuses, label, since)",
    )
    is_first_in_period = "business_date - since < period_start"
    return (
        explode_periods(status_groups)
        .groupBy("period", "period_start", "all_statuses", expr("label AS status"))
        .agg(
            expr("sum(IF(is_order, appearances, 0)) AS order_days"),
            expr(
                f"sum(IF(is_order AND {is_first_in_period}, appearances, 0)) AS orders_count"
            ),
            expr(
                f"sum(IF(NOT is_order AND {is_first_in_period}, appearances, 0)) AS customers_count"
            ),
            round_to_cents(F.sum("amount")).alias("total_amount"),
        )
    )


def count_active_customers(log: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day distinct paying customers and 7-day revenue for each day with orders.

    A payment date only contributes to the counts until the customer's next payment date, which avoids double counting.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    # Group unpaid orders under a null payer so that their days still appear in the report.
    daily_payments = (
        _get_current_orders(log)
        .groupBy(
            expr("IF(status = 'paid', customer_id, NULL) AS payer"), "business_date"
        )
        .agg(F.sum(to_decimal("IF(status = 'paid', amount, 0)")).alias("amount"))
    )
    # Each payer has at most one row per calendar day, which bounds the window partition size.
    next_payment_date = (
        "lead(business_date) OVER (PARTITION BY payer ORDER BY business_date)"
    )
    histogram = (
        daily_payments.selectExpr(
            "*",
            f"least(datediff({next_payment_date}, business_date), {max_window_days}) AS until_next",
        )
        .groupBy("business_date", "until_next")
        .agg(expr("count(payer) AS payers"), expr("sum(amount) AS amount"))
    )
    count_exprs = (
        f"sum(IF(ahead < least(until_next, {days}), payers, 0)) AS customers_{days}d"
        for days in ACTIVITY_WINDOW_DAYS
    )
    revenue = round_to_cents(
        expr(f"coalesce(sum(IF(ahead < {REVENUE_WINDOW_DAYS}, amount, NULL)), 0)")
    )
    return (
        histogram.selectExpr(
            "*", f"explode(sequence(0, {max_window_days - 1})) AS ahead"
        )
        .groupBy(expr("business_date + ahead AS business_date"))
        .agg(
            *map(expr, count_exprs),
            revenue.alias(f"amount_{REVENUE_WINDOW_DAYS}d"),
            expr("min(ahead) = 0 AS has_orders"),
        )
        .where("has_orders")
        .drop("has_orders")
    )


def get_top_customers(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by paid revenue for each business day, breaking ties by lowest customer id."""
    revenue = (
        _get_current_orders(log)
        .where("status = 'paid'")
        .groupBy("business_date", "customer_id")
        .agg(expr("count(*) AS orders_count"), total().alias("total_amount"))
    )
    ranked = top_n_per_key(
        revenue, ["business_date"], ["total_amount DESC", "customer_id"], top_n, "place"
    )
    return ranked.selectExpr(
        "business_date", "place", "customer_id", "orders_count", "total_amount"
    )


def build_customer_profiles(log: DataFrame) -> DataFrame:
    """Aggregate current orders per customer: counts, paid revenue, first and last order dates, and the latest order."""
    profiles = (
        _get_current_orders(log)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS orders_count"),
            expr("count_if(status = 'paid') AS paid_orders"),
            total_or_zero("IF(status = 'paid', amount, NULL)").alias("paid_amount"),
            expr("min(business_date) AS first_date"),
            expr(
                f"max(struct(business_date, {', '.join(ARRIVAL_ORDER)}, order_id, status)) AS latest"
            ),
        )
    )
    return profiles.selectExpr(
        "* EXCEPT (latest)",
        "latest.business_date AS last_date",
        "latest.order_id AS last_order_id",
        "latest.status AS last_status",
    )


def compute_cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention of paying customers, with cohorts defined by the week of first payment."""
    weekly_payments = (
        _get_current_orders(log)
        .where("status = 'paid'")
        .groupBy("customer_id", expr("trunc(business_date, 'week') AS week"))
        .agg(F.sum(to_decimal()).alias("amount"))
    )
    # Each customer has at most one row per week, which bounds the window partition size.
    cohorts = (
        weekly_payments.selectExpr(
            "*", "min(week) OVER (PARTITION BY customer_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            expr("CAST(datediff(week, cohort_week) DIV 7 AS INT) AS weeks_later"),
        )
        .agg(
            expr("count(*) AS customers"),
            round_to_cents(F.sum("amount")).alias("total_amount"),
        )
    )
    return cohorts.selectExpr(
        "*", "customers / max(customers) OVER (PARTITION BY cohort_week) AS retention"
    )
