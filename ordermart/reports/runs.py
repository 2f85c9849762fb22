"""Reports on run inputs, schedule coverage and source lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from ordermart.functions.money import total
from ordermart.operators.filters import filter_on_time_events, on_days
from ordermart.operators.latest import get_latest_events, states_by_age
from ordermart.operators.parsing import parse_valid_events, parse_events
from ordermart.operators.requests import request_days
from ordermart.operators.skew import with_group_aggregates
from ordermart.reports.lateness import count_arrivals_by_lag
from ordermart.schema import ORDER_DAY_KEY, SUMMARY_KEY
from ordermart.window import DEFAULT_LOOKBACK_DAYS
from ordermart.workspace import checkpoint, create_local_dataframe


def count_extracted_by_day(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the events and orders each accepted request extracts per day. A day with none would be cleared."""
    arrived_condition = "lag_days <= datediff(process_date, business_date)"
    return (
        request_days(requests)
        .join(count_arrivals_by_lag(log), "business_date", "left")
        .groupBy("run_id", "process_date", "business_date")
        .agg(
            expr(f"sum(IF({arrived_condition}, events, 0)) AS events"),
            expr(f"sum(IF({arrived_condition}, new_orders, 0)) AS orders"),
        )
    )


def find_schedule_gaps(
    log: DataFrame, requests: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Report the completeness of each day in the schedule, with counts of the events its last run missed.

    A day is due at the end of its lookback window or on the schedule's last date, whichever is earlier. Its verdict
    is ``never_run``, ``complete``, ``rolled_back`` (overwritten by a rerun of an older date) or ``cut_short`` (its
    later runs were skipped).
    """
    date_range = requests.selectExpr(
        "min(logical_date) AS first_date", "max(logical_date) AS last_date"
    )
    calendar = date_range.selectExpr(
        "explode(sequence(0, datediff(last_date, first_date))) AS offset", "*"
    ).selectExpr(
        "first_date + offset AS business_date",
        f"least(first_date + offset + {lookback_days}, last_date) AS due_date",
    )
    runs_by_day = request_days(requests).groupBy("business_date")
    last_runs = runs_by_day.agg(
        expr("max(struct(triggered_at, run_id, process_date)) AS last"),
        F.max("process_date"),
    )
    verdicts = calendar.join(
        last_runs.toDF("business_date", "last", "furthest"), "business_date", "left"
    ).selectExpr(
        "business_date",
        "due_date",
        "last.run_id AS last_run_id",
        "last.process_date AS processed_for_date",
        """CASE WHEN last IS NULL THEN 'never_run' WHEN last.process_date >= due_date THEN 'complete'
                WHEN furthest > last.process_date THEN 'rolled_back' ELSE 'cut_short' END AS verdict""",
    )
    # Only one row per calendar day is collected, which lets the log scan be pruned to the incomplete days.
    rows = verdicts.collect()
    days = create_local_dataframe(log.sparkSession, rows, verdicts.schema)
    incomplete_day_events = log.where(
        on_days([row.business_date for row in rows if row.verdict != "complete"])
    )
    missed_counts = (
        parse_valid_events(incomplete_day_events.select(*ORDER_DAY_KEY, "ingested_at"))
        .join(broadcast(days), "business_date")
        .where(
            "coalesce(date(ingested_at) > processed_for_date, true) AND date(ingested_at) <= due_date"
        )
        .groupBy("business_date")
        .agg(
            expr("count(*) AS missed_events"),
            expr("count(DISTINCT order_id) AS affected_orders"),
        )
    )
    return days.join(missed_counts, "business_date", "left").fillna(
        0, ["missed_events", "affected_orders"]
    )


def build_run_funnel(
    log: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Count the records at each stage of the daily run for every date with arrivals, to show where rows are dropped."""
    arrivals = checkpoint(
        parse_events(log)
        .groupBy("business_date", expr("CAST(ingested_at AS DATE) AS arrival_date"))
        .count()
    )
    runs = arrivals.where("arrival_date IS NOT NULL").selectExpr(
        "arrival_date AS process_date", "true AS is_run"
    )
    window_arrivals = arrivals.selectExpr(
        "*", f"explode(sequence(0, {lookback_days})) AS age_days"
    )
    states = states_by_age(
        filter_on_time_events(parse_valid_events(log), lookback_days),
        range(lookback_days + 1),
        "status",
    )
    summary_rows = states.groupBy(*SUMMARY_KEY, "age_days").agg(
        expr("count(*) AS orders")
    )
    return (
        window_arrivals.unionByName(summary_rows, allowMissingColumns=True)
        .withColumn("process_date", expr("business_date + age_days"))
        .unionByName(runs, allowMissingColumns=True)
        .groupBy("process_date")
        .agg(
            expr("coalesce(sum(count), 0) AS window_events"),
            expr(
                "sum(IF(arrival_date IS NULL, coalesce(count, 0), 0)) AS bad_time_events"
            ),
            expr(
                "sum(IF(arrival_date > process_date, count, 0)) AS after_cutoff_events"
            ),
            expr("sum(IF(arrival_date <= process_date, count, 0)) AS extracted_events"),
            expr("coalesce(sum(orders), 0) AS kept_events"),
            expr("count(orders) AS summary_rows"),
            expr("any(is_run) AS is_run"),
        )
        .where("is_run")
        .drop("is_run")
    )


def build_source_lineage(
    log: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the source files that contribute to each mart row written by daily runs, with their share of orders."""
    latest_events = get_latest_events(
        filter_on_time_events(parse_valid_events(log), lookback_days)
    )
    file_totals = latest_events.groupBy(*SUMMARY_KEY, "source_file").agg(
        expr("count(*) AS orders_count"), total().alias("total_amount")
    )
    file_totals = with_group_aggregates(
        checkpoint(file_totals),
        SUMMARY_KEY,
        ["source_file"],
        row_orders=F.sum("orders_count"),
    )
    return file_totals.selectExpr(
        "* EXCEPT (row_orders)", "orders_count / row_orders AS orders_share"
    )
