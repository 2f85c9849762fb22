"""Restatements of published metrics between runs, and reconciliation against the log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, isnull, when

from ordermart.functions.events import payloads_equal
from ordermart.functions.money import to_decimal, total_or_zero
from ordermart.operators.filters import filter_on_time_events
from ordermart.operators.latest import latest_state, states_by_age
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.summary import summarise_as_of
from ordermart.schema import ORDER_DAY_KEY, PAYLOAD_COLUMNS, SUMMARY_KEY
from ordermart.sources.staged_csv import parse_records, sound_records
from ordermart.window import DEFAULT_LOOKBACK_DAYS

# Sentinel lookback large enough to cover any arrival lag.
_UNBOUNDED_LOOKBACK_DAYS = date.max.toordinal()


def build_change_feed(
    log: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return the mart rows each daily run adds, removes or changes on published days, with new-minus-old deltas."""
    states = states_by_age(
        filter_on_time_events(parse_valid_events(log), lookback_days),
        range(lookback_days + 1),
        *PAYLOAD_COLUMNS,
    )
    metrics = states.groupBy(*SUMMARY_KEY, "age_days").agg(
        expr("count(*) AS orders"),
        expr("count(DISTINCT customer_id) AS customers"),
        F.round(F.sum(to_decimal()), 2).alias("amount"),
    )
    # Each run's metrics are added to its own delta and subtracted from the next run's.
    signed_metrics = metrics.selectExpr(
        "*", "stack(2, age_days, 1, age_days + 1, -1) AS (step, sign)"
    )
    return (
        signed_metrics.where(f"step >= 1 AND step <= {lookback_days}")
        .groupBy(
            "business_date", expr("business_date + step AS process_date"), "status"
        )
        .agg(
            expr(
                "CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END AS change"
            ),
            expr("sum(sign * orders) AS orders_delta"),
            expr("sum(sign * customers) AS customers_delta"),
            expr(
                "CAST(sum(IF(sign = 1, amount, 0 - amount)) AS DOUBLE) AS amount_delta"
            ),
        )
        .where("orders_delta <> 0 OR customers_delta <> 0 OR amount_delta <> 0")
    )


def compute_frozen_drift(
    log: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Compare each day's frozen metrics with those from the full log; ``drifted`` rows should be refreshed."""
    states = states_by_age(
        parse_valid_events(log),
        [lookback_days, _UNBOUNDED_LOOKBACK_DAYS],
        "status",
        "amount",
    )
    is_frozen = f"age_days = {lookback_days}"
    metrics = states.groupBy(*SUMMARY_KEY).agg(
        expr(f"count_if({is_frozen}) AS frozen_orders"),
        expr(f"count_if(NOT {is_frozen}) AS full_orders"),
        total_or_zero(f"IF({is_frozen}, amount, NULL)").alias("frozen_amount"),
        total_or_zero(f"IF({is_frozen}, NULL, amount)").alias("full_amount"),
    )
    return metrics.selectExpr(
        "*", "frozen_orders <> full_orders OR frozen_amount <> full_amount AS drifted"
    )


def reconcile(stored_summary: DataFrame, log: DataFrame) -> DataFrame:
    """Recompute each stored day as of the run that wrote it, and compare row by row."""

    def prefix_metrics(summary: DataFrame, prefix: str) -> DataFrame:
        return summary.selectExpr(
            *SUMMARY_KEY,
            f"orders_count AS {prefix}_orders",
            f"customers_count AS {prefix}_customers",
            f"total_amount AS {prefix}_amount",
        )

    latest_runs = stored_summary.groupBy("business_date").agg(
        expr("max(processed_for_date) AS processed_for_date")
    )
    joined = prefix_metrics(stored_summary, "stored").join(
        prefix_metrics(summarise_as_of(log, latest_runs), "log"),
        list(SUMMARY_KEY),
        "full",
    )
    counts_match = expr(
        "stored_orders = log_orders AND stored_customers = log_customers"
    )
    amounts_match = F.abs(
        to_decimal("stored_amount") - to_decimal("log_amount")
    ) < expr("0.005BD")
    verdict_expr = (
        when(isnull("log_orders"), "only_stored")
        .when(isnull("stored_orders"), "only_log")
        .when(counts_match & amounts_match, "match")
        .otherwise("differs")
    )
    metric_columns = [
        f"{prefix}_{metric}"
        for metric in ("orders", "customers", "amount")
        for prefix in ("stored", "log")
    ]
    return joined.withColumn("verdict", verdict_expr).selectExpr(
        *SUMMARY_KEY, *metric_columns, "verdict"
    )


def diff_extracts(
    lines: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return orders added, removed or changed between the extracts of consecutive dates, on the days both cover."""
    staged_dates = lines.select("process_date").distinct()
    # One row per calendar day, so small enough to broadcast.
    comparison_dates = staged_dates.intersect(
        staged_dates.selectExpr("process_date + 1")
    )
    # Emit each record twice: as the new side of its own date's diff and the old side of the next date's.
    comparison_records = (
        parse_valid_events(sound_records(parse_records(lines)))
        .withColumnRenamed("process_date", "staged_for")
        .selectExpr(
            "*",
            "stack(2, staged_for, true, staged_for + 1, false) AS (process_date, is_new)",
        )
        .where(
            f"business_date >= process_date - {lookback_days} AND business_date < process_date"
        )
        .join(broadcast(comparison_dates), "process_date", "left_semi")
    )
    state_pairs = comparison_records.groupBy("process_date", *ORDER_DAY_KEY).agg(
        latest_state(
            "file_name", "line_no", *PAYLOAD_COLUMNS, where="NOT is_new"
        ).alias("old"),
        latest_state("file_name", "line_no", *PAYLOAD_COLUMNS, where="is_new").alias(
            "new"
        ),
    )
    return state_pairs.where(
        expr("old IS NULL OR new IS NULL") | ~payloads_equal("old", "new")
    ).selectExpr(
        "process_date",
        *ORDER_DAY_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in ("event_id", "status", "amount")
            for side in ("old", "new")
        ),
    )
