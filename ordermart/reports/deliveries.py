"""Data quality checks to run on a batch of deliveries before loading it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from ordermart.functions.events import join_matching_names, amounts_equal
from ordermart.functions.money import to_decimal
from ordermart.functions.temporal import parse_day, parse_instant
from ordermart.operators.ingest import (
    DELIVERY_ORDER,
    already_logged,
    deduplicate_deliveries,
    filter_complete_deliveries,
)
from ordermart.operators.latest import first_per_key
from ordermart.operators.parsing import parse_events_with_valid_date
from ordermart.operators.skew import measure_key_distribution, salted_join
from ordermart.schema import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    ORDER_DAY_KEY,
    SUMMARY_KEY,
    TEXT_COLUMNS,
)
from ordermart.workspace import create_local_dataframe


def _join_by_event_id(
    distinct_deliveries: DataFrame, lookup: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join to ``lookup`` on ``event_id``, salting the keys that are skewed in ``deliveries``.

    ``distinct_deliveries`` must be deduplicated, because salting cannot spread identical rows across partitions.
    """
    return salted_join(
        distinct_deliveries,
        lookup,
        ["event_id"],
        [DELIVERY_ORDER],
        measure_key_distribution(deliveries, ["event_id"]),
    )


def classify_deliveries(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each delivery as an append would: ``incomplete``, ``already_logged``, ``repeat`` or ``new``."""
    missing_columns = join_matching_names(
        {name: expr(f"{name} IS NULL") for name in EVENT_COLUMNS}
    )
    delivery_counts = deliveries.groupBy(
        DELIVERY_ORDER, "event_id", missing_columns.alias("missing_columns")
    ).count()
    logged_ids = already_logged(log.select("event_id"), deliveries).withColumn(
        "logged", lit(True)
    )
    first_seq_by_id = (
        filter_complete_deliveries(deliveries)
        .groupBy("event_id")
        .agg(F.min(DELIVERY_ORDER).alias("first_seq"))
    )
    verdict_expr = f"""CASE WHEN missing_columns <> '' THEN 'incomplete' WHEN logged THEN 'already_logged'
                       WHEN {DELIVERY_ORDER} > first_seq THEN 'repeat' ELSE 'new' END AS verdict"""
    joined = _join_by_event_id(
        delivery_counts,
        first_seq_by_id.join(logged_ids, "event_id", "left"),
        deliveries,
    )
    return joined.selectExpr(
        DELIVERY_ORDER, "event_id", "count AS copies", "missing_columns", verdict_expr
    )


def find_conflicting_deliveries(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Return complete deliveries that an append would drop as duplicates but that differ from the retained event."""
    value_columns = EVENT_COLUMNS[1:]

    def pack_values(events: DataFrame, struct_name: str) -> DataFrame:
        return events.selectExpr(
            "event_id", f"struct({', '.join(value_columns)}) AS {struct_name}"
        )

    retained_events = (
        pack_values(deduplicate_deliveries(deliveries), "batch")
        .join(pack_values(already_logged(log, deliveries), "log"), "event_id", "left")
        .selectExpr(
            "event_id",
            "IF(log IS NULL, 'batch', 'log') AS held_by",
            "coalesce(log, batch) AS kept",
        )
    )
    mismatch_conditions = {
        name: expr(f"{name} <> kept.{name}") for name in value_columns
    }
    mismatch_conditions["amount"] = ~amounts_equal("amount", "kept.amount")
    return (
        _join_by_event_id(
            filter_complete_deliveries(deliveries).distinct(),
            retained_events,
            deliveries,
        )
        .withColumn("changed_columns", join_matching_names(mismatch_conditions))
        .where("changed_columns <> ''")
        .selectExpr(
            DELIVERY_ORDER,
            "event_id",
            "held_by",
            "changed_columns",
            "kept.amount AS kept_amount",
            "amount AS offered_amount",
        )
    )


def profile_columns(deliveries: DataFrame) -> DataFrame:
    """Profile each event column: null, distinct, blank and unparseable counts, top value frequency and max length."""
    string_exprs = {name: expr(f"CAST({name} AS STRING)") for name in EVENT_COLUMNS}
    string_exprs["amount"] = coalesce(
        to_decimal().cast("string"), string_exprs["amount"]
    )
    unpivoted = deliveries.withColumns(string_exprs).unpivot(
        [], list(EVENT_COLUMNS), "column_name", "value"
    )
    # Zero-count placeholder rows ensure every column is profiled, even in an empty batch.
    placeholders = create_local_dataframe(
        deliveries.sparkSession,
        [(name, None, 0) for name in EVENT_COLUMNS],
        "column_name string, value string, count bigint",
    )
    is_unparseable = when(
        expr("column_name = 'business_date'"), parse_day("value").isNull()
    ).when(expr("column_name = 'ingested_at'"), parse_instant("value").isNull())
    is_text = f"column_name IN {TEXT_COLUMNS}"
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .union(placeholders)
        .withColumn("unreadable", is_unparseable)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("max(IF(value IS NULL, 0, count)) AS top_count"),
            expr(
                f"sum(IF(trim(value) = '', count, 0)) FILTER (WHERE {is_text}) AS blank_count"
            ),
            expr(
                f"max(coalesce(length(value), 0)) FILTER (WHERE {is_text}) AS max_length"
            ),
            expr(
                "sum(CAST(unreadable AS INT) * IF(value IS NULL, 0, count)) AS unreadable_count"
            ),
        )
    )


def check_mart_constraints(deliveries: DataFrame) -> DataFrame:
    """Check whether each day's summary of the unvalidated deliveries would be free of null statuses and totals."""
    sort_order = [
        *(f"{name} DESC NULLS LAST" for name in ARRIVAL_ORDER),
        DELIVERY_ORDER,
    ]
    daily_counts = (
        first_per_key(
            parse_events_with_valid_date(deliveries), ORDER_DAY_KEY, sort_order
        )
        .groupBy(*SUMMARY_KEY)
        .agg(expr("count(*) AS orders"), expr("count(amount) AS amounts"))
        .groupBy("business_date")
        .agg(
            expr("count(*) AS summary_rows"),
            expr("sum(IF(status IS NULL, orders, 0)) AS null_status_orders"),
            expr("count_if(amounts = 0) AS null_total_rows"),
        )
    )
    return daily_counts.selectExpr(
        "*", "null_status_orders = 0 AND null_total_rows = 0 AS publishable"
    )
