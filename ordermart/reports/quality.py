"""Data quality of the log and the topic: source files, status spellings, amounts, schema drift and audit samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    map_entries,
    spark_partition_id,
    struct,
    transform,
    when,
)

from ordermart.functions.events import folded_status
from ordermart.functions.money import to_decimal, total
from ordermart.functions.temporal import lag_days
from ordermart.operators.latest import get_latest_events, latest_state
from ordermart.operators.parsing import parse_valid_events, parse_events
from ordermart.operators.sequences import Sequences, maximum, position, size
from ordermart.operators.skew import key_bucket
from ordermart.schema import EVENT_COLUMNS, ORDER_DAY_KEY, TEXT_COLUMNS
from ordermart.sources.messages import json_type, parse_payload_fields
from ordermart.window import DEFAULT_LOOKBACK_DAYS
from ordermart.workspace import checkpoint

_SAMPLE_RESOLUTION = 1_000_000_000
_TASKS_PER_SPLIT = 8


def _repartition_splits(log: DataFrame) -> DataFrame:
    """Parse and repartition events so that each sort task holds only part of one compressed input split.

    Each split is bucketed separately by order id. This preserves partial aggregation per order without
    shuffling a hot order's events from all splits into one partition.
    """
    num_splits = max(log.rdd.getNumPartitions(), 1)
    partition_id = spark_partition_id() * _TASKS_PER_SPLIT + key_bucket(
        ["order_id"], _TASKS_PER_SPLIT
    )
    return parse_events(log).repartitionById(
        num_splits * _TASKS_PER_SPLIT, partition_id
    )


def build_file_scorecard(
    log: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Count each source file's events that are unparseable, current, superseded or too late for any daily run."""
    events = _repartition_splits(log).withColumn("lag_days", lag_days())
    metric_exprs = {
        "events": "count(*)",
        "readable": "count(lag_days)",
        "too_late_events": f"count_if(lag_days > {lookback_days})",
        "first_ingested_at": "min(IF(lag_days IS NULL, NULL, ingested_at))",
        "last_ingested_at": "max(IF(lag_days IS NULL, NULL, ingested_at))",
    }
    # Grouping sets compute the file metrics and each order-day's latest event with one scan and shared shuffles.
    aggregated = events.groupingSets(
        [("source_file",), ORDER_DAY_KEY], *ORDER_DAY_KEY, "source_file"
    ).agg(
        F.expr("grouping(source_file) = 0 AS is_file"),
        latest_state("source_file", where="lag_days IS NOT NULL").alias("winner"),
        *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
    )
    # Primitive columns allow hash aggregation, whereas a struct would force another sort of all groups.
    file_metrics = (
        aggregated.where("is_file OR winner IS NOT NULL")
        .groupBy(F.expr("IF(is_file, source_file, winner.source_file) AS file"))
        .agg(
            F.expr("count_if(NOT is_file) AS winning"),
            *(
                F.expr(f"max(IF(is_file, {name}, NULL)) AS {name}")
                for name in metric_exprs
            ),
        )
    )
    return file_metrics.selectExpr(
        "file AS source_file",
        "events",
        "events - readable AS unreadable_events",
        "winning AS winning_events",
        "readable - winning AS superseded_events",
        "too_late_events",
        "first_ingested_at",
        "last_ingested_at",
    )


def find_status_variants(log: DataFrame) -> DataFrame:
    """Map each current status to its most frequent spelling, matching regardless of case and surrounding spaces."""
    statuses = (
        get_latest_events(parse_valid_events(log))
        .groupBy("status")
        .agg(F.expr("count(*) AS orders_count"), total().alias("total_amount"))
    )
    return statuses.withColumn("folded", folded_status()).selectExpr(
        "status",
        "folded",
        "min_by(status, struct(0 - orders_count, status)) OVER (PARTITION BY folded) AS usual_status",
        "count(*) OVER (PARTITION BY folded) AS spellings",
        "orders_count",
        "total_amount",
    )


def find_amount_outliers(
    log: DataFrame, factor: int = 10, min_orders: int = 5
) -> DataFrame:
    """Find current amounts that are ``negative`` or ``too_large`` (over ``factor`` times the customer's exact median).

    The ``too_large`` check applies only if the median is positive and based on at least ``min_orders`` orders.
    """
    orders = checkpoint(
        get_latest_events(parse_valid_events(log)).selectExpr(
            *ORDER_DAY_KEY, "customer_id", "amount"
        )
    )
    ranked = (
        Sequences.of(orders, ["customer_id"], ["amount", "business_date", "order_id"])
        .annotate(place=position(), customer_orders=size())
        .annotate(
            customer_median=maximum(
                "IF(place = (customer_orders + 1) DIV 2, amount, NULL)"
            )
        )
    )
    median = to_decimal("customer_median")
    is_too_large = (
        F.expr(f"customer_orders >= {min_orders}")
        & (median > 0)
        & (to_decimal() > median * factor)
    )
    reason = when(to_decimal() < 0, "negative").when(is_too_large, "too_large")
    return (
        ranked.rows.withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .drop("place")
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Report schema drift in the topic: top-level fields and JSON types per received date, with first-seen dates."""
    payload_schema = transform(
        map_entries("fields"),
        lambda field: struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    # Reduce messages to their schema before deduplicating to avoid shuffling payloads.
    schema_counts = checkpoint(
        parse_payload_fields(messages)
        .where("fields IS NOT NULL")
        .groupBy(
            F.expr("CAST(received_at AS DATE) AS received_date"),
            payload_schema.alias("shape"),
        )
        .agg(F.expr("count(DISTINCT message_id) AS messages"))
    )
    # One row per calendar day, so small enough to broadcast.
    daily_totals = schema_counts.groupBy("received_date").agg(
        F.expr("sum(messages) AS day_messages")
    )
    expected_type = f"IF(field_name IN {TEXT_COLUMNS}, 'string', 'number')"
    return (
        schema_counts.selectExpr("received_date", "messages", "inline(shape)")
        .groupBy("received_date", "field_name", "json_type")
        .agg(F.expr("sum(messages) AS messages"))
        .join(broadcast(daily_totals), "received_date")
        .selectExpr(
            "* EXCEPT (day_messages)",
            "messages / day_messages AS share",
            f"field_name IN {EVENT_COLUMNS} AND json_type = {expected_type} AS expected",
            "min(received_date) OVER (PARTITION BY field_name, json_type) AS first_seen",
        )
    )


def sample_orders(log: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Return all events for a ``fraction`` of orders, sampled deterministically by hashing the order id and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample fraction lies between 0 and 1, got {fraction}")
    hash_bucket = f"pmod(xxhash64(order_id, {seed}L), {_SAMPLE_RESOLUTION})"
    return log.where(f"{hash_bucket} < {round(fraction * _SAMPLE_RESOLUTION)}")
