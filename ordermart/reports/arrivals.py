"""Ingestion monitoring: hourly volume anomalies, feed gaps and hot keys."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from ordermart.functions.events import feed
from ordermart.functions.temporal import seconds_between, time_bucket
from ordermart.operators.parsing import parse_events_with_valid_timestamp
from ordermart.operators.skew import key_bucket
from ordermart.workspace import create_scratch_table

BASELINE_DAYS = 7
HOT_KEY_BUCKETS = 16_384


def detect_volume_anomalies(log: DataFrame, factor: int = 2) -> DataFrame:
    """Count events hourly on dates with arrivals, flagging those over ``factor`` times below or above the baseline.

    The baseline is the median count for the same hour over the previous seven days.
    """
    arrivals = parse_events_with_valid_timestamp(log.select("ingested_at"))
    hourly_counts = (
        arrivals.groupBy(
            expr("CAST(ingested_at AS DATE) AS day"), expr("hour(ingested_at) AS hour")
        )
        .count()
        .groupBy("day")
        .agg(expr("map_from_entries(collect_list(struct(hour, count))) AS counts"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .selectExpr(
            "day", "hour", "coalesce(try_element_at(counts, hour), 0) AS events"
        )
    )
    baseline_window = f"PARTITION BY hour ORDER BY unix_date(day) RANGE BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    # Dates without arrivals are missing from the list. Sort descending so that their implicit zeros fall at the end.
    median_expr = f"coalesce(get(sort_array(collect_list(events) OVER ({baseline_window}), false), {BASELINE_DAYS // 2}), 0)"
    return hourly_counts.selectExpr(
        "CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) AS hour_start",
        "events",
        f"{median_expr} AS baseline",
    ).selectExpr(
        "*",
        f"""CASE WHEN baseline = 0 THEN 'none' WHEN events * {factor} < baseline THEN 'low'
                 WHEN events > baseline * {factor} THEN 'high' ELSE 'none' END AS alert""",
    )


def find_feed_gaps(
    log: DataFrame, gap_threshold_seconds: int = 3600, catch_up_seconds: int = 1800
) -> DataFrame:
    """Find feed gaps longer than ``gap_threshold_seconds`` and count the events in the catch-up period after each."""
    if not 0 < catch_up_seconds <= gap_threshold_seconds:
        raise ValueError(
            "the catch-up time must be positive and no longer than the silence"
        )
    # A gap cannot fit inside a time bucket of ``catch_up_seconds``, so per-bucket aggregates are enough to detect gaps.
    # The catch-up events are those in the bucket where the gap ends, plus the early events of the next bucket.
    arrivals = parse_events_with_valid_timestamp(
        log.select(feed().alias("feed"), "ingested_at")
    )
    arrivals = arrivals.withColumn("cell", time_bucket("ingested_at", catch_up_seconds))
    bucket_stats = arrivals.groupBy("feed", "cell").agg(
        expr(
            "lag(max(ingested_at)) OVER (PARTITION BY feed ORDER BY cell) AS gap_start"
        ),
        expr("min(ingested_at) AS gap_end"),
        expr("count(*) AS events"),
    )
    gaps = create_scratch_table(
        bucket_stats.withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(f"gap_seconds > {gap_threshold_seconds}")
        .withColumns(
            {
                "cell": expr("cell + 1"),
                "gap_seconds": expr("CAST(gap_seconds AS DOUBLE)"),
            }
        )
    )
    next_bucket_events = (
        arrivals.join(gaps, ["feed", "cell"])
        .where(f"ingested_at < gap_end + INTERVAL {catch_up_seconds} SECONDS")
        .withColumn("events", lit(1))
    )
    return (
        gaps.unionByName(next_bucket_events.drop("ingested_at"))
        .groupBy("feed", "gap_start", "gap_end", "gap_seconds")
        .agg(expr("sum(events) AS catch_up_events"))
    )


def find_hot_keys(log: DataFrame, min_share: Fraction = Fraction(1, 500)) -> DataFrame:
    """Return the customers and orders that account for at least ``min_share`` of all events.

    The first pass counts events per hash bucket. A key can only reach the threshold if its bucket does, so the
    second pass computes exact counts for just the keys in those buckets.
    """
    total_events = log.count()
    meets_threshold = f"count >= {ceil(min_share * total_events)}"
    keys = log.selectExpr(
        "stack(2, 'customer', customer_id, 'order', order_id) AS (key_kind, key_value)"
    )
    keys = keys.withColumn(
        "bucket", key_bucket(["key_kind", "key_value"], HOT_KEY_BUCKETS)
    )
    hot_buckets = keys.groupBy("bucket").count().where(meets_threshold)
    return (
        keys.join(broadcast(hot_buckets), "bucket", "left_semi")
        .groupBy("key_kind", "key_value")
        .count()
        .where(meets_threshold)
        .selectExpr(
            "key_kind",
            "key_value",
            "count AS events_estimate",
            f"{total_events}L AS total_events",
        )
    )
