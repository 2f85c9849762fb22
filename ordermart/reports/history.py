"""Order-day history: point-in-time snapshots, event classification and version history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from ordermart.functions.events import payloads_equal
from ordermart.functions.temporal import date_literal, end_of_day
from ordermart.operators.latest import latest_state
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.sequences import Sequences, lead_row, position, lag_row, size
from ordermart.operators.skew import measure_order_distribution
from ordermart.schema import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    ORDER_DAY_KEY,
    PAYLOAD_COLUMNS,
)
from ordermart.window import Day, parse_day


def build_order_histories(log: DataFrame) -> Sequences:
    """Return the valid events of each order-day in arrival order."""
    return Sequences.of(
        parse_valid_events(log),
        ORDER_DAY_KEY,
        ARRIVAL_ORDER,
        measure_order_distribution(log),
    )


def get_states_as_of(log: DataFrame, process_date: Day) -> DataFrame:
    """Return each order-day's state as of the end of ``process_date``, with a ``superseded_later`` flag."""
    is_before_cutoff = col("ingested_at") < end_of_day(
        date_literal(parse_day(process_date))
    )
    return (
        parse_valid_events(log)
        .withColumn("known", is_before_cutoff)
        .groupBy(*ORDER_DAY_KEY)
        .agg(
            latest_state(*PAYLOAD_COLUMNS, "source_file", where="known").alias("state"),
            expr("any(NOT known) AS superseded_later"),
        )
        .where("state IS NOT NULL")
        .selectExpr("*", "state.*")
        .selectExpr(*EVENT_COLUMNS, "superseded_later")
    )


def label_events(log: DataFrame) -> DataFrame:
    """Label each event as ``first``, ``status_update``, ``correction`` or ``resend`` to explain deduplication."""
    events = build_order_histories(log).annotate(
        event_no=position(), events=size(), before=lag_row("event_id", *PAYLOAD_COLUMNS)
    )
    role = (
        when(isnull("before"), "first")
        .when(expr("before.status <> status"), "status_update")
        .when(payloads_equal("before"), "resend")
        .otherwise("correction")
    )
    return events.rows.withColumn("role", role).selectExpr(
        "event_id",
        *ORDER_DAY_KEY,
        "event_no",
        "before.event_id AS previous_event_id",
        "role",
        "event_no = events AS is_latest",
    )


def build_order_versions(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive events with the same payload into one version.

    Each version is valid from its first event until the first event of the next version.
    """
    version_starts = (
        build_order_histories(log)
        .annotate(
            event_no=position(), all_events=size(), before=lag_row(*PAYLOAD_COLUMNS)
        )
        .where(isnull("before") | ~payloads_equal("before"))
        .annotate(version=position(), successor=lead_row("ingested_at", "event_no"))
    )
    return version_starts.rows.selectExpr(
        *ORDER_DAY_KEY,
        "version",
        *PAYLOAD_COLUMNS,
        "ingested_at AS valid_from",
        "successor.ingested_at AS valid_to",
        "coalesce(successor.event_no, all_events + 1) - event_no AS events",
    )
