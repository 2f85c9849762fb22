"""Test helpers for building small sets of synthetic events and mart rows and inspecting results."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermart.schema import DELIVERY_SCHEMA, EVENT_SCHEMA, SUMMARY_SCHEMA
from ordermart.workspace import create_local_dataframe


def event(
    event_id: int | None,
    order: int | None = 1,
    status: str | None = "paid",
    day: str = "2026-03-15",
    at: str = "2026-03-15 10:00:00",
    customer: int = 1,
    amount: float | None = 10.0,
    source: str = "web_1",
) -> tuple:
    return event_id, order, customer, status, amount, day, at, source


def make_log_df(spark: SparkSession, *events: tuple) -> DataFrame:
    return create_local_dataframe(spark, events, EVENT_SCHEMA)


def make_deliveries_df(spark: SparkSession, *events: tuple) -> DataFrame:
    return create_local_dataframe(
        spark, [(seq, *row) for seq, row in enumerate(events)], DELIVERY_SCHEMA
    )


def make_typical_batch(today: str, first_id: int = 0) -> list[tuple]:
    """Return a daily batch: yesterday's orders, a duplicate, a status update and an order arriving two days late."""
    yesterday, two_days_ago = (
        str(date.fromisoformat(today) - timedelta(days=offset)) for offset in (1, 2)
    )
    return [
        event(
            first_id + 1, 1001, "paid", yesterday, f"{yesterday} 08:00:00", 501, 120.0
        ),
        event(
            first_id + 2, 1002, "paid", yesterday, f"{yesterday} 08:01:00", 502, 80.0
        ),
        event(
            first_id + 3, 1001, "paid", yesterday, f"{yesterday} 08:05:00", 501, 120.0
        ),
        event(
            first_id + 4,
            1003,
            "pending",
            yesterday,
            f"{yesterday} 08:10:00",
            503,
            200.0,
        ),
        event(
            first_id + 5, 1004, "paid", two_days_ago, f"{today} 09:00:00", 504, 150.0
        ),
        event(first_id + 6, 1003, "paid", yesterday, f"{today} 09:05:00", 503, 200.0),
    ]


def march_dates(*days: int) -> list[date]:
    return [date(2026, 3, day) for day in days]


def make_mart_row(
    day: int,
    status: str | None = "paid",
    total: float | None = 5.0,
    latest_ingested_at: datetime | None = None,
) -> tuple:
    return (
        date(2026, 3, day),
        status,
        1,
        1,
        total,
        latest_ingested_at,
        date(2026, 3, 20),
        datetime(2026, 3, 21, 0, 5),
    )


def make_summary_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, SUMMARY_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as sorted scalars if a single column is requested."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        row[0] if len(columns) == 1 else tuple(row) for row in selected_df.collect()
    )


def collect_metrics(summary_df: DataFrame) -> list[tuple]:
    return values(
        summary_df, "string(business_date)", "status", "orders_count", "total_amount"
    )


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
