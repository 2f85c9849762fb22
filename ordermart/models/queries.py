"""Query entry points for the models. Each takes ``(spark, data_dir)`` and reads from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.file_anomalies import rank_file_anomalies
from ordermart.models.payment import PaymentModel, pending_orders
from ordermart.models.revenue import forecast_revenue, nowcast_open_days
from ordermart.models.segments import SegmentModel, compute_customer_rfm
from ordermart.schema import ORDER_DAY_KEY
from ordermart.sources.tables import DEFAULT_PROCESS_DATE, read_log
from ordermart.window import Day, parse_day
from ordermart.workspace import checkpoint, make_scratch_path


def open_day_nowcast(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Predict the final amounts for the two open days."""
    return nowcast_open_days(read_log(spark, data_dir), process_date)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return six weeks of closed daily paid revenue, its trend and weekday fit, and a two-week forecast."""
    return forecast_revenue(read_log(spark, data_dir), process_date)


def payment_outcome_model(
    spark: SparkSession,
    data_dir: str,
    train_before: Day = "2026-03-02",
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a payment model on pending orders before ``train_before``, then score the remaining ones."""
    is_training = f"business_date < '{parse_day(train_before)}'"
    orders = checkpoint(pending_orders(read_log(spark, data_dir)))
    model = PaymentModel.fit(orders.where(is_training))
    model.save(spark, model_path or make_scratch_path(spark, "model"))
    scored = model.score(orders.where(f"NOT {is_training}"))
    return scored.selectExpr(*ORDER_DAY_KEY, "amount", "ended_paid", "paid_probability")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: Day = DEFAULT_PROCESS_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Cluster the paying customers of the last 90 days into five segments, and save the scaling and centroids."""
    customers = checkpoint(compute_customer_rfm(read_log(spark, data_dir), as_of))
    model = SegmentModel.fit(customers)
    model.save(spark, model_path or make_scratch_path(spark, "model"))
    return model.assign(customers)


def source_file_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank source files by how anomalous their size, lateness, status mix and amounts are."""
    return rank_file_anomalies(read_log(spark, data_dir))
