"""Streaming jobs wrapped as ``(spark, data_dir)`` queries that replay a full table and return the job's output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date

from ordermart.functions.temporal import MIN_TIMESTAMP, parse_instant
from ordermart.operators.filters import on_days
from ordermart.schema import RUN_METADATA_COLUMNS
from ordermart.sinks.event_log import EventLog
from ordermart.sinks.marts import TableMart
from ordermart.sinks.scratch import (
    create_empty_mart,
    create_scratch_log,
    create_scratch_marts,
)
from ordermart.sources.tables import read_for_parsing, read_log, read_table, stream_log
from ordermart.streaming.extracts import ExtractStream
from ordermart.streaming.ingest import DeliveryStream, TopicStream
from ordermart.streaming.monitors import ArrivalWindowStream, ResendBurstStream
from ordermart.streaming.orders import OrderStateStream, PaymentTimeoutStream
from ordermart.streaming.replay import DEFAULT_BATCHES, process_available, replay
from ordermart.streaming.summaries import DailySummaryStream, DayClosingStream
from ordermart.workspace import create_scratch_folder


def _arrival_second() -> Column:
    """Return the arrival time in seconds since ``MIN_TIMESTAMP``, or null if it cannot be parsed."""
    return (parse_instant("ingested_at") - expr(MIN_TIMESTAMP)).cast("bigint")


def stream_ingest_append(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Append streamed deliveries to the event log exactly once and return the appended events."""
    log = create_scratch_log(spark, data_dir)
    job = DeliveryStream(create_scratch_folder(spark, "stream"), log)
    replay(
        read_table(spark, data_dir, "order_deliveries"),
        job,
        col("delivery_seq"),
        num_batches,
    )
    return log.read_loads(log.loads())


def stream_topic_to_mart(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Ingest a topic of JSON messages into a dedicated event log and return the resulting mart."""
    log = EventLog(spark, create_scratch_folder(spark, "log"))
    mart = create_empty_mart(spark)
    job = TopicStream(create_scratch_folder(spark, "stream"), log, [mart])
    replay(
        read_for_parsing(spark, data_dir, "order_messages"),
        job,
        col("message_id"),
        num_batches,
    )
    return mart.read().drop(*RUN_METADATA_COLUMNS)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the event stream, excluding events that arrived after the lookback window."""
    mart = create_empty_mart(spark)
    job = DailySummaryStream(spark, create_scratch_folder(spark, "stream"), [mart])
    process_available(stream_log(spark, data_dir), job)
    return mart.read().drop(*RUN_METADATA_COLUMNS)


def backfill_queue_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the event stream, backfill the queued late events and flag the restated days."""
    mart = create_empty_mart(spark)
    job = DailySummaryStream(spark, create_scratch_folder(spark, "stream"), [mart])
    process_available(stream_log(spark, data_dir), job)
    restated_days = job.drain_backfill_queue()
    return (
        mart.read()
        .drop(*RUN_METADATA_COLUMNS)
        .withColumn("restated", on_days(restated_days))
    )


def stream_staged_extracts(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the mart after each staged extract has overwritten its own date window."""
    marts = create_scratch_marts(spark, data_dir, TableMart)
    job = ExtractStream(spark, create_scratch_folder(spark, "stream"), marts)
    replay(
        read_for_parsing(spark, data_dir, "staging_lines"),
        job,
        unix_date("process_date"),
        num_batches,
    )
    return marts[0].read().drop("processed_at")


def stream_watermark_close(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return metrics for closed and open days, with counts of the late events diverted from each."""
    job = DayClosingStream(
        spark, create_scratch_folder(spark, "stream"), [create_empty_mart(spark)]
    )
    replay(read_log(spark, data_dir), job, _arrival_second(), num_batches)
    return job.report()


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each order from a stream of out-of-order events."""
    job = OrderStateStream(spark, create_scratch_folder(spark, "stream"))
    process_available(stream_log(spark, data_dir), job)
    return job.states()


def stream_payment_timeouts(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Classify each pending order as paid within two days, timed out or still waiting."""
    job = PaymentTimeoutStream(spark, create_scratch_folder(spark, "stream"))
    replay(read_log(spark, data_dir), job, _arrival_second(), num_batches)
    return job.outcomes()


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event volume, late events and unparseable dates over sliding one-hour windows."""
    job = ArrivalWindowStream(spark, create_scratch_folder(spark, "stream"))
    process_available(stream_log(spark, data_dir), job)
    return job.windows()


def stream_resend_bursts(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Detect bursts of three or more events for one order, which indicate a producer stuck in a retry loop."""
    job = ResendBurstStream(spark, create_scratch_folder(spark, "stream"))
    replay(read_log(spark, data_dir), job, _arrival_second(), num_batches)
    return job.bursts()
