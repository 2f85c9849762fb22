"""Report entry points. Each takes ``(spark, data_dir)`` and reads its input tables from that directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.requests import write_rejected_requests
from ordermart.reports import (
    arrivals,
    customers,
    deliveries,
    duplicates,
    history,
    lateness,
    lifecycle,
    quality,
    restatement,
    runs,
    sketches,
)
from ordermart.sources.tables import (
    DEFAULT_PROCESS_DATE,
    read_for_parsing,
    read_log,
    read_table,
)
from ordermart.window import Day
from ordermart.workspace import make_scratch_path, materialise_table


def run_window_days(
    spark: SparkSession, data_dir: str, refusals_path: str | None = None
) -> DataFrame:
    """Count the events and orders extracted for each day in each requested run's window.

    Requests with invalid parameters are written to a rejected-requests table with the rejection reason.
    """
    requests = read_table(spark, data_dir, "run_requests")
    write_rejected_requests(requests, refusals_path)
    return runs.count_extracted_by_day(read_log(spark, data_dir), requests)


def schedule_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business days left incomplete by skipped runs or reruns of old dates, and the on-time events they miss."""
    return runs.find_schedule_gaps(
        read_log(spark, data_dir), read_table(spark, data_dir, "run_requests")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records at each stage of every daily run, from the log to the mart."""
    return runs.build_run_funnel(read_log(spark, data_dir))


def summary_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files that contribute to each mart row."""
    return runs.build_source_lineage(read_log(spark, data_dir))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business day's events and orders by arrival lag in days, with cumulative completeness."""
    return lateness.build_lateness_profile(read_log(spark, data_dir))


def missed_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived too late for any daily run, and what each would have changed."""
    return lateness.missed_events(read_log(spark, data_dir))


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lookbacks of 0 to 14 days by missing data, stale orders and rows read."""
    return lateness.compute_lookback_costs(read_log(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each feed's arrival delay."""
    return lateness.estimate_delay_percentiles(read_log(spark, data_dir))


def restatement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each daily run makes to the previous run's metrics."""
    return restatement.build_change_feed(read_log(spark, data_dir))


def frozen_day_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare frozen daily metrics with those computed from the full log."""
    return restatement.compute_frozen_drift(read_log(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored mart against the log as of the run that wrote each day."""
    return restatement.reconcile(
        read_table(spark, data_dir, "stored_summary"), read_log(spark, data_dir)
    )


def staging_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the staged extracts of consecutive runs."""
    return restatement.diff_extracts(read_for_parsing(spark, data_dir, "staging_lines"))


def orders_as_of(
    spark: SparkSession, data_dir: str, process_date: Day = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Return a snapshot of all orders as of the end of ``process_date``."""
    return history.get_states_as_of(read_log(spark, data_dir), process_date)


def event_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event as its order's first event, a resend, a status update or a correction."""
    return history.label_events(read_log(spark, data_dir))


def order_version_history(
    spark: SparkSession, data_dir: str, history_path: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 table of order versions and their validity intervals."""
    versions = history.build_order_versions(read_log(spark, data_dir))
    return materialise_table(
        versions, history_path or make_scratch_path(spark, "history")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between order statuses, with the mean time spent in the source status."""
    return lifecycle.count_status_transitions(read_log(spark, data_dir))


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each final status given an order's current status."""
    return lifecycle.compute_outcome_probabilities(read_log(spark, data_dir))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of pending orders at the end of each day."""
    return lifecycle.compute_daily_backlog(read_log(spark, data_dir))


def time_to_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each day's pending orders were paid, with time-to-payment percentiles."""
    return lifecycle.compute_payment_wait_percentiles(read_log(spark, data_dir))


def stale_resend_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose latest event repeats an older payload and may have reverted a real update."""
    return duplicates.find_stale_overwrites(read_log(spark, data_dir))


def cross_day_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders counted on multiple business days, with the overcounted amount."""
    return duplicates.find_cross_day_orders(read_log(spark, data_dir))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates with different order ids: the same customer and amount within a short interval."""
    return duplicates.find_double_submissions(read_log(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are connected through reassigned orders."""
    return duplicates.group_linked_customers(read_log(spark, data_dir))


def delivery_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as new, incomplete, already logged or a duplicate within the batch."""
    return deliveries.classify_deliveries(
        read_table(spark, data_dir, "order_deliveries"), read_log(spark, data_dir)
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that an append would drop although they differ from the retained event with the same id."""
    return deliveries.find_conflicting_deliveries(
        read_table(spark, data_dir, "order_deliveries"), read_log(spark, data_dir)
    )


def delivery_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery column for nulls, blanks, unparseable values, cardinality and skew."""
    return deliveries.profile_columns(read_table(spark, data_dir, "order_deliveries"))


def mart_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's summary of the unvalidated deliveries against the mart's NOT NULL constraints."""
    return deliveries.check_mart_constraints(
        read_table(spark, data_dir, "order_deliveries")
    )


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's events that are unparseable, too late or superseded."""
    return quality.build_file_scorecard(read_log(spark, data_dir))


def status_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants that split one status across multiple mart rows."""
    return quality.find_status_variants(read_log(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current amounts that are negative or far above the customer's median."""
    return quality.find_amount_outliers(read_log(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that the topic receives each day."""
    return quality.profile_payload_fields(
        read_for_parsing(spark, data_dir, "order_messages")
    )


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of orders with all their events."""
    return quality.sample_orders(read_log(spark, data_dir))


def arrival_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per hour and flag volumes far below or above the baseline."""
    return arrivals.detect_volume_anomalies(read_log(spark, data_dir))


def ingestion_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a feed delivered no events, and the burst that followed each."""
    return arrivals.find_feed_gaps(read_log(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and orders that account for at least 0.2% of the log."""
    return arrivals.find_hot_keys(read_log(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary by day, week and month, per status and overall, with exact distinct counts."""
    return customers.roll_up_by_period(read_log(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct paying customers over the last 1, 7 and 28 days, with trailing revenue."""
    return customers.count_active_customers(read_log(spark, data_dir))


def top_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by paid revenue for each business day."""
    return customers.get_top_customers(read_log(spark, data_dir))


def customer_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order counts, paid revenue, first and last order dates, and latest order."""
    return customers.build_customer_profiles(read_log(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many paying customers in each weekly cohort pay again in later weeks."""
    return customers.compute_cohort_retention(read_log(spark, data_dir))


def approx_customer_rollup(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Estimate distinct customers per day, week and month from sketches stored per mart row."""
    customer_sketches = sketches.build_customer_sketches(read_log(spark, data_dir))
    return sketches.estimate_customers(
        materialise_table(
            customer_sketches, sketch_path or make_scratch_path(spark, "sketches")
        )
    )


def approx_known_event_screen(
    spark: SparkSession, data_dir: str, filter_path: str | None = None
) -> DataFrame:
    """Check whether each delivered event id may already be logged, using a stored Bloom filter of the log's ids."""
    bloom_filter = sketches.build_event_id_bloom_filter(read_log(spark, data_dir))
    stored_filter = materialise_table(
        bloom_filter, filter_path or make_scratch_path(spark, "filter")
    )
    return sketches.screen_event_ids(
        read_table(spark, data_dir, "order_deliveries"), stored_filter
    )
