"""Resolve scheduler run requests into their effective parameters and the business dates they cover."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from ordermart.functions.temporal import parse_day
from ordermart.operators.latest import first_per_key
from ordermart.window import DEFAULT_LOOKBACK_DAYS
from ordermart.workspace import make_scratch_path, materialise_table

logger = logging.getLogger(__name__)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and validate each request. ``refusal`` holds the rejection reason, or null if it is valid."""
    resolved = requests.withColumns(
        {
            "requested_date": col("process_date"),
            "process_date": coalesce(
                expr("IF(process_date IS NULL, logical_date, NULL)"),
                parse_day("process_date"),
            ),
            "lookback_days": expr(f"coalesce(lookback_days, {DEFAULT_LOOKBACK_DAYS})"),
        }
    )
    return resolved.selectExpr(
        "run_id",
        "triggered_at",
        "requested_date",
        "process_date",
        "lookback_days",
        """CASE WHEN process_date IS NULL THEN 'unreadable_process_date'
                WHEN lookback_days < 0 THEN 'negative_lookback'
                WHEN lookback_days > datediff(process_date, DATE'0001-01-01') THEN 'lookback_leaves_calendar'
           END AS refusal""",
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their parameters and rejection reason."""
    rejected = resolve_requests(requests).where("refusal IS NOT NULL")
    return rejected.selectExpr(
        "run_id", "triggered_at", "requested_date", "lookback_days", "refusal"
    )


def write_rejected_requests(requests: DataFrame, path: str | None = None) -> DataFrame:
    """Write rejected requests and their reasons to a new table and return it. Defaults to a scratch path."""
    path = path or make_scratch_path(requests.sparkSession, "refusals")
    rejected = materialise_table(get_rejected_requests(requests), path)
    for reason, count in rejected.groupBy("refusal").count().collect():
        logger.warning(
            "refused %d run request(s) for %s; they are listed in %s",
            count,
            reason,
            path,
        )
    return rejected


def request_days(requests: DataFrame) -> DataFrame:
    """Explode each accepted request into one row per date in its window, including dates with no data."""
    accepted = resolve_requests(requests).where("refusal IS NULL")
    offsets = accepted.selectExpr(
        "*", "explode(sequence(0, lookback_days)) AS days_back"
    )
    return offsets.selectExpr(
        "run_id",
        "triggered_at",
        "process_date",
        "process_date - days_back AS business_date",
    )


def last_run_per_day(requests: DataFrame) -> DataFrame:
    """Return the run metadata of the latest request covering each business date."""
    latest_runs = first_per_key(
        request_days(requests), ["business_date"], ["triggered_at DESC", "run_id DESC"]
    )
    return latest_runs.selectExpr(
        "business_date",
        "process_date AS processed_for_date",
        "triggered_at AS processed_at",
    )
