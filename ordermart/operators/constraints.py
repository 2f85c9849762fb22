"""Data mart constraints: required columns, key uniqueness, and no rows outside the dates being overwritten."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.schema import SUMMARY_REQUIRED_COLUMNS

_MAX_REPORTED_VIOLATIONS = 10


class ConstraintViolation(ValueError):
    """Raised when a summary fails validation and must not be published."""


def count_summary_violations(summary: DataFrame) -> DataFrame:
    """Count total rows, rows with a null required column, and duplicate keys for each business date."""
    null_condition = " OR ".join(f"{name} IS NULL" for name in SUMMARY_REQUIRED_COLUMNS)
    return summary.groupBy("business_date").agg(
        expr("count(*) AS summary_rows"),
        expr(f"count_if({null_condition}) AS incomplete_rows"),
        expr("count(*) - count(DISTINCT struct(status)) AS repeated_keys"),
    )


def validate_summary(
    summary: DataFrame, days: Collection[date] | None = None
) -> dict[date, int]:
    """Return the row count per business date, or raise ``ConstraintViolation``.

    If ``days`` is given, rows for other dates are also violations, as they would duplicate or overwrite history.
    """
    daily_counts = count_summary_violations(summary).collect()
    allowed_days = None if days is None else set(days)
    violations = []
    for day, row_count, incomplete_count, duplicate_count in daily_counts:
        if incomplete_count:
            violations.append(f"{day}: {incomplete_count} row(s) lack a required value")
        if duplicate_count:
            violations.append(f"{day}: {duplicate_count} row(s) repeat a key")
        if allowed_days is not None and day not in allowed_days:
            violations.append(
                f"{day}: {row_count} row(s) lie outside the days being replaced"
            )
    if violations:
        details = "; ".join(sorted(violations)[:_MAX_REPORTED_VIOLATIONS])
        raise ConstraintViolation(
            f"summary refused for {len(violations)} fault(s): {details}"
        )
    return {row.business_date: row.summary_rows for row in daily_counts}
