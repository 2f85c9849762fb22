"""Strict parsing and exact arithmetic for dates and UTC timestamps."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr

# SQL literal for a midnight earlier than any parseable timestamp.
MIN_TIMESTAMP = "TIMESTAMP_NTZ'0000-01-01 00:00:00'"

# Accepted formats for dates and timestamp components. Spark's casts alone are much more lenient.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"


def parse_day(text: str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for any other input."""
    return expr(
        rf"CASE WHEN {text} RLIKE r'\A{_DATE_PATTERN}\z' THEN try_to_date({text}) END"
    )


def parse_instant(text: str) -> Column:
    """Parse an ISO timestamp and convert it to UTC, returning null for any other input.

    A space or ``T`` follows the date. Up to six fractional digits and a ``Z``, ``+HH:MM`` or ``-HH:MM`` suffix are
    optional, and the zone defaults to UTC. Spark's own cast would drop the offset instead of applying it.
    """
    datetime_pattern = f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_FRACTION_PATTERN}"
    # Check for invalid dates first, because a failed cast costs an exception per row.
    return expr(rf"""CASE
            WHEN try_to_date({text}) IS NULL THEN NULL
            WHEN {text} RLIKE r'\A{datetime_pattern}Z?\z' THEN try_cast({text} AS TIMESTAMP_NTZ)
            WHEN {text} RLIKE r'\A{datetime_pattern}{_OFFSET_PATTERN}\z'
                THEN try_cast(substr({text}, 1, length({text}) - 6) AS TIMESTAMP_NTZ)
                    - try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)
        END""")


def utc_instant(zoned: str) -> Column:
    """Convert a time-zone-aware Spark timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({zoned}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    )


def date_literal(day: date) -> Column:
    return expr(f"DATE'{day.isoformat()}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a literal from a naive UTC ``datetime``; ``lit`` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ'{timestamp.isoformat(sep=' ')}'")


def end_of_day(day: Column) -> Column:
    """Return the exclusive end of ``day``: midnight at the start of the next day."""
    return date_add(day, 1).cast("timestamp_ntz")


def lag_days() -> Column:
    """Return the days from a parsed event's business date to its ingestion date; negative if it arrived early."""
    return expr("datediff(CAST(ingested_at AS DATE), business_date)")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def microseconds(instant: str) -> Column:
    """Convert ``instant`` to a positive count of microseconds since ``MIN_TIMESTAMP``, to track time outside Spark."""
    return (seconds_between(MIN_TIMESTAMP, instant) * 1_000_000).cast("bigint")


def instant_at(clock: int | str) -> Column:
    """Convert ``clock``, an integer or column name, back to a timestamp. Inverse of ``microseconds``."""
    return expr(f"{MIN_TIMESTAMP} + INTERVAL 1 MICROSECOND * {clock}")


def time_bucket(instant: str, bucket_seconds: int) -> Column:
    """Return the index of the UTC time bucket of width ``bucket_seconds`` that contains ``instant``."""
    return expr(f"CAST({instant} - {MIN_TIMESTAMP} AS BIGINT) DIV {bucket_seconds}")


def period_start(period: str, day: str) -> Column:
    """Truncate ``day`` to the start of its ``'day'``, ``'week'`` (Monday) or ``'month'``."""
    return expr(f"IF({period} = 'day', {day}, trunc({day}, {period}))")


def format_instant(instant: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, with six fractional digits unless all are zero."""
    text = f"CAST({instant} AS STRING)"
    return expr(
        f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )
