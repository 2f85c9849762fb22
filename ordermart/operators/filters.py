"""Filter events and mart rows by business date and ingestion time."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ordermart.functions.temporal import date_literal, end_of_day, lag_days
from ordermart.operators.parsing import parse_valid_events, parse_events
from ordermart.window import DEFAULT_LOOKBACK_DAYS, Day, RunWindow, parse_day


def on_days(days: Collection[date], column: str = "business_date") -> Column:
    """Build a predicate that checks whether ``column`` is one of ``days``.

    The column is compared with ISO literals without a cast, so the predicate can use Parquet statistics, partition
    pruning and database indexes for both date and string columns. On strings it may also match malformed values
    that sort between two dates; parsing removes those.
    """
    sorted_days = sorted(set(days))
    if not sorted_days:
        return lit(False)
    condition = f"{column} >= '{sorted_days[0]}' AND {column} <= '{sorted_days[-1]}'"
    if (sorted_days[-1] - sorted_days[0]).days >= len(sorted_days):
        day_literals = ", ".join(f"'{day}'" for day in sorted_days)
        condition += f" AND {column} IN ({day_literals})"
    return expr(condition)


def filter_to_window(df: DataFrame, window: RunWindow) -> DataFrame:
    """Return the rows whose business date falls within ``window``."""
    return df.where(on_days(window.days))


def exclude_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the rows whose business date is not in ``days``."""
    return df.where(~on_days(days))


def filter_as_of(
    events: DataFrame, process_date: Day, keep_text: bool = False
) -> DataFrame:
    """Return parsed events ingested strictly before midnight at the end of ``process_date``."""
    day = parse_day(process_date)
    if ("ingested_at", "string") in events.dtypes and (date.max - day).days >= 2:
        # UTC offsets are less than a day, so this prefilter is safe on raw strings and is pushed down to the scan.
        events = events.where(f"ingested_at < '{day + timedelta(days=2)}'")
    return parse_events(events, keep_text).where(
        col("ingested_at") < end_of_day(date_literal(day))
    )


def filter_by_arrival_date(event_log: DataFrame, day: Day) -> DataFrame:
    """Return valid parsed events ingested on the given UTC date."""
    day = f"DATE'{parse_day(day)}'"
    # As in ``filter_as_of``, apply a coarse prefilter to the raw strings before parsing.
    candidates = event_log.where(
        f"ingested_at >= string({day} - 1) AND ingested_at < string({day} + 2)"
    )
    return parse_valid_events(candidates).where(f"CAST(ingested_at AS DATE) = {day}")


def filter_on_time_events(
    events: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Filter parsed events to those ingested before their business date left the daily lookback window."""
    return events.where(lag_days() <= lookback_days)


def extract_window(
    event_log: DataFrame, window: RunWindow, keep_text: bool = False
) -> DataFrame:
    """Return the parsed events in a run's window, as of the end of its process date.

    The cutoff must be applied before deduplication; otherwise orders updated after the cutoff would be dropped.
    """
    return parse_valid_events(
        filter_as_of(
            filter_to_window(event_log, window), window.process_date, keep_text
        )
    )
