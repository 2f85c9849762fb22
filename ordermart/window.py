"""The window of business dates that a run recomputes, and validation of run parameters."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

DEFAULT_LOOKBACK_DAYS = 2

Day = date | str


def parse_day(value: Day) -> date:
    """Parse ``value`` as a date. Strings must be exactly ``YYYY-MM-DD``; invalid input raises ``ValueError``."""
    if type(value) is date:
        return value
    if not isinstance(value, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d", value, re.ASCII
    ):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real date: {error}") from None


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return ``run_time``, or the current time by default, as naive UTC. Naive input is assumed to be UTC."""
    timestamp = run_time or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def get_scheduled_time(process_date: Day) -> datetime:
    """Return 00:05 on the day after ``process_date``, a deterministic run time for reproducible results."""
    return datetime.combine(parse_day(process_date) + timedelta(days=1), time(minute=5))


@dataclass(frozen=True)
class RunWindow:
    """The range of business dates from ``first_day`` to ``process_date``, inclusive."""

    first_day: date
    process_date: date

    @classmethod
    def ending(
        cls, process_date: Day, lookback_days: int = DEFAULT_LOOKBACK_DAYS
    ) -> Self:
        """Return the window for a single run: ``process_date`` and the ``lookback_days`` days before it."""
        return cls.spanning(process_date, process_date, lookback_days)

    @classmethod
    def spanning(
        cls, start_date: Day, end_date: Day, lookback_days: int = DEFAULT_LOOKBACK_DAYS
    ) -> Self:
        """Return the window covering all days recomputed by daily runs from ``start_date`` to ``end_date``."""
        start = parse_day(start_date)
        end = parse_day(end_date)
        if start > end:
            raise ValueError(
                f"the range of process dates is reversed: {start} is after {end}"
            )
        if lookback_days < 0:
            raise ValueError(f"a lookback cannot be negative, got {lookback_days}")
        if lookback_days >= start.toordinal():
            raise ValueError(
                f"a lookback of {lookback_days} days from {start} leaves the calendar"
            )
        return cls(start - timedelta(days=lookback_days), end)

    @property
    def lookback_days(self) -> int:
        return (self.process_date - self.first_day).days

    @property
    def days(self) -> list[date]:
        return [
            self.first_day + timedelta(days=offset)
            for offset in range(self.lookback_days + 1)
        ]
