from datetime import date, datetime, timedelta, timezone

import pytest

from ordermart.window import RunWindow, resolve_run_time
from tests.rows import march_dates


def test_window_bounds_are_inclusive():
    assert RunWindow.ending("2026-03-16").days == march_dates(14, 15, 16)


def test_zero_lookback_includes_only_process_date():
    assert RunWindow.ending(date(2026, 3, 16), 0).days == march_dates(16)


def test_date_range_includes_lookback_of_first_run():
    assert RunWindow.spanning("2026-03-03", "2026-03-05", 2).days == march_dates(
        1, 2, 3, 4, 5
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2026-3-16",
        "20260316",
        "2026-02-30",
        "2026-03-16 ",
        None,
        datetime(2026, 3, 16),
    ],
)
def test_rejects_malformed_process_date(text):
    with pytest.raises(ValueError, match="date"):
        RunWindow.ending(text)


@pytest.mark.parametrize("lookback_days", [-1, 10**9])
def test_rejects_out_of_range_lookback(lookback_days):
    with pytest.raises(ValueError, match="lookback"):
        RunWindow.ending("2026-03-16", lookback_days)


def test_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="reversed"):
        RunWindow.spanning("2026-03-16", "2026-03-15")


def test_run_time_is_utc():
    assert resolve_run_time(
        datetime(2026, 3, 16, 21, tzinfo=timezone(timedelta(hours=-3)))
    ) == datetime(2026, 3, 17)
