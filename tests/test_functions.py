from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.functions.events import feed, folded_status
from ordermart.functions.money import format_amount, total
from ordermart.functions.temporal import (
    format_instant,
    instant_at,
    microseconds,
    parse_day,
    parse_instant,
)
from ordermart.workspace import create_local_dataframe
from tests.odd_tables import UNPARSEABLE_DATES, UNPARSEABLE_TIMESTAMPS


def evaluate(spark, column_func, inputs: list, data_type: str = "string") -> list:
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_func("value")).collect()]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_unparseable_strings_return_null(any_ansi_mode):
    assert set(evaluate(any_ansi_mode, parse_day, UNPARSEABLE_DATES)) == {None}
    assert set(evaluate(any_ansi_mode, parse_instant, UNPARSEABLE_TIMESTAMPS)) == {None}


def test_parse_day_accepts_valid_and_rejects_invalid_calendar_dates(spark):
    def try_parse_date(text: str) -> date | None:
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    years = (1, 1900, 2000, 2024, 2026, 9999)
    date_strings = [
        f"{year:04}-{month:02}-{day:02}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    assert evaluate(spark, parse_day, date_strings) == [
        try_parse_date(text) for text in date_strings
    ]


TIMEZONES = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
AWARE_DATETIMES = st.datetimes(
    datetime(2, 1, 1), datetime(9998, 1, 1), timezones=TIMEZONES
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(AWARE_DATETIMES, min_size=20), st.sampled_from(" T"))
def test_timestamps_with_offsets_are_converted_to_utc(spark, timestamps, separator):
    parsed = evaluate(
        spark, parse_instant, [ts.isoformat(separator) for ts in timestamps]
    )
    assert parsed == [ts.astimezone(UTC).replace(tzinfo=None) for ts in timestamps]


def test_naive_timestamp_is_parsed_as_utc_even_in_session_dst_gap(spark):
    timestamp_strings = [
        "2026-03-08 02:30:00",
        "2026-03-08T02:30:00Z",
        "2026-03-08T02:30:00.0Z",
    ]
    assert set(evaluate(spark, parse_instant, timestamp_strings)) == {
        datetime(2026, 3, 8, 2, 30)
    }


def test_timestamps_round_trip_through_microseconds(any_ansi_mode):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2026, 3, 8, 2, 30),
        datetime.max,
    ]
    # Microseconds are counted from year 0, a leap year that Python's datetime cannot represent.
    micros = [
        (ts - datetime.min + timedelta(days=366)) // timedelta(microseconds=1)
        for ts in timestamps
    ]
    assert evaluate(
        any_ansi_mode, microseconds, [*timestamps, None], "timestamp_ntz"
    ) == [*micros, None]
    assert (
        list(any_ansi_mode.range(1).select(*map(instant_at, micros)).first())
        == timestamps
    )
    assert evaluate(any_ansi_mode, instant_at, [*micros, None], "bigint") == [
        *timestamps,
        None,
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.004, 0.004], 0.01),
        ([1e15, 0.01, -1e15], 0.01),
        ([None], None),
    ],
)
def test_total_is_exact_and_rounded_once(spark, amounts, expected):
    assert evaluate(spark, total, amounts, "double") == [expected]


def test_total_ignores_nan_and_infinity(any_ansi_mode):
    assert evaluate(
        any_ansi_mode, total, [2.0, float("nan"), float("inf")], "double"
    ) == [2.0]


def test_amounts_are_formatted_as_plain_decimals(spark):
    formatted = evaluate(
        spark,
        format_amount,
        [150.0, 19.95, 0.0, -0.5, 123456789012.0, -0.001],
        "double",
    )
    assert formatted == ["150.0", "19.95", "0.0", "-0.5", "123456789012.0", "0.0"]


def test_timestamps_are_formatted_with_zero_or_six_fractional_digits(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 2, 30, 0, 500000),
        None,
    ]
    formatted = evaluate(spark, format_instant, timestamps, "timestamp_ntz")
    assert formatted == ["2026-03-08 02:30:00", "2026-03-08 02:30:00.500000", None]


def test_feed_extraction_and_status_normalisation(spark):
    assert evaluate(spark, feed, ["web_1_2", "web", "_1", " web_"]) == [
        "web",
        "web",
        "",
        " web",
    ]
    assert evaluate(spark, folded_status, [" PAID ", "\tPaid", "É"]) == [
        "paid",
        "\tpaid",
        "É",
    ]
