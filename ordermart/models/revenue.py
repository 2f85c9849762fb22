"""Nowcasts of the final amounts for open days and forecasts of future revenue, as of a process date."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.functions.money import to_decimal, total_or_zero
from ordermart.operators.filters import (
    filter_on_time_events,
    filter_to_window,
    filter_as_of,
)
from ordermart.operators.latest import get_latest_events, states_by_age
from ordermart.operators.parsing import parse_valid_events
from ordermart.window import DEFAULT_LOOKBACK_DAYS, Day, RunWindow
from ordermart.workspace import create_local_dataframe


def nowcast_open_days(
    log: DataFrame, process_date: Day, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Predict the final amount for each open day and status using the chain-ladder method.

    ``factor`` is the development factor: the status's final amount over its amount at the same age, across closed days.
    """
    today = RunWindow.ending(process_date, lookback_days).process_date
    events = filter_on_time_events(
        parse_valid_events(
            filter_as_of(log.where(f"business_date <= '{today}'"), today)
        ),
        lookback_days,
    )
    states = states_by_age(
        events, range(lookback_days + 1), "status", "amount"
    ).withColumns(
        {
            "day_age": expr(f"datediff(DATE'{today}', business_date)"),
            "value": to_decimal(),
        }
    )
    totals_by_age = states.groupBy("status", "age_days").agg(
        expr(f"double(sum(IF(day_age >= {lookback_days}, value, 0))) AS closed_amount"),
        expr("double(sum(IF(day_age = age_days, value, NULL))) AS known_amount"),
    )
    final_amount = f"sum(IF(age_days = {lookback_days}, closed_amount, 0)) OVER (PARTITION BY status)"
    return (
        totals_by_age.selectExpr(
            "*", f"coalesce(try_divide({final_amount}, closed_amount), 1) AS factor"
        )
        .where(f"age_days < {lookback_days} AND known_amount IS NOT NULL")
        .selectExpr(
            f"DATE'{today}' - age_days AS business_date",
            "status",
            "age_days",
            "known_amount",
            "factor",
            "known_amount * factor AS predicted_amount",
        )
    )


def forecast_revenue(
    log: DataFrame,
    process_date: Day,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    history_weeks: int = 6,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast paid revenue by fitting a linear trend with per-weekday intercepts to the most recent closed days.

    Spark aggregates the log to daily totals, so the least-squares fit on the driver handles only a few points.
    """
    if history_weeks < 2:
        raise ValueError("telling a trend from weekday levels takes at least two weeks")
    last_closed = RunWindow.ending(process_date, lookback_days).first_day
    history = RunWindow.ending(last_closed, 7 * history_weeks - 1)
    latest_df = get_latest_events(
        filter_on_time_events(
            parse_valid_events(filter_to_window(log, history)), lookback_days
        )
    )
    revenue = dict(
        latest_df.where("status = 'paid'")
        .groupBy("business_date")
        .agg(total_or_zero())
        .collect()
    )

    actual = [revenue.get(day, 0.0) for day in history.days]
    days = [
        history.first_day + timedelta(days=offset)
        for offset in range(len(actual) + horizon_days)
    ]
    design = np.column_stack(
        [np.eye(7)[[day.weekday() for day in days]], np.arange(len(days))]
    )
    coefficients = np.linalg.lstsq(design[: len(actual)], actual)[0]
    rows = list(
        zip(
            days,
            actual + [None] * horizon_days,
            (design @ coefficients).tolist(),
            strict=True,
        )
    )
    return create_local_dataframe(
        log.sparkSession,
        rows,
        "business_date date, actual_amount double, forecast_amount double",
    )
