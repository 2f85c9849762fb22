"""Reports on late-arriving events and what a given lookback window misses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from ordermart.functions.events import feed, payloads_equal
from ordermart.functions.temporal import lag_days, seconds_between
from ordermart.operators.latest import latest_state
from ordermart.operators.parsing import parse_valid_events
from ordermart.operators.skew import measure_order_distribution, with_group_aggregates
from ordermart.schema import ORDER_DAY_KEY, PAYLOAD_COLUMNS
from ordermart.window import DEFAULT_LOOKBACK_DAYS


def _get_events_with_lag(log: DataFrame) -> DataFrame:
    return parse_valid_events(log).withColumn("lag_days", lag_days())


def count_arrivals_by_lag(log: DataFrame) -> DataFrame:
    """Count events and first-seen orders per business day and ``lag_days``."""
    # Grouping sets compute both aggregations with one scan and one shuffle.
    grouped = _get_events_with_lag(log).groupingSets(
        [ORDER_DAY_KEY, ("business_date", "lag_days")], *ORDER_DAY_KEY, "lag_days"
    )
    return (
        grouped.agg(
            *map(
                expr,
                (
                    "grouping(lag_days) = 1 AS is_order",
                    "min(lag_days) AS lag",
                    "count(*) AS events",
                ),
            )
        )
        .groupBy("business_date", expr("lag AS lag_days"))
        .agg(
            expr("sum(IF(is_order, 0, events)) AS events"),
            expr("count_if(is_order) AS new_orders"),
        )
    )


def build_lateness_profile(log: DataFrame) -> DataFrame:
    """Extend ``count_arrivals_by_lag`` with ``known_share``, the cumulative share of the day's orders at each lag."""
    return count_arrivals_by_lag(log).selectExpr(
        "*",
        """sum(new_orders) OVER (PARTITION BY business_date ORDER BY lag_days)
           / sum(new_orders) OVER (PARTITION BY business_date) AS known_share""",
    )


def missed_events(
    log: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Return events that arrived after the lookback window closed, with their ``effect`` on the frozen order state.

    The effect is ``missing_order`` if the order is not in the mart, ``harmless`` for a resend, otherwise ``changed``.
    """
    frozen_state = latest_state(*PAYLOAD_COLUMNS, where=f"lag_days <= {lookback_days}")
    events = with_group_aggregates(
        _get_events_with_lag(log),
        ORDER_DAY_KEY,
        ["event_id"],
        measure_order_distribution(log),
        frozen=frozen_state,
    )
    effect = (
        when(isnull("frozen"), "missing_order")
        .when(payloads_equal("frozen"), "harmless")
        .otherwise("changed")
    )
    late_events = events.where(f"lag_days > {lookback_days}").withColumn(
        "effect", effect
    )
    return late_events.selectExpr(
        "event_id",
        *ORDER_DAY_KEY,
        "status",
        "amount",
        "lag_days",
        "frozen.event_id AS frozen_event_id",
        "effect",
    )


def compute_lookback_costs(log: DataFrame, max_lookback_days: int = 14) -> DataFrame:
    """Count missed events, missing and stale orders, and rows read for lookbacks from 0 to ``max_lookback_days``."""
    # An order-day's state is the same for all lookbacks from one event's lag up to the next. Lags are clamped,
    # so each window partition below holds only a few rows, however often the order was resent.
    lag_cap = max_lookback_days + 1
    states_by_lag = (
        _get_events_with_lag(log)
        .groupBy(
            *ORDER_DAY_KEY, expr(f"least(greatest(lag_days, 0), {lag_cap}) AS lag")
        )
        .agg(expr("count(*) AS events"), latest_state(*PAYLOAD_COLUMNS).alias("state"))
    )
    window_spec = f"PARTITION BY {', '.join(ORDER_DAY_KEY)} ORDER BY lag"
    lag_intervals = states_by_lag.selectExpr(
        "*",
        f"lead(lag, 1, {lag_cap}) OVER ({window_spec}) AS next_lag",
        f"row_number() OVER ({window_spec}) = 1 AS is_first",
        f"last(state) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final",
    )
    histogram = lag_intervals.groupBy("lag", "next_lag").agg(
        expr("sum(events) AS events"),
        expr("count_if(is_first) AS new_orders"),
        count_if(~payloads_equal("state", "final")).alias("stale_orders"),
    )
    all_lookbacks = log.sparkSession.range(lag_cap, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS lookback_days"
    )
    return (
        histogram.selectExpr(
            "*", f"explode(sequence(0, {max_lookback_days})) AS lookback_days"
        )
        .unionByName(all_lookbacks, allowMissingColumns=True)
        .groupBy("lookback_days")
        .agg(
            expr("sum(IF(lag > lookback_days, events, 0)) AS missed_events"),
            expr("sum(IF(lag > lookback_days, new_orders, 0)) AS missing_orders"),
            expr(
                "sum(IF(lag <= lookback_days AND lookback_days < next_lag, stale_orders, 0)) AS stale_orders"
            ),
            expr(
                "sum(IF(lag <= lookback_days, events * (lookback_days + 1 - lag), 0)) AS rows_extracted"
            ),
        )
    )


def estimate_delay_percentiles(
    log: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate each feed's delay percentiles, in whole seconds from the start of the business day to arrival.

    Uses a mergeable sketch. Each estimate is an observed delay with a relative rank error of at most ``rank_error``.
    """
    delay = floor(
        seconds_between("CAST(business_date AS TIMESTAMP_NTZ)", "ingested_at")
    ).cast("bigint")
    estimates = percentile_approx(
        delay, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    by_feed = parse_valid_events(log).groupBy(feed().alias("feed"))
    feed_stats = by_feed.agg(expr("count(*) AS events"), estimates.alias("delays"))
    percentile_columns = explode(
        map_from_arrays(lit(list(percentiles)), "delays")
    ).alias("percentile", "delay_seconds")
    return feed_stats.select("*", percentile_columns).selectExpr(
        "feed", "percentile", "events", "delay_seconds"
    )
