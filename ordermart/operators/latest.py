"""Deduplicate by key, keeping the latest row (e.g. an order's state) or the first (e.g. an event's delivery).

Filtering directly on a rank lets Spark apply the limit both before and after the shuffle. Each map task emits only
its top rows per key, so even a hot key with a third of all rows does not skew the reducers.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from ordermart.functions.temporal import lag_days
from ordermart.operators.parsing import parse_events
from ordermart.schema import ARRIVAL_ORDER, ORDER_DAY_KEY


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL sort expressions ``order``, ranked from 1 in ``rank_column``."""
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    )
    return df.withColumn(rank_column, row_number).where(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with all its columns, by the SQL sort expressions ``order``."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def get_latest_events(
    events: DataFrame,
    keys: Sequence[str] = ORDER_DAY_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return the latest parsed event per order and business date, dropping resends and superseded statuses.

    Timestamps are compared in UTC, unparseable ones rank last, and ties are broken by the highest event id.
    """
    return first_per_key(
        parse_events(events), keys, [f"{name} DESC NULLS LAST" for name in order]
    )


def latest_state(*columns: str, where: str = "true") -> Column:
    """Aggregate to the latest event matching ``where``, as a struct of its timestamp, id and ``columns``."""
    return expr(
        f"max(IF({where}, struct({', '.join([*ARRIVAL_ORDER, *columns])}), NULL))"
    )


def first_state(*columns: str) -> Column:
    """Aggregate to the earliest event, as a struct of its timestamp, id and ``columns``."""
    return expr(f"min(struct({', '.join([*ARRIVAL_ORDER, *columns])}))")


def states_by_age(events: DataFrame, ages: Iterable[int], *columns: str) -> DataFrame:
    """Snapshot each order's ``columns`` as of ``age_days`` after its business date, for all ``ages`` in one shuffle.

    ``events`` must already be parsed. An order and business date has no row for ages before its first event arrived.
    """
    snapshots = (
        struct(
            lit(age).alias("age_days"),
            latest_state(*columns, where=f"lag_days <= {age}").alias("state"),
        )
        for age in ages
    )
    return (
        events.withColumn("lag_days", lag_days())
        .groupBy(*ORDER_DAY_KEY)
        .agg(array(*snapshots).alias("states"))
        .selectExpr(*ORDER_DAY_KEY, "inline(states)")
        .where("state IS NOT NULL")
        .selectExpr(*ORDER_DAY_KEY, "age_days", "state.*")
    )
