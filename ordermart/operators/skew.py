"""Detect data skew and spread hot keys across tasks with salted joins.

A guest-checkout customer or an order in a resend loop can account for a large share of the log. Aggregations handle
this with map-side combining, but joins and windows send all rows for a key to one task. These operators first count
the rows per hash bucket of the key. That pass shuffles only a fixed number of counters, and if it finds no hot
bucket, the regular plan is used unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, struct

from ordermart.workspace import create_local_dataframe

MIN_TASKS = 8
MAX_TASKS = 8192
BUCKETS_PER_TASK = 16
# Hot key splits are hash-partitioned, so keep them smaller than a task's share of rows to even out collisions.
PIECES_PER_TASK = 4
MIN_HOT_ROWS = 1000


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, clamped between ``MIN_TASKS`` and ``MAX_TASKS``."""
    return min(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_TASKS), MAX_TASKS
    )


def key_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Return the hash bucket of a row's key. If ``keys`` is empty, all rows share one bucket."""
    return expr(f"CAST(pmod(xxhash64({', '.join(keys) or 0}), {num_buckets}) AS INT)")


def bucket_counts(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> dict[int, int]:
    """Count the rows in each non-empty hash bucket. A bucket's count is an upper bound for every key in it."""
    return dict(
        rows.groupBy(key_bucket(keys, num_buckets).alias("bucket")).count().collect()
    )


@dataclass(frozen=True)
class KeyDistribution:
    """A table's row distribution by key. ``hot`` holds the row counts of buckets that exceed one task's share."""

    bucket: Column
    total_rows: int
    tasks: int
    hot: dict[int, int]

    @property
    def is_hot(self) -> Column:
        return self.bucket.isin(*self.hot)

    @property
    def piece_rows(self) -> int:
        """The target row count for each split of a hot key."""
        return ceil(self.total_rows / (self.tasks * PIECES_PER_TASK))


def measure_key_distribution(rows: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Detect hot buckets in a single scan of the key columns of ``rows``.

    The result also applies to composite keys that include ``keys``, and to large subsets of ``rows``. It can
    therefore be measured on a cheap scan, such as the log's ``order_id``, instead of an expensive DataFrame.
    """
    num_tasks = task_count(rows.sparkSession)
    num_buckets = num_tasks * BUCKETS_PER_TASK
    counts = bucket_counts(rows, keys, num_buckets)
    total_rows = sum(counts.values())
    skew_threshold = max(total_rows / num_tasks, MIN_HOT_ROWS)
    hot_buckets = {
        bucket: count for bucket, count in counts.items() if count > skew_threshold
    }
    return KeyDistribution(
        key_bucket(keys, num_buckets), total_rows, num_tasks, hot_buckets
    )


def measure_order_distribution(event_log: DataFrame) -> KeyDistribution:
    """Measure skew for operators keyed by order and business date, without parsing dates or timestamps."""
    return measure_key_distribution(event_log, ["order_id"])


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    distribution: KeyDistribution | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, which must have one row per key, using null-safe equality.

    Rows in hot buckets are salted by hashing ``salt_columns``, which must distinguish rows with the same key. Only
    the lookup rows in those buckets are replicated, once per salt.
    """
    distribution = distribution or measure_key_distribution(rows, keys)
    join_keys = ["_key"]
    if distribution.hot:
        salt_counts = [
            (bucket, ceil(count / distribution.piece_rows))
            for bucket, count in distribution.hot.items()
        ]
        # There are always fewer hot buckets than tasks, which bounds the size of this broadcast.
        salt_counts_df = broadcast(
            create_local_dataframe(
                rows.sparkSession, salt_counts, "_bucket int, _salts int"
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_salt_counts = df.withColumn("_bucket", distribution.bucket).join(
                salt_counts_df, "_bucket", "left"
            )
            return with_salt_counts.withColumn("_salt", expr(salt_expr)).drop(
                "_bucket", "_salts"
            )

        rows = add_salt(
            rows, f"pmod(hash({', '.join(salt_columns)}), coalesce(_salts, 1))"
        )
        lookup = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
        join_keys.append("_salt")
    key = struct(*keys)
    return (
        rows.withColumn("_key", key)
        .join(lookup.withColumn("_key", key).drop(*keys), join_keys, "left")
        .drop(*join_keys)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    distribution: KeyDistribution | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row.

    Without hot keys, this uses a single window. Otherwise, the groups are aggregated and attached with a salted join.
    """
    distribution = distribution or measure_key_distribution(rows, keys)
    if not distribution.hot:
        window_spec = Window.partitionBy(*keys)
        return rows.withColumns(
            {
                name: aggregate.over(window_spec)
                for name, aggregate in aggregates.items()
            }
        )
    aggregated_df = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return salted_join(rows, aggregated_df, keys, salt_columns, distribution)
