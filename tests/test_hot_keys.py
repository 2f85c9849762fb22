"""Test that hot keys are split across partitions and that results match standard window functions and joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, dayofyear, spark_partition_id

from ordermart.operators import sequences
from ordermart.operators.sequences import Sequences
from ordermart.operators.skew import (
    measure_key_distribution,
    salted_join,
    with_group_aggregates,
)
from ordermart.reports.history import build_order_histories
from ordermart.sinks.partitioned import repartition_by_day, count_events_by_day
from ordermart.sources.tables import read_log
from tests.comparison import assert_same_table
from tests.rows import get_physical_plan

ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 0 and null each have a third of the rows and half the rows share a timestamp."""
    return spark.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 997 END AS key",
        "IF(id % 2 = 0, 0, hash(id) % 50) AS at",
        "id",
        "IF(hash(id, 1) % 900 = 0, id, NULL) AS mark",
    )


def get_max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_measures_match_window_functions(skewed, keys):
    ordered = Sequences.of(skewed, keys, ["at", "id"])
    actual = ordered.annotate(
        place=sequences.position(),
        rows=sequences.size(),
        top=sequences.maximum("mark"),
        before=sequences.lag_row("id", "mark"),
        after=sequences.lead_row("id", "mark"),
        last_mark=sequences.forward_fill("mark"),
        next_mark=sequences.backward_fill("mark"),
    )
    partition_by = "PARTITION BY key" if keys else ""
    expected_df = skewed.selectExpr(
        "*",
        f"bigint(row_number() OVER ({partition_by} ORDER BY at, id)) AS place",
        f"count(*) OVER ({partition_by}) AS rows",
        f"max(mark) OVER ({partition_by}) AS top",
        f"lag(struct(id, mark)) OVER ({partition_by} ORDER BY at, id) AS before",
        f"lead(struct(id, mark)) OVER ({partition_by} ORDER BY at, id) AS after",
        f"last(mark, true) OVER ({partition_by} ORDER BY at, id) AS last_mark",
        f"last(mark, true) OVER ({partition_by} ORDER BY at DESC, id DESC) AS next_mark",
    )
    assert actual.rows.orderBy("id").collect() == expected_df.orderBy("id").collect()
    assert get_max_group_size(ordered.frame, *keys, "_slice") < ROWS / 12
    assert "NestedLoop" not in get_physical_plan(actual.rows)


def test_annotate_after_filter_uses_only_remaining_rows(skewed):
    marked = (
        Sequences.of(skewed, ["key"], ["at", "id"])
        .annotate(place=sequences.position())
        .where("mark IS NOT NULL")
    )
    actual_df = marked.annotate(
        nth=sequences.position(), after=sequences.lead_row("place")
    ).rows
    window = "OVER (PARTITION BY key ORDER BY at, id)"
    expected_df = (
        skewed.selectExpr("*", f"bigint(row_number() {window}) AS place")
        .where("mark IS NOT NULL")
        .selectExpr(
            "*",
            f"bigint(row_number() {window}) AS nth",
            f"lead(struct(place)) {window} AS after",
        )
    )
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


@pytest.fixture
def many_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2000)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("keys", [["key"], []])
def test_planning_thousands_of_slices_does_not_exhaust_memory(
    skewed, keys, many_partitions
):
    actual_df = (
        Sequences.of(skewed, keys, ["at", "id"])
        .annotate(place=sequences.position())
        .rows
    )
    partition_by = "PARTITION BY key" if keys else ""
    expected_df = skewed.selectExpr(
        "*", f"bigint(row_number() OVER ({partition_by} ORDER BY at, id)) AS place"
    )
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_uniformly_distributed_keys_are_not_sliced(skewed):
    assert not measure_key_distribution(skewed, ["id"]).hot
    assert not Sequences.of(skewed, ["id"], ["at"]).sliced


def test_group_aggregates_match_window_functions(skewed):
    actual_df = with_group_aggregates(
        skewed, ["key"], ["id"], first=F.min("id"), rows=count("*")
    )
    expected_df = skewed.selectExpr(
        "*",
        "min(id) OVER (PARTITION BY key) first",
        "count(*) OVER (PARTITION BY key) rows",
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(ROWS).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    joined_df = salted_join(
        skewed_df,
        session.range(ROWS).selectExpr("id AS key", "id + 1 AS next"),
        ["key"],
        ["id"],
    )
    matched_df = joined_df.where("next = key + 1")
    assert matched_df.count() == ROWS
    assert get_max_group_size(matched_df, spark_partition_id()) < ROWS / 3


def test_repartition_by_day_splits_only_hot_days_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(ROWS).selectExpr(
        "id AS event_id",
        "DATE'2026-01-01' + IF(id % 2 = 0, 0, int(id % 40)) AS business_date",
    )
    repartitioned_df = repartition_by_day(df, count_events_by_day(df)).withColumn(
        "task", spark_partition_id()
    )
    tasks_per_day = dict(
        repartitioned_df.groupBy(dayofyear("business_date"))
        .agg(count_distinct("task"))
        .collect()
    )
    assert tasks_per_day.pop(1) >= 4
    assert set(tasks_per_day.values()) == {1}


def test_edge_case_tables_trigger_hot_key_slicing(spark, odd_dir):
    assert build_order_histories(read_log(spark, odd_dir)).sliced
