"""Test query plans for predicate pushdown, column pruning, scan count and skew handling."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermart.operators.queries import distinct_orders, extract_count, ingestion_cutoff
from ordermart.reports import quality
from ordermart.reports.queries import arrival_lateness_profile, source_file_quality
from tests.rows import get_physical_plan, values


@pytest.mark.parametrize("query", [ingestion_cutoff, extract_count])
def test_ingestion_cutoff_is_pushed_down_to_scan(spark, odd_dir, query):
    assert re.search(
        r"PushedFilters: .*LessThan\(ingested_at,2026-03-18\)",
        get_physical_plan(query(spark, odd_dir)),
    )


@pytest.mark.parametrize("query", [source_file_quality, arrival_lateness_profile])
def test_log_is_scanned_once(spark, odd_dir, query):
    assert get_physical_plan(query(spark, odd_dir)).count("ReadSchema") == 1


def test_scorecard_repartitions_input_splits_and_hot_keys_before_sorting(spark):
    # Four splits of 3,000 events from one file. A quarter of all events belong to one order.
    log_df = spark.range(0, 12_000, 1, 4).selectExpr(
        "id AS event_id",
        "IF(id % 4 = 0, 0, id) AS order_id",
        "'2026-03-15' AS business_date",
        "'2026-03-15 10:00:00' AS ingested_at",
        "'web_1' AS source_file",
    )
    scorecard_df = quality.build_file_scorecard(log_df)
    assert (
        re.findall(
            r"^\(\d+\) (Exchange|Sort)$", get_physical_plan(scorecard_df), re.MULTILINE
        )[0]
        == "Exchange"
    )
    assert (
        max(
            values(
                quality._repartition_splits(log_df)
                .groupBy(spark_partition_id())
                .count(),
                "count",
            )
        )
        < 1200
    )
    assert values(scorecard_df, "events", "winning_events", "superseded_events") == [
        (12_000, 9001, 2999)
    ]


def test_unused_columns_are_pruned(spark, odd_dir):
    assert (
        "ReadSchema: struct<order_id:bigint,status:string,business_date:string>"
        in get_physical_plan(distinct_orders(spark, odd_dir))
    )
