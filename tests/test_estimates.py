"""Test sketches and sampling against exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from ordermart.reports import queries
from ordermart.reports.quality import sample_orders
from ordermart.reports.sketches import build_event_id_bloom_filter, screen_event_ids
from ordermart.sources.tables import read_log
from ordermart.sql import get_query_sql
from ordermart.workspace import create_local_dataframe
from tests.comparison import assert_same_table, run_sql
from tests.rows import values


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_customer_estimates_are_within_five_percent(spark, data_dir):
    rollup = run_sql(get_query_sql(queries.summary_rollup), data_dir).to_pylist()
    exact = {
        (row["period"], row["period_start"]): row
        for row in rollup
        if row["all_statuses"]
    }
    estimates = queries.approx_customer_rollup(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for period, start, order_days, estimate in estimates:
        expected = exact[period, start]
        assert order_days == expected["order_days"]
        assert estimate >= 1
        assert estimate == pytest.approx(expected["customers_count"], rel=0.05, abs=2)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    feeds = run_sql(
        """WITH $events SELECT split_part(source_file, '_', 1),
               list_sort(list(date_diff('second', CAST(business_date AS TIMESTAMP), date_trunc('second', ingested_at))))
           FROM events GROUP BY ALL""",
        data_dir,
    )
    delays = dict(zip(feeds[0].to_pylist(), feeds[1].to_pylist(), strict=True))
    estimates = values(queries.approx_lateness_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (feed, pct) for feed in sorted(delays) for pct in (50, 90, 95, 99)
    ]
    for feed, percentile, event_count, delay in estimates:
        min_rank = bisect_left(delays[feed], delay) + 1
        max_rank = bisect_right(delays[feed], delay)
        tolerance = 0.001 * event_count + 1
        assert event_count == len(delays[feed])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= event_count * percentile / 100
            <= max_rank + tolerance
        )


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    exact = run_sql(
        """SELECT event_id, count(DISTINCT delivery_seq) AS deliveries,
               event_id IN (SELECT event_id FROM orders_raw) AS logged
           FROM order_deliveries WHERE event_id IS NOT NULL GROUP BY event_id ORDER BY event_id""",
        data_dir,
    )
    actual = (
        queries.approx_known_event_screen(spark, data_dir).toArrow().sort_by("event_id")
    )
    assert_same_table(actual.drop(["maybe_logged"]), exact.drop(["logged"]))
    logged = exact["logged"].to_numpy()
    maybe_logged = actual["maybe_logged"].to_numpy()
    assert maybe_logged[logged].all()
    assert maybe_logged[~logged].sum() <= 0.01 * (~logged).sum() + 3


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    num_ids, path = 300_000, tmp_path / "filter"
    build_event_id_bloom_filter(
        spark.range(num_ids).selectExpr("id * 2 AS event_id")
    ).write.parquet(str(path))
    unseen_df = spark.range(num_ids).selectExpr(
        "id AS delivery_seq", "id * 2 + 1 AS event_id"
    )
    assert sum(file.stat().st_size for file in path.iterdir()) < 3 * num_ids
    assert (
        screen_event_ids(unseen_df, spark.read.parquet(str(path)))
        .where("maybe_logged")
        .count()
        < 0.003 * num_ids
    )


def test_bloom_filter_supports_incremental_appends(spark, tmp_path):
    path = str(tmp_path / "filter")
    for ids_df in (spark.range(0, 5000, 2), spark.range(4001, 2**24, 1001)):
        build_event_id_bloom_filter(ids_df.toDF("event_id")).write.parquet(
            path, mode="append"
        )
    logged = [0, 4001, 4998, 4001 + 1001 * 9000]
    batch_df = create_local_dataframe(
        spark, list(enumerate([-1, *logged, 2**40])), "delivery_seq int, event_id long"
    )
    maybe_logged_df = screen_event_ids(batch_df, spark.read.parquet(path)).where(
        "maybe_logged"
    )
    assert values(maybe_logged_df, "event_id") == logged


def test_sample_contains_complete_orders_and_is_stable_as_events_arrive(
    spark, data_dir
):
    log_df = read_log(spark, data_dir)
    sample_df = queries.order_audit_sample(spark, data_dir)
    sampled_ids = set(values(sample_df, "order_id"))
    assert sampled_ids
    assert_same_table(
        sample_df.toArrow(), log_df.where(log_df.order_id.isin(sampled_ids)).toArrow()
    )
    pending_df = log_df.where("status = 'pending'").repartition(3)
    assert set(values(sample_orders(pending_df), "order_id")) == sampled_ids & set(
        values(pending_df, "order_id")
    )


@pytest.mark.parametrize("stride", [1, 100, 2**32])
def test_sample_size_is_independent_of_id_distribution(spark, stride):
    orders_df = spark.range(100_000).selectExpr(f"id * {stride} AS order_id")
    assert sample_orders(orders_df).count() == pytest.approx(1000, abs=5 * sqrt(1000))
