"""Test fitted models on holdout accuracy and on synthetic data with known patterns."""

from random import Random

import numpy as np
import pytest

from ordermart.models import queries
from ordermart.models.file_anomalies import rank_file_anomalies
from ordermart.models.payment import PaymentModel, pending_orders
from ordermart.models.segments import SegmentModel
from ordermart.sources.tables import read_log
from ordermart.workspace import create_local_dataframe
from tests.comparison import assert_same_table, run_sql
from tests.rows import event, make_log_df, values

PENDING_ORDERS = """
    WITH $histories
    SELECT order_id, business_date, opening.amount, closing.status = 'paid' AS ended_paid
    FROM histories opening JOIN histories closing USING (order_id, business_date)
    WHERE opening.event_no = 1 AND opening.status = 'pending' AND closing.is_latest"""

PAYING_CUSTOMERS = """
    WITH $current_orders
    SELECT customer_id, CAST(DATE '2026-03-16' - max(business_date) AS INT) AS recency_days, count(*) AS paid_orders,
        CAST(round(sum(exact_amount), 2) AS DOUBLE) AS paid_amount
    FROM kept WHERE status = 'paid' AND business_date BETWEEN DATE '2026-03-16' - 89 AND DATE '2026-03-16'
    GROUP BY customer_id"""


def predict_amount_only_baseline(train_orders, holdout_orders) -> np.ndarray:
    def build_design_matrix(orders) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(orders)), np.log1p(np.abs(orders["amount"].to_numpy()))]
        )

    features = build_design_matrix(train_orders)
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(
            hessian,
            features.T @ (train_orders["ended_paid"].to_numpy() - probabilities),
        )
    return 1 / (1 + np.exp(-build_design_matrix(holdout_orders) @ weights))


def log_loss(orders, probabilities: np.ndarray) -> float:
    return -np.log(
        np.where(orders["ended_paid"].to_numpy(), probabilities, 1 - probabilities)
    ).mean()


def test_payment_model_beats_amount_only_baseline_on_holdout(spark, sample_dir):
    scored_orders = queries.payment_outcome_model(spark, sample_dir).toArrow()
    train_orders = run_sql(
        f"{PENDING_ORDERS} AND business_date < '2026-03-02'", sample_dir
    )
    baseline_loss = log_loss(
        scored_orders, predict_amount_only_baseline(train_orders, scored_orders)
    )
    assert (
        log_loss(scored_orders, scored_orders["paid_probability"].to_numpy())
        < baseline_loss
    )


def test_saved_payment_model_scores_every_holdout_order_from_its_first_event(
    spark, odd_dir, tmp_path
):
    path = str(tmp_path / "model")
    scored_df = queries.payment_outcome_model(spark, odd_dir, model_path=path)
    holdout_filter = "business_date >= '2026-03-02'"
    assert_same_table(
        scored_df.drop("paid_probability").toArrow(),
        run_sql(f"{PENDING_ORDERS} AND {holdout_filter}", odd_dir),
    )
    first_events_df = (
        pending_orders(read_log(spark, odd_dir))
        .where(holdout_filter)
        .drop("ended_paid")
    )
    probabilities = values(
        PaymentModel.load(spark, path).score(first_events_df), "paid_probability"
    )
    assert probabilities == values(scored_df, "paid_probability")
    assert 0 < probabilities[0] < probabilities[-1] < 1


def test_payment_model_is_not_overconfident_when_all_orders_are_paid(spark):
    orders_df = pending_orders(make_log_df(spark, event(1, status="pending"), event(2)))
    (probability,) = values(
        PaymentModel.fit(orders_df).score(orders_df), "paid_probability"
    )
    assert 0.5 < probability < 0.99


def test_payment_model_is_sensitive_to_rare_feed_and_small_amount_change(spark):
    orders_df = spark.range(50_000).selectExpr(
        "IF(id < 200, 'kiosk_1', 'web_1') AS source_file",
        "double(100 + id % 2) AS amount",
        "DATE'2026-03-01' AS business_date",
        "TIMESTAMP_NTZ'2026-03-01 10:00:00' AS ingested_at",
        "(id % 10 = 0) = (id < 200) AS ended_paid",
    )
    scores = values(
        PaymentModel.fit(orders_df)
        .score(orders_df)
        .select("source_file", "paid_probability")
        .distinct()
    )
    assert [(source, score > 0.5) for source, score in scores] == [
        ("kiosk_1", False)
    ] * 2 + [("web_1", True)] * 2


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_segments_are_compact_and_reproduced_by_saved_model(
    request, spark, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    path = str(tmp_path / "model")
    segments_df = queries.customer_segments(spark, data_dir, model_path=path)
    customers = segments_df.toArrow()
    assert_same_table(customers.drop(["segment"]), run_sql(PAYING_CUSTOMERS, data_dir))
    assert_same_table(
        SegmentModel.load(spark, path).assign(segments_df.drop("segment")).toArrow(),
        customers,
    )

    _, recency, order_counts, amounts, labels = (
        column.to_numpy() for column in customers.columns
    )
    features = np.column_stack(
        [recency, np.log(order_counts), np.log1p(np.maximum(amounts, 0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_each_distinct_point_gets_a_segment_when_most_customers_are_identical(
    spark, distinct_points
):
    rows = [(0, 1, 9.9)] * 500 + [(days, 1, 9.9) for days in range(1, distinct_points)]
    customers_df = create_local_dataframe(
        spark, rows, "recency_days int, paid_orders bigint, paid_amount double"
    )
    assert set(
        values(SegmentModel.fit(customers_df).assign(customers_df), "segment")
    ) == set(range(distinct_points))


def test_injected_anomalous_files_rank_highest(spark):
    rng = Random(5)
    anomalies = {
        "late": {"day": "2026-03-01"},
        "in_cents": {"amount": 4000.0},
        "all_failed": {"status": "failed"},
    }
    event_counts = {
        f"usual_{i}": rng.choice([1, 20, 40, 60]) for i in range(80)
    } | dict.fromkeys(anomalies, 40)
    events = []
    for file_name, event_count in event_counts.items():
        for _ in range(event_count):
            default_fields = {
                "status": rng.choices(["paid", "pending", "failed"], [5, 4, 1])[0],
                "amount": rng.uniform(10, 90),
                "day": rng.choice(["2026-03-15", "2026-03-14"]),
            }
            events.append(
                event(
                    len(events),
                    source=file_name,
                    **default_fields | anomalies.get(file_name, {}),
                )
            )
    top_anomalies_df = rank_file_anomalies(make_log_df(spark, *events)).where(
        "anomaly_rank <= 3"
    )
    assert values(top_anomalies_df, "source_file", "main_trait") == [
        ("all_failed", "other_status_share"),
        ("in_cents", "mean_log_amount"),
        ("late", "mean_log_lag"),
    ]


def test_small_feed_anomaly_scores_are_stable_as_another_feed_grows(spark):
    def compute_kiosk_scores(num_web_files: int) -> list[float]:
        files = [
            *((f"kiosk_{n}", 900.0 + n) for n in range(20)),
            *((f"web_{n}", 20.0) for n in range(num_web_files)),
        ]
        events = [
            event(0, source=file_name, amount=amount) for file_name, amount in files
        ]
        return values(
            rank_file_anomalies(make_log_df(spark, *events)).where("peers = 'kiosk_#'"),
            "anomaly_score",
        )

    assert compute_kiosk_scores(3000) == pytest.approx(
        compute_kiosk_scores(300), rel=0.1
    )


def test_every_file_is_ranked_once(spark, odd_dir):
    ranking = values(
        queries.source_file_anomaly_scores(spark, odd_dir),
        "anomaly_rank",
        "anomaly_score",
        "source_file",
    )
    ranks, scores, files = zip(*ranking, strict=True)
    assert sorted(files) == sorted(set(values(read_log(spark, odd_dir), "source_file")))
    assert list(ranks) == list(range(1, len(files) + 1))
    assert list(scores) == sorted(scores, reverse=True)
    assert np.isfinite(scores).all()
