"""Tests for the toxicity and quality models on held-out documents. All text, including the insults, is synthetic."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from ordermart.llm.learning import sample_labels, sigmoid
from ordermart.llm.quality_ranking import classify_quality, fit_ranker, preference_pairs
from ordermart.llm.queries import quality_scores, toxicity_scores
from ordermart.llm.tables import read_corpus_table
from ordermart.llm.toxicity import (
    FactorizationMachine,
    fit_toxicity_model,
    score_toxicity,
)
from ordermart.sources.tables import table_path
from ordermart.workspace import create_local_dataframe
from tests.llm.corpus import documents, generate_text, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def test_drops_invalid_and_conflicting_labels(spark):
    labels = create_local_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0)],
        LABEL_SCHEMA,
    )
    assert collect_sorted_rows(sample_labels(labels, 10)) == [(1, 1), (5, 0)]
    assert sample_labels(labels, 1).count() == 1
    assert set(collect_sorted_rows(preference_pairs(labels))) == {(1, 5)}
    assert preference_pairs(labels.where("label = 1")).isEmpty()


def test_factorization_machine_sums_pairwise_interactions():
    rng = np.random.default_rng(14)
    model = FactorizationMachine(
        np.arange(6, dtype=np.int32), -1.0, rng.normal(size=6), rng.normal(size=(3, 6))
    )
    docs = [[0, 2, 5], [], [1], [0, 1, 2, 3, 4, 5]]
    interactions = [
        sum(
            model.factors[:, a] @ model.factors[:, b] for a, b in combinations(terms, 2)
        )
        for terms in docs
    ]
    expected = sigmoid(
        np.array([model.weights[terms].sum() for terms in docs]) + interactions - 1
    )
    docs_with_unknown_term = pa.array(
        [[*terms, 99] for terms in docs], pa.list_(pa.int32())
    )
    assert model.probabilities(docs_with_unknown_term).to_pylist() == pytest.approx(
        expected
    )


def test_factorization_machine_learns_non_additive_interactions(spark):
    rng = Random(15)
    # Each of the four words is equally likely in toxic and non-toxic texts.
    cases = rng.choices(
        [
            ("dirty elves", 1),
            ("greedy gnomes", 1),
            ("dirty gnomes", 0),
            ("greedy elves", 0),
        ],
        k=1200,
    )
    docs = documents(
        spark,
        [
            (i, f"{generate_text(rng, 10)} {phrase}")
            for i, (phrase, _) in enumerate(cases)
        ],
    )
    labels = create_local_dataframe(
        spark, [(i, label) for i, (_, label) in enumerate(cases)], LABEL_SCHEMA
    )
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels.where("doc_id < 1000")), threshold=0.5
    )
    held_out_df = scored_df.where("doc_id >= 1000").join(labels, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = label))").first()[0] > 0.95


def test_factorization_machine_learns_interactions_with_large_vocabulary(spark):
    rng = Random(19)
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(30_000)]
    # Synthetic insults. Each of the four words has exactly the same frequency in toxic and non-toxic texts.
    cases = [
        ("dirty elves", 1),
        ("greedy gnomes", 1),
        ("dirty gnomes", 0),
        ("greedy elves", 0),
    ] * 600
    docs = documents(
        spark,
        enumerate(
            " ".join([*rng.choices(vocabulary, k=40), phrase]) for phrase, _ in cases
        ),
    )
    labels = create_local_dataframe(
        spark, [(i, label) for i, (_, label) in enumerate(cases)], LABEL_SCHEMA
    )
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels.where("doc_id < 2000")), threshold=0.5
    )
    held_out_df = scored_df.where("doc_id >= 2000").join(labels, "doc_id")
    assert held_out_df.selectExpr("avg(int(predicted = label))").first()[0] > 0.95


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([0] * 9, 0, 0.1), ([1] * 9, 0.9, 1)]
)
def test_predicts_class_prior_for_single_class_or_empty_labels(
    spark, labels, low, high
):
    docs = documents(spark, [*((i, f"word{i} shared") for i in range(9)), (9, None)])
    model = fit_toxicity_model(
        docs, create_local_dataframe(spark, list(enumerate(labels)), LABEL_SCHEMA)
    )
    assert all(
        low <= score <= high
        for (score,) in collect_sorted_rows(score_toxicity(docs, model), "score")
    )


def test_ranks_by_pairwise_preferences_and_thresholds_by_quantile(spark):
    rng = Random(16)
    docs = documents(spark, [(i, "#" * (100 - i) + "x" * i) for i in range(100)])
    pairs = [sorted(rng.sample(range(0, 100, 2), 2), reverse=True) for _ in range(200)]
    ranker = fit_ranker(
        docs,
        create_local_dataframe(
            spark, [*pairs, (None, 1), (1, 777)], "winner_id bigint, loser_id bigint"
        ),
    )
    actual = collect_sorted_rows(
        classify_quality(docs, ranker, reject=0.3), "score", "doc_id", "predicted"
    )
    assert [row[1:] for row in actual] == [(i, int(i >= 30)) for i in range(100)]
    duplicate_docs = documents(spark, [(i, "same") for i in range(10)])
    assert set(
        collect_sorted_rows(
            classify_quality(duplicate_docs, ranker, reject=0.5), "predicted"
        )
    ) == {(1,)}


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.97)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, least
):
    scores = query(spark, sample_dir)
    labels = read_corpus_table(spark, sample_dir, "labels")
    joined_df = scores.join(labels, "doc_id")
    assert (
        joined_df.where("held_out")
        .selectExpr(f"avg(int(predicted = {label}))")
        .first()[0]
        >= least
    )
    flipped_labels = joined_df.withColumn(
        label, expr(f"IF(held_out, 1 - {label}, {label})")
    ).select(*labels.columns)
    flipped_labels.write.parquet(table_path(tmp_path, "labels"))
    read_corpus_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        table_path(tmp_path, "documents")
    )
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        scores
    )
