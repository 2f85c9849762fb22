"""Tests for source targets and Pareto sampling against a Python reference that sorts each source."""

from collections import defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ordermart.llm.mixing import plan_mix, replicate_documents, assign_cyclic_weights
from ordermart.llm.queries import source_mix
from ordermart.workspace import default_settings, create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
    uses_python_workers,
)


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(7)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "\uffff", None], [60, 1, 10, 10, 2, 10, 10], k=1500
    )
    rows = [
        (2000 + i, "w " * int(rng.lognormvariate(4, 1.2)), source)
        for i, source in enumerate(sources)
    ]
    return documents(spark, [*rows, (1, None, "wordless")])


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in plan_df.drop("text").collect():
        groups[row.source].append(row)
    return dict(sorted(groups.items(), key=lambda item: (item[0] is None, item[0])))


def redistribute_shares(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        share = Fraction(
            remaining_budget, sum(weights[source] for source in sizes.keys() - capped)
        )
        targets = {
            source: 3 * size if source in capped else share * weights[source]
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.mark.parametrize("unit", ["words", "documents"])
def test_sample_is_prefix_of_pareto_ranking(docs, unit):
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), unit=unit)
    assert not uses_python_workers(plan_df)
    groups = group_by_source(
        plan_df.withColumn("hash", xxhash64(lit(0), "doc_id", "text"))
    )
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    targets = redistribute_shares(sizes, dict(zip(groups, cycle((5, 2, 1)))))
    assert (
        0
        < sum(targets[source] == 3 * size > 0 for source, size in sizes.items())
        < len(sizes)
    )
    for source, rows in groups.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        base_copies = targets[source] // max(sizes[source], 1)
        assert sum(
            (base_copies + row.inclusion) * row.size for row in rows
        ) == pytest.approx(float(targets[source]))
        draws = {row: (row.hash % 2**64 + 0.5) / 2**64 for row in rows if row.inclusion}
        ranked = sorted(
            draws,
            key=lambda row: draws[row]
            / (1 - draws[row])
            * (1 - row.inclusion)
            / row.inclusion,
        )
        sample = {row for row in rows if row.copies > base_copies}
        assert sample == set(ranked[: len(sample)])
        assert all(
            row.taken == row.size * (base_copies + (row in sample)) <= 3 * row.size
            for row in rows
        )
        if unit == "documents":
            assert len(sample) == round(sum(row.inclusion for row in rows))
        else:
            assert (
                abs(sum(row.taken for row in rows) - targets[source])
                <= max(row.size for row in rows) / 2
            )


def test_cyclic_weights_follow_source_order_across_partitions(spark):
    sources = [f"source{i}" for i in range(500)]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights_df = assign_cyclic_weights(
            documents(spark, [(0, "", source) for source in [None, *sources]]),
            (5, 2, 1),
        )
    assert collect_sorted_rows(weights_df) == list(
        zip([*sorted(sources), None], cycle((5, 2, 1)))
    )


def test_sampling_rates_match_preference_weighted_inclusion_probabilities(spark):
    docs = documents(
        spark,
        [(doc_id, "one two", "a" if doc_id < 4000 else "b") for doc_id in range(6000)],
    )
    weights_df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), ("absent", 9)], "source string, weight int"
    )
    plan_df = plan_mix(docs, weights_df, preference=col("doc_id") % 2)
    sampling_rates = collect_sorted_rows(
        plan_df.where("source = 'a'").groupBy("inclusion").avg("copies")
    )
    assert sampling_rates == [
        pytest.approx((0.375, 0.375), abs=0.03),
        pytest.approx((0.625, 0.625), abs=0.03),
    ]
    assert collect_sorted_rows(
        replicate_documents(plan_df).groupBy("source").count()
    ) == [("a", 2000), ("b", 4000)]


def test_mix_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, "a b c", "unweighted"),
            (2, "d e f " * 5000, None),
        ],
    )
    weights_df = create_local_dataframe(
        spark, [("web", 1.0), (None, 1.0), (None, None)], "source string, weight double"
    )
    first, second = (
        collect_sorted_rows(
            plan_mix(docs.repartition(num_partitions), weights_df), "doc_id", "copies"
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    assert {copies for doc_id, copies in first if doc_id in (1, 1001, 1002, 1003)} == {
        0
    }
    assert len({copies for doc_id, copies in first if doc_id == 1006}) == 1


def test_sample_sources_meet_their_targets(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    source_stats = (
        mix_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row.source_size for row in source_stats)
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, target, sampled_size, max_doc_size in source_stats
    )
