"""Test linked customer groups and status outcome probabilities against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest

from ordermart.operators.components import connected_components
from ordermart.operators.markov import compute_absorption_probabilities
from ordermart.reports.queries import linked_customer_groups, status_outcome_odds
from ordermart.workspace import create_local_dataframe
from tests.comparison import run_sql
from tests.rows import values


def merge_overlapping(sets) -> set[frozenset]:
    group_by_member = {}
    for members in sets:
        merged = frozenset(members).union(
            *(group_by_member.get(member, ()) for member in members)
        )
        group_by_member.update(dict.fromkeys(merged, merged))
    return set(group_by_member.values())


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_customer_groups_match_merged_sets(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    orders = run_sql(
        """WITH $events SELECT DISTINCT list_sort(list(DISTINCT customer_id)) FROM typed
           WHERE business_date IS NOT NULL GROUP BY order_id, business_date""",
        data_dir,
    )
    groups = merge_overlapping(orders[0].to_pylist())
    expected = sorted(
        (customer, min(group), len(group)) for group in groups for customer in group
    )
    assert values(linked_customer_groups(spark, data_dir)) == expected


def test_connected_components_of_chain_star_and_random_pairs(spark):
    random = Random(3)
    chain = list(pairwise(random.sample(range(-60, 60), 120)))
    star = [(2**63 - 1, leaf) for leaf in range(10_000, 13_000)]
    pairs = [tuple(random.sample(range(2000, 2100), 2)) for _ in range(40)]
    edges_df = create_local_dataframe(
        spark, [*chain, *star, *pairs, *pairs, (5000, 5000)], "a bigint, b bigint"
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping(
        [*chain, *star, *pairs]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_status_outcome_probabilities_match_markov_chain_solution(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    histories = run_sql(
        "WITH $events SELECT list(status ORDER BY ingested_at, event_id) FROM events GROUP BY order_id, business_date",
        data_dir,
    )
    status_paths = (
        [status for status, _ in groupby(history)]
        for history in histories[0].to_pylist()
    )
    transitions = Counter(
        transition for path in status_paths for transition in pairwise([*path, None])
    )
    states = sorted({source for source, _ in transitions})
    counts = np.array(
        [
            [transitions[source, target] for target in [*states, None]]
            for source in states
        ]
    )
    transition_probs = counts / counts.sum(axis=1, keepdims=True)
    absorption = np.linalg.solve(
        np.eye(len(states)) - transition_probs[:, :-1], np.diag(transition_probs[:, -1])
    )
    expected = {
        (states[start], states[end]): absorption[start, end]
        for start, end in np.argwhere(absorption > 1e-14)
    }
    actual = {
        (start, end): prob
        for start, end, prob in status_outcome_odds(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("max_hubs", [0, 1, 100], ids=["joins", "both", "matrix"])
def test_absorption_probabilities_for_cycle_with_low_exit_probability(spark, max_hubs):
    cycle = [("a", "b", 1000), ("b", "a", 999), ("b", "c", 1)]
    transition_counts = [
        *cycle,
        ("c", None, 1),
        ("c", "d", 3),
        ("d", None, 3),
        ("e", None, 1),
    ]
    transitions_df = create_local_dataframe(
        spark, transition_counts, "source string, target string, count bigint"
    )
    actual = {
        (start, end): prob
        for start, end, prob in compute_absorption_probabilities(
            transitions_df, max_hubs
        ).collect()
    }
    expected = {
        (start, end): prob
        for start in "abc"
        for end, prob in [("c", 0.25), ("d", 0.75)]
    }
    assert actual == pytest.approx(expected | {("d", "d"): 1, ("e", "e"): 1}, rel=1e-12)
