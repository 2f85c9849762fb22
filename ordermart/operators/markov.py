"""Compute absorption probabilities for an absorbing Markov chain with string states.

States are free text, so cardinality can be high, but nearly all paths pass through a few frequent states (*hubs*).
Self-joins first extend each path until it terminates or reaches a hub; without the hubs, the graph is sparse. The
remaining chain between hubs is small enough to solve as a matrix.

Both phases use repeated squaring, so even cycles with a tiny exit probability converge in few iterations. Neither
uses subtraction, so impossible outcomes keep a probability of exactly zero.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from ordermart.workspace import create_local_dataframe, create_scratch_table

MAX_HUBS = 128
NEGLIGIBLE_PROBABILITY = 1e-15
_MATRIX_SQUARINGS = 64


def _sum_probabilities(paths: DataFrame) -> DataFrame:
    return paths.groupBy(*paths.drop("probability").columns).agg(
        expr("sum(probability) AS probability")
    )


def _propagate_to_hubs_or_ends(paths: DataFrame) -> DataFrame:
    """Extend paths to a hub or terminal state until the remaining probability is negligible and no new ones resolve."""
    is_resolved = "ended OR target_hub IS NOT NULL"
    previous_count = None
    while True:
        paths = create_scratch_table(paths)
        resolved_count, residual = paths.selectExpr(
            f"count_if({is_resolved})", f"sum(IF({is_resolved}, 0, probability))"
        ).first()
        if not residual or (
            residual < NEGLIGIBLE_PROBABILITY and resolved_count == previous_count
        ):
            return paths.where(is_resolved)
        previous_count = resolved_count
        unresolved = paths.where(f"NOT ({is_resolved})").alias("first")
        extended = unresolved.join(
            paths.alias("next"), expr("first.target = next.source")
        ).selectExpr(
            "first.source",
            "first.source_hub",
            "next.target",
            "next.target_hub",
            "next.ended",
            "first.probability * next.probability AS probability",
        )
        paths = _sum_probabilities(paths.where(is_resolved).unionByName(extended))


def _expected_visits(hub_paths: DataFrame, hubs: list[str]) -> DataFrame:
    """Compute the expected visits to each hub before absorption, per starting hub (the fundamental matrix)."""
    transition_matrix = np.zeros((len(hubs), len(hubs)))
    exit_probs = np.zeros(len(hubs))
    for source, target, probability in _sum_probabilities(
        hub_paths.select("source_hub", "target_hub", "probability")
    ).collect():
        if target is None:
            exit_probs[source] = probability
        else:
            transition_matrix[source, target] = probability
    visits = np.eye(len(hubs))
    for _ in range(_MATRIX_SQUARINGS):
        visits, transition_matrix = (
            visits + transition_matrix @ visits,
            transition_matrix @ transition_matrix,
        )
    visits /= (visits @ exit_probs)[:, None]
    rows = [
        (hubs[start], int(hub), float(visits[start, hub]))
        for start, hub in np.argwhere(visits > 0)
    ]
    return create_local_dataframe(
        hub_paths.sparkSession, rows, "start string, source_hub int, visits double"
    )


def compute_absorption_probabilities(
    transitions: DataFrame, max_hubs: int = MAX_HUBS
) -> DataFrame:
    """Return the ``probability`` that a path from ``source`` terminates in ``target``, for every reachable pair.

    ``transitions`` holds counts from completed paths: ``source``, ``target`` (null on termination) and ``count``.
    """
    transitions = create_scratch_table(transitions)
    totals = transitions.groupBy("source").agg(expr("sum(count) AS total"))
    hubs = [
        state for state, _ in totals.orderBy(desc("total"), "source").take(max_hubs)
    ]
    hub_lookup = create_local_dataframe(
        transitions.sparkSession, list(enumerate(hubs)), "hub int, state string"
    )
    edges = (
        transitions.join(totals, "source")
        .join(broadcast(hub_lookup.toDF("source_hub", "source")), "source", "left")
        .join(broadcast(hub_lookup.toDF("target_hub", "target")), "target", "left")
    )
    paths = _propagate_to_hubs_or_ends(
        edges.selectExpr(
            "source",
            "source_hub",
            "coalesce(target, source) AS target",
            "target_hub",
            "target IS NULL AS ended",
            "count / total AS probability",
        )
    )

    hub_paths = paths.where("source_hub IS NOT NULL")
    non_hub_paths = paths.where("source_hub IS NULL")
    exits = hub_paths.where("ended").join(
        broadcast(_expected_visits(hub_paths, hubs)), "source_hub"
    )
    hub_probs = _sum_probabilities(
        exits.selectExpr(
            "start AS source", "target", "visits * probability AS probability"
        )
    )
    paths_via_hubs = non_hub_paths.where("NOT ended").join(
        hub_probs.toDF("target", "final", "onward"), "target"
    )
    non_hub_probs = _sum_probabilities(
        non_hub_paths.where("ended")
        .select(*hub_probs.columns)
        .union(paths_via_hubs.selectExpr("source", "final", "probability * onward"))
    )
    return hub_probs.union(non_hub_probs)
