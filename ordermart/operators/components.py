"""Connected components of a graph with 64-bit node ids.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
every node merges into the neighbour with the lowest hash until no edges remain. Each pass removes a constant fraction
of the nodes regardless of graph topology, so even a long chain needs only a logarithmic number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.operators.skew import (
    KeyDistribution,
    measure_key_distribution,
    salted_join,
)
from ordermart.workspace import (
    make_scratch_path,
    scratch_scope,
    create_scratch_table,
    materialise_table,
)

# A star graph collapses in two passes with the same hash seed, but only halves per pass if the seed changes.
PASSES_PER_SEED = 2


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges in both directions, without self-loops."""
    pairs = "inline(array(named_struct('node', a, 'other', b), named_struct('node', b, 'other', a)))"
    return create_scratch_table(
        edges.toDF("a", "b").where("a <> b").selectExpr(pairs).distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    min_hash_endpoint = (
        f"IF(xxhash64(node, {seed}) <= xxhash64(other, {seed}), node, other)"
    )
    candidates = edges.selectExpr("node", f"{min_hash_endpoint} AS leader")
    return candidates.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64(leader, {seed})) AS leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, distribution: KeyDistribution
) -> DataFrame:
    """Replace each edge's endpoints with their leaders. Joins are salted, as one node may have most of the edges."""
    relabelled = edges.where("node < other").selectExpr(
        "*", "xxhash64(node, other) AS edge"
    )
    for _ in range(2):
        joined = salted_join(relabelled, leaders, ["node"], ["edge"], distribution)
        relabelled = joined.selectExpr("other AS node", "leader AS other", "edge")
    return _symmetrise_edges(relabelled.drop("edge"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another in the two-column edge list ``edges``.

    The component id is the id of an arbitrary node in that component.
    """
    result_path = make_scratch_path(edges.sparkSession, "components")
    with scratch_scope():
        edges, leader_maps = _symmetrise_edges(edges), []
        while (distribution := measure_key_distribution(edges, ["node"])).total_rows:
            leader_maps.append(
                create_scratch_table(
                    _select_leaders(edges, seed=len(leader_maps) // PASSES_PER_SEED)
                )
            )
            edges = _contract_edges(edges, leader_maps[-1], distribution)
        labels = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
        while leader_maps:
            joined = salted_join(
                leader_maps.pop(),
                labels.toDF("leader", "component"),
                ["leader"],
                ["node"],
            )
            labels = joined.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
            labels = create_scratch_table(labels) if leader_maps else labels
        return materialise_table(labels, result_path)
