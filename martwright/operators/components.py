"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from martwright.operators.skew import HotKeys, find_hot_keys, lookup_join
from martwright.sources.scratch import stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list, which must not contain nulls.

    Returns `node`, its `component` (the smallest node in it) and `component_size`.

    In each iteration every node merges into its lowest-ranked neighbour. Ranking by hash removes
    a constant fraction of the nodes regardless of topology, so a chain of n edges takes about
    log n iterations, each on a smaller graph. The first two iterations, and every second one after
    that, rank by node ID, which collapses star graphs in one step. Each iteration is materialised,
    and joins on high-degree nodes are salted.
    """
    symmetric_edges = edge_list.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    edges = stored(symmetric_edges)
    iterations = []
    while not iterations or not edges.isEmpty():
        hot_nodes = find_hot_keys(edges, "node")
        leaders = stored(_choose_leaders(edges, seed=len(iterations)))
        edges = stored(_contract_edges(edges, leaders, hot_nodes))
        iterations.append((leaders, hot_nodes))

    roots, _ = iterations.pop()
    for leaders, hot_nodes in reversed(iterations):
        joined = lookup_join(
            leaders, "leader", roots.toDF("leader", "root"), hot=hot_nodes
        )
        roots = joined.selectExpr("node", "coalesce(root, leader) AS leader")
    roots = stored(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(roots, "leader", components).drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a `leader`: itself or a neighbour, whichever ranks lowest for this seed."""
    if seed == 0 or seed % 2:
        return edges.groupBy("node").agg(expr("min(least(node, neighbour)) AS leader"))
    src_rank, dst_rank = (
        f"struct(xxhash64({seed}, {c}) AS rank, {c} AS id)" for c in edges.columns
    )
    return edges.groupBy("node").agg(
        expr(f"min(least({src_rank}, {dst_rank})).id AS leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace edge endpoints with their leaders, dropping self-loops and duplicates.

    Edges are symmetric, so the same `hot_nodes` apply to both endpoints.
    """
    src_joined = lookup_join(
        edges.filter("node < neighbour"), "node", leaders, hot=hot_nodes
    )
    joined = lookup_join(
        src_joined, "neighbour", leaders.toDF("neighbour", "other"), hot=hot_nodes
    )
    return (
        joined.filter("leader != other")
        .selectExpr("least(leader, other) AS a", "greatest(leader, other) AS b")
        .distinct()
        .selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
