"""Louvain community detection, based on Blondel et al., "Fast unfolding of communities" (2008).

In each *sweep*, all nodes compute their best neighbouring community in parallel. Moving them all at
once would make neighbours oscillate, so only a pseudo-random fraction moves, and a sweep that
lowers the modularity is rolled back. Once the sweeps converge, each community is contracted into
a single node and the search repeats on the smaller graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from forgelens.operators.frames import union_all
from forgelens.operators.graph import symmetrize_edges, with_component
from forgelens.operators.joins import lookup_join, translate
from forgelens.workspace import Intermediate, materialize

MIN_GAIN = 0.005
# Fraction of nodes allowed to move per sweep. Steps down whenever a sweep gains less than MIN_GAIN.
MOVE_FRACTIONS = (0.8, 0.3)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Detect communities in a weighted graph.

    Returns ``node``, ``component`` (the lowest node in its community) and ``size``. Edges are
    undirected, and the weights of parallel edges are summed. Disconnected communities are split
    into connected components at the end, which can only increase the modularity.
    ``edges`` is read several times.
    """
    graph = _prepare_graph(symmetrize_edges(edges))
    membership, gain = _local_moves(graph)
    assignments = membership
    while gain >= MIN_GAIN:
        with graph:
            graph = _prepare_graph(translate(graph.rows, assignments, "src", "dst"))
        assignments, gain = _local_moves(graph)
        membership = translate(membership, assignments, "community")
    graph.discard()

    membership = materialize(membership)
    endpoints = edges.selectExpr("src", "dst", "src AS here", "dst AS there")
    internal_edges = translate(endpoints, membership, "here", "there").filter(
        "here = there"
    )
    return with_component(membership.select("node"), "node", internal_edges)


def _prepare_graph(edges: DataFrame) -> Intermediate:
    """Merge parallel edges, give every node a self-loop, and add each edge's source ``degree``.

    The self-loop ensures that a node's current community is among its candidates.
    """
    merged = Intermediate(
        edges.groupBy("src", "dst").agg(expr("double(sum(weight)) AS weight"))
    )
    with merged:
        nodes = merged.rows.groupBy("src").agg(
            expr("sum(if(src = dst, weight, 0)) AS loop"), expr("sum(weight) AS degree")
        )
        non_loop_edges = lookup_join(
            merged.rows.filter("src != dst"), nodes.drop("loop"), "src"
        )
        self_loops = nodes.selectExpr("src", "src AS dst", "loop AS weight", "degree")
        return Intermediate(
            union_all([non_loop_edges, self_loops]), total=F.sum("weight")
        )


def _local_moves(graph: Intermediate) -> tuple[DataFrame, float]:
    """Sweep until convergence. Return each ``node``'s ``community`` and the modularity gain."""
    initial = graph.rows.filter("src = dst").selectExpr(
        "src AS node", "src AS community", "degree"
    )
    best = _sweep(graph, initial)
    baseline = best.metrics["modularity"]
    fractions, iteration = list(MOVE_FRACTIONS), 0
    while fractions and best.metrics["restless"]:
        iteration += 1
        may_move = f"pmod(xxhash64(node, {iteration}), 1000) < {fractions[0] * 1000}"
        moved = best.rows.withColumn(
            "community", expr(f"if({may_move}, wanted, community)")
        )
        candidate = _sweep(graph, moved)
        gain = candidate.metrics["modularity"] - best.metrics["modularity"]
        best, rejected = (candidate, best) if gain > 0 else (best, candidate)
        rejected.discard()
        if gain < MIN_GAIN:
            fractions.pop(0)
    return best.rows.select("node", "community"), best.metrics["modularity"] - baseline


def _sweep(graph: Intermediate, nodes: DataFrame) -> Intermediate:
    """Compute the current modularity and each node's best community (``wanted``)."""
    total = f"{graph.metrics['total'] or 1.0!r}D"
    volumes = nodes.groupBy("community").agg(expr("sum(degree) AS volume"))
    community_weights = (
        lookup_join(graph.rows, nodes.selectExpr("node AS dst", "community"), "dst")
        .groupBy("src", "degree", "community")
        .agg(
            expr("bool_or(src = dst) AS own"),
            expr("sum(weight) AS inside"),
            expr("sum(if(src = dst, 0, weight)) AS pull"),
        )
    )
    gain_expr = f"pull - degree * (volume - if(own, degree, 0)) / {total}"
    best_moves = (
        lookup_join(community_weights, volumes, "community")
        .groupBy(expr("src AS node"), "degree")
        .agg(
            expr("max(if(own, community, NULL)) AS community"),
            expr(
                f"max(struct({gain_expr} AS appeal, own, community)).community AS wanted"
            ),
            expr(
                f"sum(if(own, inside - degree * volume / {total}, 0)) / {total} AS part"
            ),
        )
    )
    # Round so that task completion order can't break ties between equally good assignments.
    return Intermediate(
        best_moves,
        modularity=expr("round(coalesce(sum(part), 0), 9)"),
        restless=expr("count_if(wanted != community)"),
    )
