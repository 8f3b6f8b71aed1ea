"""Graph algorithms over edge tables with the columns ``src`` and ``dst``.

Each step is a lookup join followed by an aggregation with a map-side combine. Adjacency lists are
never built, so high-degree nodes do not cause task skew. State is checkpointed to the shared
folder between steps, which truncates query plans and lets a job survive executor loss.
"""

from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, count_if, expr, lit

from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.workspace import Intermediate

MAX_BROADCAST_NODES = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, preserving any other columns."""
    both_directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return edges.selectExpr(
        both_directions, *(name for name in edges.columns if name not in ("src", "dst"))
    )


def link_by_shared_value(df: DataFrame, node: str, value_col: str) -> DataFrame:
    """Build edges that connect all nodes sharing a value.

    Each node links only to the minimum node in its group, so n - 1 edges give the same
    connectivity as all pairs.
    """
    node_bounds = df.groupBy(value_col).agg(
        F.min(node).alias("dst"), F.max(node).alias("highest")
    )
    shared_values = node_bounds.filter("dst != highest")
    return lookup_join(df, shared_values, value_col).selectExpr(f"{node} AS src", "dst")


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component``, identified by its minimum node, and its ``size``."""
    members = star_forest(edges).selectExpr(f"src AS {node}", "dst AS component")
    sizes = members.groupBy("component").agg(expr("count(*) + 1 AS size"))
    component_id = coalesce("component", node)
    labelled = nodes.join(members, node, "left").withColumn("component", component_id)
    return lookup_join(labelled, sizes, "component", "left").fillna({"size": 1})


def star_forest(edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its root, the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains shrink geometrically and the edge count never grows.
    Edges always point from a node to its *parents*, which have lower IDs.
    """

    def get_min_parents(edges_df: DataFrame, key_col: str) -> DataFrame:
        return edges_df.groupBy(col("src").alias(key_col)).agg(
            F.min("dst").alias("lowest")
        )

    def apply_large_star(edges_df: DataFrame) -> DataFrame:
        return lookup_join(
            edges_df, get_min_parents(edges_df, "dst"), "dst", "left"
        ).selectExpr(
            "src", "coalesce(lowest, dst) AS dst", "lowest IS NOT NULL AS moved"
        )

    def apply_small_star(edges_df: DataFrame) -> DataFrame:
        updated_edges = lookup_join(
            edges_df, get_min_parents(edges_df, "src"), "src"
        ).selectExpr(
            "if(dst = lowest, src, dst) AS src",
            "lowest AS dst",
            "dst != lowest AS moved",
        )
        return updated_edges.groupBy("src", "dst").agg(bool_or("moved").alias("moved"))

    oriented_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    state = Intermediate(oriented_edges.distinct())
    steps = cycle([apply_large_star, apply_small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        state = state.followed_by(next(steps)(state.rows), moved=count_if("moved"))
        unchanged_steps = 0 if state.metrics["moved"] else unchanged_steps + 1
    return state.rows.select("src", "dst")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` over a fixed number of iterations.

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. That mass is
    derived from the total received along edges, a metric collected during each write at no extra
    cost. ``edges`` must have a ``weight`` column and is read several times.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    normalized_edges = lookup_join(edges, out_weights, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in the aggregation.
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    state = Intermediate(nodes.withColumn("received", lit(0.0)), nodes=F.count("*"))
    num_nodes = max(state.metrics["nodes"], 1)
    self_loops = state.rows.selectExpr(
        "node AS src", "node AS dst", "received AS share"
    )
    score = lit(1 / num_nodes)
    with Intermediate(union_all([normalized_edges, self_loops])) as transitions:
        for _ in range(iterations):
            src_scores = state.rows.select(
                col("node").alias("src"), score.alias("score")
            )
            contributions = (
                lookup_join(transitions.rows, src_scores, "src")
                .groupBy(expr("dst AS node"))
                .agg(expr("sum(score * share) AS received"))
            )
            state = state.followed_by(contributions, passed_on=F.sum("received"))
            base_score = (1 - damping * (state.metrics["passed_on"] or 0.0)) / num_nodes
            score = expr(f"{base_score!r}D + {damping!r}D * received")
    return state.rows.select("node", score.alias("score"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute ``degree`` and exact ``core`` number per ``node`` from distinct, symmetric edges.

    Starting from the degrees, each node repeatedly takes the h-index of its neighbours' values
    until convergence (Montresor et al., "Distributed k-Core Decomposition", 2013). Most iterations
    change only a few nodes. Once their neighbours are few enough to broadcast, only those
    neighbours' edges are reprocessed. ``edges`` is read in every iteration.
    """
    degrees = edges.groupBy(expr("src AS node")).agg(F.count("*").alias("degree"))
    state = Intermediate(
        degrees.selectExpr("*", "degree AS core", "true AS fell"),
        **_convergence_metrics(),
    )
    while state.metrics["exposed"]:
        active_edges = edges
        if state.metrics["exposed"] <= MAX_BROADCAST_NODES:
            changed_nodes = state.rows.filter("fell").selectExpr("node AS dst")
            affected_nodes = edges.join(broadcast(changed_nodes), "dst", "semi").select(
                "src"
            )
            active_edges = edges.join(broadcast(affected_nodes), "src", "semi")
        updated_cores = state.rows.join(
            _h_index(active_edges, state.rows), "node", "left"
        ).selectExpr(
            "node", "degree", "least(core, h_index) AS core", "h_index < core AS fell"
        )
        state = state.followed_by(updated_cores, **_convergence_metrics())
    return state.rows.drop("fell")


def _convergence_metrics() -> dict[str, Column]:
    """Return an upper bound on the number of nodes with a neighbour whose value just decreased."""
    return {"exposed": expr("sum(if(fell, degree, 0))")}


def _h_index(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Compute the largest h per ``node`` such that h neighbours have a ``core`` of at least h.

    The window runs over a histogram, so each partition has fewer than 2 * sqrt(edges) rows.
    """
    neighbours = values.selectExpr("node AS dst", "core")
    histogram = lookup_join(edges, neighbours, "dst").groupBy("src", "core").count()
    cumulative_count = "sum(count) OVER (PARTITION BY src ORDER BY core DESC)"
    candidates = histogram.selectExpr(
        "src AS node", f"least(core, {cumulative_count}) AS supported"
    )
    return candidates.groupBy("node").agg(expr("max(supported) AS h_index"))


def nearest_seed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and its distance in ``hops`` for each reachable ``node``.

    Runs a multi-source breadth-first search from ``seeds.node``, breaking ties by lowest seed.
    Edges must be symmetric. An edge can then lead back at most one level, so the anti-join that
    excludes visited nodes needs only the last two levels.
    """
    frontier = Intermediate(
        seeds.selectExpr("node", "node AS seed", "0 AS hops"), found=F.count("*")
    )
    levels = [frontier.rows]
    for hops in count(1):
        if not frontier.metrics["found"]:
            break
        new_nodes = (
            lookup_join(edges, frontier.rows.selectExpr("node AS src", "seed"), "src")
            .groupBy(expr("dst AS node"))
            .agg(F.min("seed").alias("seed"))
            .join(union_all(levels[-2:]).select("node"), "node", "anti")
        )
        frontier = Intermediate(
            new_nodes.withColumn("hops", lit(hops)), found=F.count("*")
        )
        levels.append(frontier.rows)
    return union_all(levels)
