"""Weighted PageRank over an edge table, checkpointed to scratch tables to survive executor loss.

Edges are first aggregated to one per pair of nodes, which is the only step that reads the input. Teleportation and all
transitions from dangling nodes then go through a virtual hub node that distributes its score uniformly to all nodes.
This preserves the relative scores of the real nodes and reduces an iteration to one join and one sum, with no total to
collect in between, so several iterations run as a single query.
"""

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize, materialize_with_metric

ITERATIONS_PER_CHECK = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its ``weight_out``, ``weight_in`` and ``score`` for edges ``(source, target, weight)``.

    A node without outgoing edges distributes its score uniformly to all nodes. Scores sum to 1, and the algorithm has
    converged when the total absolute change in one iteration is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edges = materialize(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    degrees = (
        edges.selectExpr(
            "stack(2, source, weight, 0 * weight, target, 0 * weight, weight) AS (node, leaves, enters)"
        )
        .groupBy("node")
        .agg(F.sum("leaves").alias("weight_out"), F.sum("enters").alias("weight_in"))
    )
    nodes, node_count = materialize_with_metric(degrees, F.count("*"))
    if not node_count:
        return nodes.withColumn("score", F.lit(None).cast("double"))

    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))
    initial_scores = nodes.select(
        F.array("node").alias("state"), F.lit(1 / node_count).alias("score")
    )
    max_iterations = ceil(10 * log(tolerance) / log(max(damping, 1 - damping)))
    node_scores = _run_power_iteration(
        initial_scores, transitions, tolerance, max_iterations
    ).select(F.explode("state").alias("node"), "score")
    return nodes.join(node_scores, "node").withColumn(
        "score", F.col("score") / node_scores.agg(F.sum("score")).scalar()
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``state`` to ``next``. A node is ``[id]``, the hub ``[]``.

    The hub's self-loop probability equals the teleport probability, so its own score converges in one iteration. Every
    state has exactly one transition flagged ``stays``, which lets an iteration retain the previous score.
    """
    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).selectExpr(
        "array(source) AS state",
        "array(target) AS next",
        f"{damping}D * weight / weight_out AS chance",
        "false AS stays",
    )
    node_transitions = nodes.selectExpr(f"""inline(array(
            (array(node), array(), if(weight_out > 0, 1 - {damping}D, 1D), false),
            (array(), array(node), {damping}D / {node_count}, false),
            (array(node), array(node), 0D, true)))""")
    hub_self_loop = edges.sparkSession.sql(
        f"SELECT array(), array(), 1 - {damping}D, true"
    )
    return edge_transitions.union(node_transitions).union(hub_self_loop)


def _run_power_iteration(
    scores: DataFrame, transitions: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    for _ in range(0, max_iterations, ITERATIONS_PER_CHECK):
        for _ in range(ITERATIONS_PER_CHECK):
            scores = (
                transitions.join(scores, "state")
                .groupBy(F.col("next").alias("state"))
                .agg(
                    F.expr("sum(score * chance) AS score"),
                    F.expr("sum(if(stays, score, 0D)) AS before"),
                )
            )
        scores, residual = materialize_with_metric(
            scores, F.expr("sum(abs(score - before))")
        )
        if residual < tolerance:
            return scores
    raise ArithmeticError(f"PageRank did not settle within a tolerance of {tolerance}")
