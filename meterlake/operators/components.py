"""Connected components of an edge table. Iterations are checkpointed to scratch tables to tolerate executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, label each ``node`` with the smallest node in its ``component``.

    The smallest nodes themselves are omitted. This is the alternating large-star and small-star algorithm (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014): a chain of n nodes takes about log n iterations, and
    the number of edges never grows.
    """
    directed_edges = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
    )
    while True:
        directed_edges, edge_count = materialize_with_metric(
            directed_edges, F.count("*")
        )
        if edge_count < 2 or _is_star_forest(directed_edges):
            return directed_edges.withColumnRenamed("other", "component")
        directed_edges = _small_star(_large_star(directed_edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _min_neighbour_lookup(edges: DataFrame) -> Lookup:
    """Build a lookup of each node's smallest neighbour.

    Each component converges on a single node, so joins to the edges must handle the skew from that hot key.
    """
    return Lookup.of(edges.groupBy("node").agg(F.min("other").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest node in its neighbourhood."""
    joined = (
        _min_neighbour_lookup(edges)
        .select(other="node", smallest="smallest")
        .join_to(edges, ["other"])
    )
    return joined.select("node", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = _min_neighbour_lookup(edges).join_to(edges, ["node"], "inner")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("any(other < node) AND count(*) > 1").alias("unsettled"))
    )
    return degrees.where("unsettled").isEmpty()
