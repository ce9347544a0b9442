"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.relational import lookup
from claimsieve.sources.staging import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    `edge_list` has two id columns. The number of iterations is logarithmic in component size. Each iteration
    is materialized to shared storage, and none collects all of a node's neighbours in a single task.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = materialize(edges.where("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = lookup(edges.withColumnRenamed("root", "via"), min_neighbours, "via")
    return joined.selectExpr("node", "coalesce(smallest, via) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = lookup(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, hangs)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(hangs) AND count(*) > 1").alias("loose"))
        .where("loose")
        .count()
        == 0
    )
