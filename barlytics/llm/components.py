"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and a chain of n nodes converges in about log n iterations. Each step is an aggregation and
a join, so the edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.skew import aggregate_by_key
from barlytics.workspace import materialize_as_parquet


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], F.min("low")).toDF("node", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_leaf") & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the minimum reachable node) from a two-column edge list.

    The minimum node of each component is omitted from the result. Self-loops and edges to null are ignored.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while not _is_star_forest(
        edges := materialize_as_parquet(edges.distinct(), "component-edges")
    ):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")
