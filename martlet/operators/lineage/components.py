"""Weakly connected components using the alternating large-star/small-star algorithm.

Follows Kiveris et al., Connected Components in MapReduce and Beyond (2014). Edges are rewired
towards smaller node names until each component is a star centred on its minimum node. The edge
count never grows, and chains converge in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from martlet.operators.keyed import lookup_join
from martlet.sources.scratch import RollingCheckpoint


def component_stars(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for all nodes except each component's minimum, which is its ID."""
    checkpoint = RollingCheckpoint(links.sparkSession)
    edges = links.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    while True:
        edges = checkpoint.save(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "component")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)`` for all ``nodes``, including isolated ones."""
    stars = component_stars(links)
    sizes = stars.groupBy("component").agg((count("*") + 1).alias("component_size"))
    members = nodes.join(stars, "node", "left").select(
        "node", coalesce("component", "node").alias("component")
    )
    with_sizes = lookup_join(members, sizes, "component").fillna({"component_size": 1})
    return with_sizes.select("node", "component", "component_size")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    rewired = lookup_join(edges, _min_neighbours(edges).toDF("low", "least"), "low")
    return rewired.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired = lookup_join(edges, _min_neighbours(edges), "high")
    return rewired.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(hangs) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
