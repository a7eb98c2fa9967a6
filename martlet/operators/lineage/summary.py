"""Summary statistics for the lineage graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    zeroifnull,
)

from martlet.operators.keyed import top_rows, union_all
from martlet.operators.lineage.components import component_stars
from martlet.operators.lineage.graph import LineageGraph
from martlet.operators.reports import (
    count_by_value,
    aggregate_report_items,
    section_total,
)


def compute_node_degrees(graph: LineageGraph) -> DataFrame:
    """Return all nodes with ``in_degree``, ``out_degree`` and ``connections``.

    A self-loop counts as two connections.
    """
    endpoints = graph.edges.selectExpr(
        "stack(2, source_name, true, target_name, false) AS (node, leaves)"
    )
    degrees = endpoints.groupBy("node").agg(
        count_if(~col("leaves")).alias("in_degree"),
        count_if("leaves").alias("out_degree"),
        count("*").alias("connections"),
    )
    nodes = graph.nodes.withColumnRenamed("name", "node")
    return nodes.join(degrees, "node", "left").fillna(0, degrees.columns[1:])


def top_connected(graph: LineageGraph, limit: int = 10) -> DataFrame:
    """Return the nodes with the most connections, breaking ties by earliest registration."""
    sort_order = [desc("connections"), asc("first_seq")]
    return top_rows(compute_node_degrees(graph), sort_order, limit, "node_rank").select(
        "node_rank", "node", "in_degree", "out_degree", "connections"
    )


def find_orphan_nodes(graph: LineageGraph) -> DataFrame:
    """Return the nodes that have no edges."""
    return (
        compute_node_degrees(graph)
        .filter(col("connections") == 0)
        .select("node", "node_type", "owner")
    )


def summarize_lineage(graph: LineageGraph) -> DataFrame:
    """Report size, density, components, orphans and counts by type as ``(section, item, value)``."""
    type_counts = [
        count_by_value(graph.nodes, "nodes_by_type", "node_type"),
        count_by_value(
            graph.transformations, "transformations_by_type", "transformation_type"
        ),
    ]
    dfs_by_section = {
        "edges": graph.links,
        "linked": graph.links.select(explode(array("source", "target"))).distinct(),
        "attached": component_stars(graph.links),
    }
    row_counts = [
        df.agg(lit(section).alias("section"), count("*").alias("value"))
        for section, df in dfs_by_section.items()
    ]
    node_count = section_total("nodes_by_type")
    edge_count = section_total("edges")
    metrics = {
        "total_nodes": node_count,
        "total_edges": edge_count,
        "total_transformations": section_total("transformations_by_type"),
        "connected_components": node_count - section_total("attached"),
        "orphaned_nodes": node_count - section_total("linked"),
        "density": zeroifnull(try_divide(edge_count, node_count * (node_count - 1))),
    }
    return union_all(
        [
            aggregate_report_items(
                union_all(type_counts + row_counts), {"summary": metrics}
            ),
            *type_counts,
        ]
    )


def flatten_graph(graph: LineageGraph) -> DataFrame:
    """Return one row per node, edge and transformation, using a common schema."""
    projections = [
        graph.nodes.selectExpr(
            "'node'", "name", "''", "node_type", "description", "created_at"
        ),
        graph.edges.selectExpr(
            "'edge'",
            "source_name",
            "target_name",
            "relationship_type",
            "NULL",
            "created_at",
        ),
        graph.transformations.selectExpr(
            "'transformation'",
            "name",
            "''",
            "transformation_type",
            "description",
            "created_at",
        ),
    ]
    columns = (
        "kind",
        "name",
        "target_name",
        "object_type",
        "description",
        "created_at",
    )
    return union_all(df.toDF(*columns) for df in projections)
