"""Upstream and downstream lineage queries, and impact analysis for changes and failures.

``roots`` is a single-column DataFrame of node names. Where it is optional, None selects all nodes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
)

from martlet.functions.labels import first_matching_label
from martlet.operators.keyed import lookup_join, union_all
from martlet.operators.lineage.graph import LineageGraph
from martlet.operators.lineage.reach import (
    all_pairs_shortest_paths,
    encode_node_ids,
    shortest_paths_from,
    reverse_edges,
)
from martlet.operators.lineage.reach_totals import Reachability
from martlet.session import run_concurrently
from martlet.sources.scratch import checkpoint_table


def create_roots_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a ``roots`` DataFrame from a list of node names."""
    return spark.range(1).select(
        explode(lit(list(names)).cast("array<string>")).alias("node")
    )


def find_descendants(graph: LineageGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return ``(root, node, hops)`` for every other node reachable from each root."""
    return _find_reachable_nodes(graph.links, roots)


def find_ancestors(graph: LineageGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return ``(root, node, hops)`` for every other node that can reach each root."""
    return _find_reachable_nodes(reverse_edges(graph.links), roots)


def upstream_nodes(graph: LineageGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return each root's ancestors with their type; ``is_origin`` flags those with no incoming edges."""
    non_origins = graph.links.selectExpr(
        "target AS node", "false AS is_origin"
    ).distinct()
    node_types = graph.nodes.selectExpr("name AS node", "node_type AS ancestor_type")
    details = node_types.join(non_origins, "node", "left").fillna({"is_origin": True})
    return lookup_join(find_ancestors(graph, roots), details, "node").selectExpr(
        "root", "node AS ancestor", "hops", "ancestor_type", "is_origin"
    )


def downstream_edges(graph: LineageGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return ``(root, source_name, target_name, hops)`` for edges out of each root and its descendants."""
    edges = _find_reachable_edges(find_descendants(graph, roots), graph.links, roots)
    return edges.toDF("root", "source_name", "target_name", "hops")


def extract_subgraphs(graph: LineageGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return each root's upstream and downstream subgraphs.

    The columns are ``(root, side, kind, name, target_name, hops)``. ``kind`` is node or edge; an
    edge runs from ``name`` to ``target_name``. A root that is not in the graph gets a single row
    of kind ``not_found``.
    """
    ancestors = find_ancestors(graph, roots)
    descendants = find_descendants(graph, roots)
    ancestor_edges = _find_reachable_edges(ancestors, reverse_edges(graph.links), roots)
    descendant_edges = _find_reachable_edges(descendants, graph.links, roots)
    parts = {
        ("upstream", "node"): ancestors.toDF("root", "name", "hops"),
        ("upstream", "edge"): ancestor_edges.toDF(
            "root", "target_name", "name", "hops"
        ),
        ("downstream", "node"): descendants.toDF("root", "name", "hops"),
        ("downstream", "edge"): descendant_edges.toDF(
            "root", "name", "target_name", "hops"
        ),
        (None, "not_found"): _check_roots_exist(graph, roots)
        .filter("NOT found")
        .selectExpr("node AS root"),
    }
    return union_all(
        df.withColumns({"side": lit(side), "kind": lit(kind)})
        for (side, kind), df in parts.items()
    ).select("root", "side", "kind", "name", "target_name", "hops")


def count_full_lineage(
    graph: LineageGraph, roots: DataFrame | None = None
) -> DataFrame:
    """Count upstream and downstream nodes and edges per root; ``found`` is false for unknown roots.

    Nodes on a cycle through the root are both upstream and downstream, so they count twice in
    ``total_nodes``.
    """
    upstream_counts, downstream_counts = run_concurrently(
        graph.links.sparkSession,
        partial(
            _count_reachable_nodes_and_edges,
            reverse_edges(graph.links),
            roots,
            "upstream",
        ),
        partial(_count_reachable_nodes_and_edges, graph.links, roots, "downstream"),
    )
    return (
        _check_roots_exist(graph, roots)
        .join(upstream_counts, "node", "left")
        .join(downstream_counts, "node", "left")
        .fillna(0)
        .withColumn(
            "total_nodes", expr("upstream_nodes + downstream_nodes + int(found)")
        )
    )


def add_impact_counts(graph: LineageGraph, nodes: DataFrame) -> DataFrame:
    """Add upstream and affected counts and an impact level to all ``nodes``, which must have ``is_model``."""
    node_ids, links = encode_node_ids(graph.links, nodes.select("node"))
    nodes = checkpoint_table(nodes.join(node_ids, "node", "left"))
    encoded_nodes = nodes.selectExpr("number AS node", "is_model")
    weights = encoded_nodes.selectExpr(
        "node", "1L affected_nodes", "bigint(is_model) affected_models"
    )
    upstream_counts, downstream_counts = run_concurrently(
        links.sparkSession,
        lambda: Reachability(reverse_edges(links)).totals(
            encoded_nodes.selectExpr("node", "1L upstream_nodes")
        ),
        lambda: Reachability(links).totals(weights),
    )
    counts = upstream_counts.join(downstream_counts, "node", "full").withColumnRenamed(
        "node", "number"
    )
    with_counts = nodes.join(counts, "number", "left").drop("number").fillna(0)
    return with_counts.withColumn("impact_level", impact_level(col("affected_nodes")))


def impact_level(affected_count: Column) -> Column:
    """Classify a change as low, medium or high impact by the number of affected nodes."""
    return first_matching_label(
        {"high": affected_count > 5, "medium": affected_count > 2}, "low"
    )


def surroundings(graph: LineageGraph, roots: DataFrame) -> DataFrame:
    """Return ``(root, relation, name, hops)`` for each root's ancestors, descendants and direct readers.

    ``relation`` is ancestor, affected or reader. A root that is not in the graph gets one
    ``not_found`` row.
    """
    parts = {
        "ancestor": find_ancestors(graph, roots).toDF("root", "name", "hops"),
        "affected": find_descendants(graph, roots).toDF("root", "name", "hops"),
        "reader": affected_transformations(graph, roots).selectExpr(
            "root", "transformation name"
        ),
        "not_found": _check_roots_exist(graph, roots)
        .filter("NOT found")
        .selectExpr("node AS root"),
    }
    combined = union_all(
        df.withColumn("relation", lit(relation)) for relation, df in parts.items()
    )
    return combined.select("root", "relation", "name", "hops")


def affected_nodes(graph: LineageGraph, roots: DataFrame | None = None) -> DataFrame:
    """Return each root's descendants with their type, description and owner."""
    details = graph.nodes.selectExpr(
        "name AS node", "node_type", "description", "owner"
    )
    return lookup_join(find_descendants(graph, roots), details, "node").select(
        "root", "node", "hops", "node_type", "description", "owner"
    )


def affected_transformations(
    graph: LineageGraph, roots: DataFrame | None = None
) -> DataFrame:
    """Return the transformations that read each root directly, with their type, description and owner."""
    readers = graph.transformations.select(
        explode(array_distinct("input_tables")).alias("root"),
        col("name").alias("transformation"),
        "transformation_type",
        "description",
        "owner",
    )
    requested_roots = graph.names() if roots is None else roots.distinct()
    return lookup_join(readers, requested_roots.toDF("root"), "root", "left_semi")


def summarize_impact(
    roots: DataFrame, nodes: DataFrame, transformations: DataFrame
) -> DataFrame:
    """Aggregate ``affected_nodes`` and ``affected_transformations`` into per-root counts and impact levels."""
    parts = [
        roots.toDF("root"),
        nodes.select("root", "node", "owner"),
        transformations.select("root", "transformation"),
    ]
    affected_count = count("node")
    return (
        union_all(parts)
        .groupBy("root")
        .agg(
            affected_count.alias("affected_nodes"),
            count_distinct("owner").alias("affected_owners"),
            count("transformation").alias("affected_transformations"),
            impact_level(affected_count).alias("impact_level"),
        )
        .withColumnRenamed("root", "node")
    )


def compute_upstream_exposure(graph: LineageGraph, sources: DataFrame) -> DataFrame:
    """For each node downstream of ``sources``, count its upstream sources and find the nearest.

    A node does not count as its own source.
    """
    sources = checkpoint_table(sources.toDF("node").distinct())
    upstream = Reachability(reverse_edges(graph.links), among=sources)
    counts = upstream.totals(sources.selectExpr("node", "1L AS sources"))
    return counts.join(
        upstream.nearest().withColumnRenamed("nearest", "nearest_source"), "node"
    )


def find_nodes_downstream_of_failures(
    graph: LineageGraph, failing_nodes: DataFrame
) -> DataFrame:
    """Return the nodes downstream of ``failing_nodes``, a single-column DataFrame of distinct names."""
    failure_flags = failing_nodes.toDF("node").withColumn("is_failing", lit(True))
    exposed = compute_upstream_exposure(graph, failing_nodes).withColumnRenamed(
        "sources", "failing_sources"
    )
    return exposed.join(failure_flags, "node", "left").fillna({"is_failing": False})


def find_restricted_data_leaks(graph: LineageGraph, assets: DataFrame) -> DataFrame:
    """Return catalog assets that are downstream of restricted data but not classified as restricted.

    Assets are matched to nodes on schema and table name.
    """
    join_keys = ["schema_name", "table_name"]
    nodes = graph.nodes.select(col("name").alias("node"), *join_keys)
    is_restricted = col("classification").eqNullSafe("restricted")
    sources = lookup_join(
        nodes,
        assets.filter(is_restricted).select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    exposed = compute_upstream_exposure(graph, sources.select("node")).join(
        nodes, "node"
    )
    return exposed.join(assets.filter(~is_restricted), join_keys).select(
        col("id").alias("asset_id"),
        "node",
        "classification",
        col("sources").alias("restricted_sources"),
        "hops",
        "nearest_source",
    )


def _find_reachable_nodes(links: DataFrame, roots: DataFrame | None) -> DataFrame:
    paths = (
        all_pairs_shortest_paths(links)
        if roots is None
        else shortest_paths_from(links, roots)
    )
    return paths.selectExpr("source AS root", "target AS node", "hops")


def _check_roots_exist(graph: LineageGraph, roots: DataFrame | None) -> DataFrame:
    """Return ``(node, found)`` for each distinct root."""
    known_nodes = graph.names().withColumn("found", lit(True))
    if roots is None:
        return known_nodes
    return roots.toDF("node").distinct().join(known_nodes, "node", "left").fillna(False)


def _find_reachable_edges(
    reachable_nodes: DataFrame, links: DataFrame, roots: DataFrame | None
) -> DataFrame:
    """Return ``(root, source, target, hops)`` for edges out of each root and its reachable nodes."""
    root_edges = links
    if roots is not None:
        root_edges = lookup_join(
            links, roots.toDF("source").distinct(), "source", "left_semi"
        )
    transitive_edges = reachable_nodes.toDF("root", "source", "hops").join(
        links, "source"
    )
    return root_edges.selectExpr(
        "source AS root", "source", "target", "1 AS hops"
    ).unionByName(
        transitive_edges.selectExpr("root", "source", "target", "hops + 1 AS hops")
    )


def _count_reachable_nodes_and_edges(
    links: DataFrame, roots: DataFrame | None, side: str
) -> DataFrame:
    """Count the other nodes reachable from each root, and the edges out of the root and those nodes."""
    endpoints = links.selectExpr("stack(2, source, 1L, target, 0L) AS (node, edges)")
    weights = endpoints.groupBy("node").agg(
        expr("1L AS nodes"), F.sum("edges").alias("edges")
    )
    if roots is None:
        reachable = Reachability(links).totals(weights)
    else:
        reachable = lookup_join(
            _find_reachable_nodes(links, roots), weights, "node"
        ).withColumn("node", col("root"))
    sums = (F.sum(name).alias(f"{side}_{name}") for name in ("nodes", "edges"))
    return union_all([reachable, weights.drop("nodes")]).groupBy("node").agg(*sums)
