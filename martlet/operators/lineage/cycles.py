"""Enumerate all simple cycles of a directed graph.

Nodes are ranked by descending degree. Each cycle is searched for only from its first-ranked node,
through later-ranked nodes that can reach that node. This finds each cycle exactly once, skips
acyclic subgraphs, and avoids expanding every nearby path through a high-degree node.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    concat,
    expr,
    lit,
    size,
    substr,
    transform,
)

from martlet.operators.keyed import lookup_join
from martlet.operators.lineage.reach import all_pairs_shortest_paths, reverse_edges
from martlet.sources.scratch import RollingCheckpoint, checkpoint_table

# The default limit on open paths is a base amount plus an allowance for each initial path.
_BASE_PATHS = 5_000_000
_PATHS_PER_START = 1_000
_MAX_HOPS_PER_PASS = 8

# At or below this edge count, searching the graph is faster than pruning it further.
_SMALL_GRAPH_THRESHOLD = 5_000

# A ranked name is the node name prefixed with two 16-digit hexadecimal numbers.
_RANK_PREFIX_LENGTH = 32


class TooManyCyclesError(RuntimeError):
    """Raised when enumerating all cycles would exceed the path limit."""


def simple_cycles(links: DataFrame, max_paths: int | None = None) -> DataFrame:
    """Return ``(cycle_path, start_node, cycle_length)`` per cycle, starting at its smallest node name.

    The number of cycles can be exponential. The result is never truncated: a search that exceeds
    ``max_paths`` raises ``TooManyCyclesError``.
    """
    candidate_edges = _candidate_edges(
        _relabel_by_rank(_prune_dead_ends(links.filter("source != target")))
    )
    names = transform(
        "visited", lambda ranked_name: substr(ranked_name, lit(_RANK_PREFIX_LENGTH + 1))
    )
    self_loops = links.filter("source = target").selectExpr("array(source) AS nodes")
    cycles = (
        _find_closed_paths(candidate_edges, max_paths)
        .select(names.alias("nodes"))
        .union(self_loops)
    )

    min_node = array_min("nodes")
    length = size("nodes")
    start_position = array_position("nodes", min_node).cast("int")
    rotated = F.slice(concat("nodes", "nodes"), start_position, length)
    return cycles.select(
        array_join(rotated, " -> ").alias("cycle_path"),
        min_node.alias("start_node"),
        length.alias("cycle_length"),
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Repeatedly drop edges of source and sink nodes until the graph is small or barely shrinks."""
    checkpoint = RollingCheckpoint(edges.sparkSession)
    edge_count = math.inf
    while True:
        internal_nodes = (
            _ends(edges)
            .agg(expr("min(leaves) != max(leaves) AS passed"))
            .filter("passed")
        )
        for endpoint in ("source", "target"):
            edges = lookup_join(
                edges,
                internal_nodes.selectExpr(f"node AS {endpoint}"),
                endpoint,
                "left_semi",
            )
        previous_count = edge_count
        edges, edge_count = checkpoint.save_and_count(edges.select("source", "target"))
        if edge_count <= _SMALL_GRAPH_THRESHOLD or edge_count > 0.98 * previous_count:
            return edges


def _relabel_by_rank(edges: DataFrame) -> DataFrame:
    """Prefix node names so that they sort by descending degree, with ties broken by hash."""
    rank_expr = (
        "format_string('%016x%016x%s', -count(*), xxhash64(node), node) AS ranked"
    )
    ranked_names = _ends(edges).agg(expr(rank_expr))
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, ranked_names.toDF(endpoint, f"ranked_{endpoint}"), endpoint
        )
    return checkpoint_table(
        edges.selectExpr("ranked_source AS source", "ranked_target AS target")
    )


def _candidate_edges(edges: DataFrame) -> DataFrame:
    """Return ``(origin, source, target)`` for the edges that the search from each origin may follow."""
    return_paths = all_pairs_shortest_paths(
        reverse_edges(edges), rising_only=True
    ).filter("target > source")
    closing_edges = edges.selectExpr("target AS origin", "source", "target")
    forward_edges = return_paths.selectExpr("source AS origin", "target").join(
        edges, "target"
    )
    candidates = closing_edges.unionByName(forward_edges).filter("source >= origin")
    origins = candidates.filter("source = origin").select("origin").distinct()
    return checkpoint_table(lookup_join(candidates, origins, "origin", "left_semi"))


def _find_closed_paths(candidate_edges: DataFrame, max_paths: int | None) -> DataFrame:
    """Extend all paths until each reaches a dead end or returns to its ``start``."""
    out_degrees = candidate_edges.groupBy("origin", "source").count()
    open_path_count, max_fanout = out_degrees.selectExpr(
        "sum(if(source = origin, count, 0))", "max(if(source = origin, 1, count))"
    ).first()
    path_limit = max_paths or _BASE_PATHS + _PATHS_PER_START * (open_path_count or 0)

    checkpoint = RollingCheckpoint(candidate_edges.sparkSession)
    paths = candidate_edges.filter("source = origin").selectExpr(
        "origin AS start", "array(origin) AS visited", "target AS head"
    )
    while open_path_count:
        # Take one hop, plus as many more as stay within the limit under worst-case fan-out.
        for hop in range(_MAX_HOPS_PER_PASS):
            if hop == 0 or open_path_count * max_fanout ** (hop + 1) <= path_limit:
                paths = _extend_paths(paths, candidate_edges)
        paths, open_path_count = checkpoint.save_and_count(paths, "head != start")
        if open_path_count > path_limit:
            raise TooManyCyclesError(
                f"listing all cycles takes more than {path_limit:,} paths; raise max_paths, "
                "or break up the most tangled part of the graph"
            )
    return paths


def _extend_paths(paths: DataFrame, candidate_edges: DataFrame) -> DataFrame:
    """Extend open paths by one edge, to an unvisited node or the start. Closed paths are unchanged."""
    next_edges = candidate_edges.filter("source != origin")
    return (
        paths.join(next_edges, expr("origin = start AND source = head"), "left")
        .filter("head = start OR target = start OR NOT array_contains(visited, target)")
        .selectExpr(
            "start",
            "if(head = start, visited, array_append(visited, head)) AS visited",
            "coalesce(target, head) AS head",
        )
    )


def _ends(edges: DataFrame) -> GroupedData:
    """Group both endpoints of every edge by ``node``; ``leaves`` is true for the source endpoint."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)"
    )
    return endpoints.groupBy("node")
