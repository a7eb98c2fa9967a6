"""Graph reachability over ``edges``, a DataFrame of distinct ``(source, target)`` pairs.

Each iteration is written to the shared checkpoint directory, so losing an executor costs at most
one iteration. Traversal depth is unlimited.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from martlet.operators.keyed import lookup_join, union_all
from martlet.sources.scratch import RollingCheckpoint, checkpoint_table

# Hops traversed between checkpoints. Most paths are short, so the first iteration takes few hops.
# Later iterations process few rows and can take more.
_FIRST_PASS_HOPS = 4
_LATER_PASS_HOPS = 10

# Use path doubling only while the self-join yields at most this many rows per known path.
_DOUBLING_FANOUT = 8
# Check for finished sources when less than this fraction of paths reaches the current depth.
_SPARSE_STRIDE_RATIO = 0.05

# Sketches are exact up to 2**11 nodes and have a standard error of 2.2% beyond that.
_HLL_PRECISION = 11


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("target AS source", "source AS target")


def encode_node_ids(
    edges: DataFrame, node_names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign numeric IDs to ``node_names`` and all endpoints of ``edges``.

    Returns the ``(node, number)`` mapping and the encoded edges. Paths far outnumber edges, and a
    pair of IDs is much smaller than a pair of names.
    """
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    nodes = endpoints.union(node_names).distinct()
    node_ids = checkpoint_table(
        nodes.withColumn("number", monotonically_increasing_id())
    )
    for endpoint_col in ("source", "target"):
        edges = edges.join(node_ids.toDF(endpoint_col, "number"), endpoint_col)
        edges = edges.drop(endpoint_col).withColumnRenamed("number", endpoint_col)
    return node_ids, checkpoint_table(edges.select("source", "target"))


def all_pairs_shortest_paths(edges: DataFrame, rising_only: bool = False) -> DataFrame:
    """Return the shortest ``(source, target, hops)`` from each node to every other it reaches.

    Uses path doubling: joining all known paths to the frontier (the longest ones) doubles the
    depth, so a chain takes O(log n) iterations. That join can explode where many paths share nodes,
    so its size is computed first, and the search falls back to breadth-first search (BFS) if it is
    too large. A source with no frontier path is finished. Once most paths belong to finished
    sources, they are excluded from later iterations.

    ``rising_only`` allows the BFS to prune paths through nodes that sort before their source.
    """
    checkpoint = RollingCheckpoint(edges.sparkSession)
    paths = _one_hop_paths(edges)
    depth = 1
    finished_paths = []
    while True:
        frontier = paths.filter(f"hops = {depth}")
        join_size = _compute_join_size(paths, frontier)
        if not join_size.joined:
            return union_all([*finished_paths, paths])
        if join_size.joined > _DOUBLING_FANOUT * join_size.rows:
            return union_all(
                [
                    *finished_paths,
                    _breadth_first_search(edges, paths, depth, checkpoint, rising_only),
                ]
            )
        if join_size.strides < _SPARSE_STRIDE_RATIO * join_size.rows:
            active_sources = checkpoint_table(frontier.select("source").distinct())
            active_paths = paths.join(active_sources, "source", "left_semi")
            if 2 * active_paths.count() < join_size.rows:
                finished_paths.append(
                    checkpoint_table(paths.join(active_sources, "source", "left_anti"))
                )
                paths = checkpoint.save(active_paths)
                frontier = paths.filter(f"hops = {depth}")
        paths = checkpoint.save(
            _merge_shortest_paths(paths, _extend_paths(paths, frontier))
        )
        depth = 2 * depth


def shortest_paths_from(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the rows of ``all_pairs_shortest_paths`` whose source is in single-column ``roots``.

    Paths from other nodes are not materialized. The depth still doubles on each iteration by
    joining to strides: node pairs connected by a walk of exactly the current depth. Falls back to
    breadth-first search if that join grows too large.
    """
    checkpoint = RollingCheckpoint(edges.sparkSession)
    strides, depth = _one_hop_paths(edges), 1
    paths = lookup_join(strides, roots.toDF("source").distinct(), "source", "left_semi")
    state = paths.selectExpr("*", "false AS is_stride").union(
        strides.selectExpr("*", "true")
    )
    edge_count = None
    while True:
        state, frontier_count = checkpoint.save_and_count(
            state, f"hops = {depth} AND NOT is_stride"
        )
        paths = state.filter("NOT is_stride")
        strides = state.filter("is_stride")
        if not frontier_count:
            return paths.drop("is_stride")
        join_size = _compute_join_size(state, strides)
        edge_count = edge_count or join_size.strides
        if join_size.joined > _DOUBLING_FANOUT * (
            edge_count + join_size.rows - join_size.strides
        ):
            return _breadth_first_search(
                edges, paths.drop("is_stride"), depth, checkpoint
            )
        state = _merge_shortest_paths(paths, _extend_paths(state, strides))
        depth = 2 * depth


def estimate_reach(edges: DataFrame) -> DataFrame:
    """Return ``(node, direct_targets, estimated_reach)`` for each node with an edge to another.

    Instead of enumerating pairs, each node keeps a fixed-size sketch of itself and its descendants,
    and merges its targets' sketches until convergence (Boldi, Rosa and Vigna, HyperANF, 2011).
    It also merges the sketch of its farthest known descendant (pointer jumping). That distance
    doubles on each iteration, so updates propagate up a long chain in O(log n) iterations.
    """
    checkpoint = RollingCheckpoint(edges.sparkSession)
    direct_edges = _one_hop_paths(edges).selectExpr(
        "source AS node", "target AS below", "1D AS gap"
    )
    merged_sketch = theta_union_agg("sketch", _HLL_PRECISION)
    sketches = (
        direct_edges.withColumn("member", explode(array("node", "below")))
        .groupBy("node")
        .agg(
            theta_sketch_agg(xxhash64("member"), _HLL_PRECISION).alias("sketch"),
            expr("count_if(member != node) AS direct_targets"),
            expr("max(below) AS farthest"),
            expr("max(gap) AS distance"),
            lit(True).alias("changed"),
        )
    )
    while True:
        sketches, changed_count = checkpoint.save_and_count(sketches, "changed")
        if not changed_count:
            estimate = greatest(theta_sketch_estimate("sketch") - 1, "direct_targets")
            return sketches.select(
                "node", "direct_targets", estimate.alias("estimated_reach")
            )
        shortcut_edges = sketches.filter("distance > 1").select(
            "node", "farthest", "distance"
        )
        changed_sketches = sketches.filter("changed").withColumnRenamed("node", "below")
        messages = (
            direct_edges.union(shortcut_edges)
            .join(changed_sketches, "below")
            .selectExpr("node", "sketch", "farthest", "gap + distance AS distance")
        )
        sketches = (
            union_all([sketches.withColumn("before", col("sketch")), messages])
            .groupBy("node")
            .agg(
                merged_sketch.alias("sketch"),
                expr("max(direct_targets) AS direct_targets"),
                expr("max_by(farthest, distance) AS farthest"),
                expr("max(distance) AS distance"),
                (merged_sketch != F.max("before")).alias("changed"),
            )
        )


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    return edges.filter("source != target").selectExpr("source", "target", "1 AS hops")


def _merge_shortest_paths(paths: DataFrame, new_paths: DataFrame) -> DataFrame:
    combined = paths.unionByName(
        new_paths.filter("source != target").select(*paths.columns)
    )
    return combined.groupBy(*paths.drop("hops").columns).agg(
        F.min("hops").alias("hops")
    )


def _extend_paths(paths: DataFrame, strides: DataFrame) -> DataFrame:
    """Extend each path with every stride that starts at its target."""
    extensions = strides.selectExpr("source AS via", "target AS next", "hops AS length")
    joined = paths.join(extensions, expr("target = via"))
    return joined.withColumns({"target": col("next"), "hops": expr("hops + length")})


def _compute_join_size(paths: DataFrame, strides: DataFrame) -> Row:
    """Count the inputs (``rows``, ``strides``) and output (``joined``) of ``_extend_paths``."""
    path_targets = paths.selectExpr("target AS node", "1D AS rows", "0D AS strides")
    join_keys = path_targets.union(strides.selectExpr("source", "0D", "1D"))
    key_counts = (
        join_keys.groupBy("node").sum("rows", "strides").toDF("node", "rows", "strides")
    )
    return key_counts.selectExpr(
        "sum(rows * strides) AS joined", "sum(rows) AS rows", "sum(strides) AS strides"
    ).first()


def _breadth_first_search(
    edges: DataFrame,
    paths: DataFrame,
    depth: int,
    checkpoint: RollingCheckpoint,
    rising_only: bool = False,
) -> DataFrame:
    """Complete ``paths``, which must hold every required shortest path of up to ``depth`` hops.

    A transition is either an edge or a zero-length self-loop. Newly discovered paths follow both
    and older paths follow only self-loops, so each hop needs just one join and one aggregation.
    """
    self_loops = edges.selectExpr("target AS source", "target", "0 AS hops").distinct()
    transitions = checkpoint_table(
        _one_hop_paths(edges).union(self_loops).toDF("via", "next", "length")
    )
    while True:
        discovered = paths.filter(f"hops = {depth}").withColumn("is_new", lit(True))
        hops = _FIRST_PASS_HOPS if depth == 1 else _LATER_PASS_HOPS
        for _ in range(hops):
            if rising_only:
                discovered = discovered.filter("target > source")
            discovered = (
                discovered.join(
                    transitions, expr("target = via AND (is_new OR length = 0)")
                )
                .groupBy("source", expr("next AS target"))
                .agg(
                    expr("min(hops + length) AS hops"),
                    expr("min(length) = 1 AS is_new"),
                )
            )
        depth += hops
        paths, frontier_count = checkpoint.save_and_count(
            _merge_shortest_paths(paths, discovered), f"hops = {depth}"
        )
        if not frontier_count:
            return paths
