"""Exact reachability aggregates that avoid materializing every node pair connected through a hub.

A hub with n upstream and n downstream nodes connects n * n pairs. To avoid that, paths are
materialized only up to their first hub, and from each hub onward. Nodes with the same set of entry
hubs share the nodes downstream of those hubs, which are aggregated once per set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, explode, lit, struct, xxhash64

from martlet.operators.keyed import lookup_join, union_all
from martlet.operators.lineage.reach import (
    all_pairs_shortest_paths,
    shortest_paths_from,
    reverse_edges,
)
from martlet.operators.series import Series
from martlet.session import run_concurrently
from martlet.sources.scratch import RollingCheckpoint, checkpoint_table

HUB_DEGREE = 100


class Reachability:
    """Reachability from each node of ``edges`` to other nodes, optionally only those in ``among``.

    ``hub_degree`` is the minimum degree of a hub. It affects the query plan but never the result.
    """

    def __init__(
        self,
        edges: DataFrame,
        among: DataFrame | None = None,
        hub_degree: int = HUB_DEGREE,
    ) -> None:
        endpoints = edges.select(explode(array("source", "target")).alias("source"))
        high_degree_nodes = (
            endpoints.groupBy("source")
            .count()
            .filter(col("count") >= hub_degree)
            .drop("count")
        )
        hubs, hub_count = RollingCheckpoint(edges.sparkSession).save_and_count(
            high_degree_nodes
        )
        hub_self_loops = hubs.selectExpr("source", "source AS target", "0 AS hops")

        def find_local_paths() -> DataFrame:
            non_hub_edges = lookup_join(edges, hubs, "source", "left_anti")
            non_hub_edges = checkpoint_table(non_hub_edges) if hub_count else edges
            if among is None:
                return all_pairs_shortest_paths(non_hub_edges)
            reversed_paths = shortest_paths_from(
                reverse_edges(non_hub_edges), among.union(hubs)
            )
            return reversed_paths.selectExpr(
                "target AS source", "source AS target", "hops"
            )

        def find_hub_paths() -> DataFrame:
            return (
                shortest_paths_from(edges, hubs).unionByName(hub_self_loops)
                if hub_count
                else hub_self_loops
            )

        def filter_by_target(paths: DataFrame, targets: DataFrame | None) -> DataFrame:
            if targets is None:
                return paths
            return lookup_join(paths, targets.toDF("target"), "target", "left_semi")

        local_paths, hub_paths = run_concurrently(
            edges.sparkSession, find_local_paths, find_hub_paths
        )
        entry_paths = filter_by_target(local_paths, hubs).unionByName(hub_self_loops)
        self._near = filter_by_target(local_paths, among)
        self._entries = entry_paths.selectExpr(
            "source", "target AS hub", "hops AS lead"
        )
        self._beyond = filter_by_target(hub_paths, among).selectExpr(
            "source AS hub", "target", "hops"
        )

    def totals(self, weights: DataFrame) -> DataFrame:
        """Sum ``weights`` over the nodes reachable from each ``node``.

        ``weights`` has one row per reachable ``node`` and any number of numeric columns. A node
        that reaches nothing is either omitted or has sums of 0.
        """
        measures = weights.drop("node").columns
        sums = [F.sum(name).alias(name) for name in measures]
        weights = weights.withColumnRenamed("node", "target")
        # The "gate" column identifies a node's set of entry hubs by two independent 64-bit hashes.
        hub_set_key = struct(
            *(bit_xor(xxhash64(lit(salt), "hub")).alias(f"h{salt}") for salt in (1, 2))
        )
        hub_sets = checkpoint_table(
            self._entries.groupBy("source").agg(hub_set_key.alias("gate"))
        )
        hub_set_members = (
            self._entries.join(hub_sets, "source").select("gate", "hub").distinct()
        )
        shared_targets = checkpoint_table(
            hub_set_members.join(self._beyond, "hub")
            .select("gate", "target")
            .distinct()
        )

        hub_set_totals = (
            lookup_join(shared_targets, weights, "target").groupBy("gate").agg(*sums)
        )
        local_paths = lookup_join(self._near, hub_sets, "source").join(
            shared_targets, ["gate", "target"], "left_anti"
        )
        self_paths = hub_sets.withColumn("target", col("source")).join(
            shared_targets, ["gate", "target"]
        )
        contributions = [
            lookup_join(hub_sets, hub_set_totals, "gate"),
            lookup_join(local_paths, weights, "target"),
            self_paths.join(weights, "target").withColumns(
                {name: -col(name) for name in measures}
            ),
        ]
        return union_all(contributions).groupBy(col("source").alias("node")).agg(*sums)

    def nearest(self) -> DataFrame:
        """Return ``(node, hops, nearest)`` for each node that reaches another.

        Ties are broken by ascending name.
        """
        # Keep the top two targets per hub, because the nearest may be the source node itself.
        rank = Series(("hub",), ("hops", "target")).position()
        top_targets = self._beyond.withColumn("place", rank).filter("place <= 2")
        paths_via_hubs = lookup_join(
            self._entries, top_targets, "hub", "inner"
        ).selectExpr("source", "target", "lead + hops AS hops")
        shortest = F.min(struct("hops", "target"))
        return (
            self._near.unionByName(paths_via_hubs.filter("source != target"))
            .groupBy(col("source").alias("node"))
            .agg(shortest["hops"].alias("hops"), shortest["target"].alias("nearest"))
        )
