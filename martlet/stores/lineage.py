"""Persistent storage for the lineage graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, isnotnull, isnull, when

from martlet.operators.keyed import split_by_sequence
from martlet.operators.lineage import graph as writes
from martlet.operators.lineage.graph import EDGE_KEY, LineageGraph
from martlet.operators.lineage.impact import (
    add_impact_counts,
    create_roots_df,
    surroundings,
)
from martlet.session import run_concurrently
from martlet.sources.landed import empty_source_df
from martlet.sources.warehouse import Warehouse


class LineageStore:
    """Stores nodes, edges and transformations in tables hash-partitioned by key. Never deletes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self.nodes = warehouse.table("lineage_nodes", key=["name"])
        self.edges = warehouse.table("lineage_edges", key=EDGE_KEY)
        self.transformations = warehouse.table("lineage_transformations", key=["name"])
        self.rejected_edges = warehouse.table("lineage_edges_rejects")
        self._scanned = warehouse.table("lineage_scanned_nodes", key=["node"])

    def write_nodes(self, log_df: DataFrame, num_batches: int = 1) -> None:
        """Upsert nodes by name, in ``num_batches`` batches of ascending sequence number."""
        for batch_df in split_by_sequence(
            writes.node_writes(log_df), "seq", num_batches
        ):
            self.nodes.merge(batch_df, writes.upsert_nodes)
        self.nodes.release()

    def write_edges(self, log_df: DataFrame) -> None:
        """Upsert edges and transformations.

        An edge is rejected unless both endpoints were registered by this log or an earlier one.
        """
        registered_df = writes.node_writes(log_df).select("name")
        if self.nodes.exists():
            existing_df = self.nodes.read().filter(writes.is_registered())
            registered_df = registered_df.union(existing_df.select("name"))
        checked_df = writes.with_missing_end(
            writes.edge_writes(log_df), registered_df.distinct()
        )
        rejected_df = checked_df.filter(isnotnull("missing_end"))
        transforms_df = writes.transformation_writes(log_df)
        run_concurrently(
            self._spark,
            lambda: self.edges.merge(
                writes.filter_valid_edges(checked_df), writes.upsert_edges
            ),
            lambda: self.transformations.merge(
                transforms_df, writes.upsert_transformations
            ),
            lambda: self.rejected_edges.append_new(rejected_df, ["seq", *EDGE_KEY]),
        )

    def add_models(self, model_graph: LineageGraph) -> None:
        """Merge a graph from ``build_model_graph`` into the store.

        Existing nodes and edges are left unchanged. A model's transformation overwrites the stored
        one with the same name if its logic or metadata differs.
        """

        def deduplicate_nodes(df: DataFrame) -> DataFrame:
            return df.groupBy("node").agg(bool_or("is_model").alias("is_model"))

        transforms_df = model_graph.transformations
        compare_cols = ["name", "logic", "metadata"]
        scanned_df = model_graph.nodes.selectExpr("name AS node", "false AS is_model")
        run_concurrently(
            self._spark,
            lambda: self.nodes.append_new(model_graph.nodes, ["name"]),
            lambda: self.edges.append_new(model_graph.edges, EDGE_KEY),
            lambda: self.transformations.put(
                self.transformations.new_rows(transforms_df, compare_cols)
            ),
            lambda: self._scanned.merge(
                scanned_df.union(transforms_df.selectExpr("name", "true")),
                deduplicate_nodes,
            ),
        )

    def graph(self) -> LineageGraph:
        """Return the currently stored graph. Tables that were never written are read as empty."""
        empty_graph = LineageGraph.from_writes(
            empty_source_df(self._spark, "lineage_writes")
        )
        tables = zip(
            (self.nodes, self.edges, self.transformations),
            empty_graph.tables().values(),
        )
        return LineageGraph(
            *(
                table.read() if table.exists() else empty_df
                for table, empty_df in tables
            )
        )

    def impact(self) -> DataFrame:
        """Return upstream and downstream impact counts per node. Call ``add_models`` first.

        ``origin`` indicates whether the node was registered by a log, scanned or both.
        """
        origin = (
            when(isnull("is_model"), "registered")
            .when(writes.is_registered(), "both")
            .otherwise("scanned")
        )
        nodes_df = self.nodes.read().withColumnRenamed("name", "node")
        origins_df = nodes_df.join(self._scanned.read(), "node", "left").withColumn(
            "origin", origin
        )
        return add_impact_counts(
            self.graph(), origins_df.select("node", "origin", "is_model").fillna(False)
        )

    def surroundings(self, node_names: Sequence[str]) -> DataFrame:
        """Return each node's ancestors, affected nodes and direct consumers; flag unknown names."""
        return surroundings(self.graph(), create_roots_df(self._spark, node_names))
