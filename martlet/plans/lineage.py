"""Lineage graph jobs. Most jobs that accept ``nodes`` default to all nodes when it is omitted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from martlet.functions.times import run_stamp
from martlet.operators.catalog.writes import current_assets
from martlet.operators.lineage import impact, models, summary
from martlet.operators.lineage.components import connected_components
from martlet.operators.lineage.cycles import simple_cycles
from martlet.operators.lineage.graph import LineageGraph
from martlet.operators.lineage.reach import estimate_reach
from martlet.operators.quality.history import failing_tables
from martlet.plans import defaults
from martlet.session import run_concurrently
from martlet.sources.exports import export_tables
from martlet.sources.landed import source_scan
from martlet.sources.model_files import read_model_folder
from martlet.sources.scratch import checkpoint_table
from martlet.sources.warehouse import Warehouse
from martlet.stores.lineage import LineageStore


def lineage_node_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Upsert nodes by name into the ``lineage_nodes`` table."""
    store = LineageStore(Warehouse(spark, target_dir))
    store.write_nodes(source_scan(spark, source_dir, "lineage_writes"), batches)
    return store.nodes.read().select(
        "name",
        "node_type",
        "schema_name",
        "table_name",
        "description",
        "owner",
        "created_at",
        "updated_at",
        size("column_specs").alias("column_count"),
        "tags",
        "metadata",
    )


def lineage_edge_upsert(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert edges and transformations, quarantining edges with an unknown source or target."""
    store = LineageStore(Warehouse(spark, target_dir))
    store.write_edges(source_scan(spark, source_dir, "lineage_writes"))
    return store.edges.read().drop("metadata")


def lineage_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    file_format: str = "json",
) -> DataFrame:
    """Export the graph, read it back, and return the reloaded graph as a flat table."""
    tables = _load_graph(spark, source_dir).tables()
    reloaded = export_tables(
        Warehouse(spark, target_dir), "lineage", tables, [file_format], as_of
    )
    return summary.flatten_graph(LineageGraph(*reloaded.values()))


def lineage_model_scan(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    models_dir: str | None = None,
) -> DataFrame:
    """Extract each SQL model's dependencies and export them as a JSON lineage graph.

    Models are read from the files under ``models_dir`` if set, otherwise from the landed table.
    """
    scanned = checkpoint_table(
        models.scan_models(_load_model_files(spark, source_dir, models_dir))
    )
    graph = models.build_model_graph(scanned, as_of)
    export_tables(
        Warehouse(spark, target_dir), "model_lineage", graph.tables(), ["json"], as_of
    )
    return scanned.select("file_path", "model_name", "model_type", "dependencies")


def scanned_model_lineage(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    models_dir: str | None = None,
    nodes: Sequence[str] | None = None,
) -> DataFrame:
    """Merge the logged lineage and scanned models into one stored graph; return impact counts per node.

    If ``nodes`` is given, return their ancestors, affected nodes and direct consumers instead.
    """
    store = LineageStore(Warehouse(spark, target_dir))
    write_log = source_scan(spark, source_dir, "lineage_writes")
    store.write_edges(write_log)
    store.write_nodes(write_log)
    scanned = checkpoint_table(
        models.scan_models(_load_model_files(spark, source_dir, models_dir))
    )
    store.add_models(models.build_model_graph(scanned, as_of))
    return store.impact() if nodes is None else store.surroundings(nodes)


def model_build_levels(
    spark: SparkSession, source_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Return each SQL model's topological build level and flag models blocked by a cycle."""
    scanned = models.scan_models(_load_model_files(spark, source_dir, models_dir))
    return models.compute_build_levels(models.deduplicate_models(scanned))


def lineage_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    max_paths: int | None = None,
) -> DataFrame:
    """Save graph metrics, most connected nodes, orphans and cycles as JSON, and return the metrics.

    ``max_paths`` limits the cycle search, which raises rather than return incomplete results.
    """
    warehouse = Warehouse(spark, target_dir)
    graph = _load_graph(spark, source_dir)
    folder = f"lineage/{run_stamp(as_of)}"
    links = graph.links
    metrics, *_ = run_concurrently(
        spark,
        lambda: warehouse.save_report(
            summary.summarize_lineage(graph), f"{folder}/summary"
        ),
        lambda: warehouse.save_report(
            summary.top_connected(graph), f"{folder}/top_connected"
        ),
        lambda: warehouse.save_report(
            summary.find_orphan_nodes(graph), f"{folder}/orphans"
        ),
        lambda: warehouse.save_report(
            simple_cycles(links, max_paths), f"{folder}/cycles"
        ),
    )
    return metrics


def lineage_top_connected(
    spark: SparkSession, source_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the nodes with the highest degree."""
    return summary.top_connected(_load_graph(spark, source_dir), count)


def lineage_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the nodes with no incoming or outgoing edges."""
    return summary.find_orphan_nodes(_load_graph(spark, source_dir))


def lineage_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each node's weakly connected component and the component's size."""
    graph = _load_graph(spark, source_dir)
    return connected_components(graph.names(), graph.links)


def lineage_cycles(
    spark: SparkSession, source_dir: str, *, max_paths: int | None = None
) -> DataFrame:
    """Return all circular dependencies."""
    return simple_cycles(_load_graph(spark, source_dir).links, max_paths)


def lineage_upstream(
    spark: SparkSession, source_dir: str, *, nodes: Sequence[str] | None = None
) -> DataFrame:
    """Return each node's upstream ancestors with their distance in hops."""
    return impact.upstream_nodes(
        _load_graph(spark, source_dir), _optional_roots_df(spark, nodes)
    )


def lineage_downstream(
    spark: SparkSession, source_dir: str, *, nodes: Sequence[str] | None = None
) -> DataFrame:
    """Return each node's downstream edges with their distance in hops."""
    return impact.downstream_edges(
        _load_graph(spark, source_dir), _optional_roots_df(spark, nodes)
    )


def lineage_full(
    spark: SparkSession, source_dir: str, *, nodes: Sequence[str] | None = None
) -> DataFrame:
    """Count the tables and edges upstream and downstream of each node.

    If ``nodes`` is given, the ``found`` column indicates whether each name exists in the graph.
    Use ``lineage_subgraphs`` to list the nodes and edges counted here.
    """
    counts = impact.count_full_lineage(
        _load_graph(spark, source_dir), _optional_roots_df(spark, nodes)
    )
    return counts.drop("found") if nodes is None else counts


def lineage_subgraphs(
    spark: SparkSession, source_dir: str, *, nodes: Sequence[str] | None = None
) -> DataFrame:
    """Return the nodes and edges upstream and downstream of each node, with their distance in hops."""
    return impact.extract_subgraphs(
        _load_graph(spark, source_dir), _optional_roots_df(spark, nodes)
    )


def lineage_impact_analysis(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    nodes: Sequence[str] | None = None,
) -> DataFrame:
    """Store the nodes and transformations affected by a change to each node, and return a summary."""
    warehouse = Warehouse(spark, target_dir)
    graph = _load_graph(spark, source_dir)
    roots = _optional_roots_df(spark, nodes)
    affected_nodes, affected_transformations = run_concurrently(
        spark,
        lambda: warehouse.table("impact_nodes").replace(
            impact.affected_nodes(graph, roots)
        ),
        lambda: warehouse.table("impact_transformations").replace(
            impact.affected_transformations(graph, roots)
        ),
    )
    return impact.summarize_impact(
        graph.names() if roots is None else roots,
        affected_nodes,
        affected_transformations,
    )


def lineage_reach_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each node's downstream table count without materializing the transitive closure."""
    graph = _load_graph(spark, source_dir)
    return graph.names().join(estimate_reach(graph.links), "node", "left").fillna(0)


def restricted_data_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return catalog assets that are downstream of restricted data but not classified as restricted."""
    assets = current_assets(source_scan(spark, source_dir, "asset_writes"))
    return impact.find_restricted_data_leaks(_load_graph(spark, source_dir), assets)


def failed_check_downstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tables downstream of any table whose latest quality check failed."""
    failing = failing_tables(source_scan(spark, source_dir, "check_results"))
    return impact.find_nodes_downstream_of_failures(
        _load_graph(spark, source_dir), failing
    )


def _load_graph(spark: SparkSession, source_dir: str) -> LineageGraph:
    return LineageGraph.from_writes(source_scan(spark, source_dir, "lineage_writes"))


def _optional_roots_df(
    spark: SparkSession, nodes: Sequence[str] | None
) -> DataFrame | None:
    return None if nodes is None else impact.create_roots_df(spark, nodes)


def _load_model_files(
    spark: SparkSession, source_dir: str, models_dir: str | None
) -> DataFrame:
    if models_dir is None:
        return source_scan(spark, source_dir, "model_files")
    return read_model_folder(spark, models_dir)
