"""Build the current lineage graph from a log of node, edge and transformation writes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
)

from martlet.functions.labels import first_matching_label
from martlet.operators.keyed import (
    latest_per_key,
    lookup_join,
    repartition_by_keys,
    union_all,
)
from martlet.sources.scratch import checkpoint_table

EDGE_KEY = ["source_name", "target_name"]

_INPUTS_PER_SLICE = 100


def node_writes(writes: DataFrame) -> DataFrame:
    """Project named node writes to the storage schema. Rewriting a node resets both timestamps."""
    return _filter_named_writes(writes, "node").select(
        "name",
        col("object_type").alias("node_type"),
        "schema_name",
        "table_name",
        "description",
        "owner",
        col("written_at").alias("created_at"),
        col("written_at").alias("updated_at"),
        coalesce("column_specs", array()).alias("column_specs"),
        coalesce("tags", array()).alias("tags"),
        coalesce("metadata", lit("{}")).alias("metadata"),
        "seq",
        col("seq").alias("first_seq"),
    )


def upsert_nodes(nodes: DataFrame) -> DataFrame:
    """Return the latest write for each node name, preserving the earliest ``first_seq``."""
    return latest_per_key(nodes, ["name"], "seq", first_seq=F.min("first_seq"))


def is_registered() -> Column:
    """Check whether a node was registered by a log write rather than only inferred from models."""
    return isnotnull("first_seq")


def transformation_writes(writes: DataFrame) -> DataFrame:
    """Project named transformation writes to the storage schema."""
    return _filter_named_writes(writes, "transformation").select(
        "name",
        col("object_type").alias("transformation_type"),
        "description",
        "owner",
        "input_tables",
        "output_tables",
        "logic",
        col("written_at").alias("created_at"),
        "metadata",
        "seq",
    )


def upsert_transformations(transformations: DataFrame) -> DataFrame:
    return latest_per_key(transformations, ["name"], "seq")


def edge_writes(writes: DataFrame) -> DataFrame:
    """Return direct edge writes plus an edge for each input/output pair of every transformation.

    Transformation inputs are sliced and repartitioned so that the cross product for a very wide
    transformation is spread across many tasks.
    """
    created_at = col("written_at").alias("created_at")
    direct_edges = writes.filter(col("kind") == "edge").select(
        *EDGE_KEY,
        col("object_type").alias("relationship_type"),
        col("logic").alias("transformation_logic"),
        created_at,
        "seq",
        "metadata",
    )
    slice_starts = sequence(
        lit(1), greatest(size("inputs"), lit(1)), lit(_INPUTS_PER_SLICE)
    )
    input_slices = (
        writes.filter(col("kind") == "transformation")
        .withColumn("inputs", array_distinct("input_tables"))
        .withColumn("start", explode(slice_starts))
        .withColumn("inputs", F.slice("inputs", "start", _INPUTS_PER_SLICE))
    )
    implied_edges = repartition_by_keys(input_slices, "seq", "name", "start").select(
        explode("inputs").alias("source_name"),
        explode(array_distinct("output_tables")).alias("target_name"),
        lit("transforms").alias("relationship_type"),
        concat(lit("Transformation: "), "name").alias("transformation_logic"),
        created_at,
        "seq",
    )
    return union_all([direct_edges, implied_edges])


def with_missing_end(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``missing_end``: the endpoint absent from ``nodes`` (source, target or both), or null."""
    checked_edges = edges
    for endpoint in ("source", "target"):
        names = nodes.select(
            col("name").alias(f"{endpoint}_name"), lit(True).alias(f"_{endpoint}")
        )
        checked_edges = lookup_join(checked_edges, names, f"{endpoint}_name")
    no_source = isnull("_source")
    no_target = isnull("_target")
    missing_end = first_matching_label(
        {"both": no_source & no_target, "source": no_source, "target": no_target}
    )
    return checked_edges.select(*edges.columns, missing_end.alias("missing_end"))


def filter_valid_edges(checked_edges: DataFrame) -> DataFrame:
    """Filter the output of ``with_missing_end`` to edges whose endpoints both exist."""
    return checked_edges.filter(isnull("missing_end")).drop("missing_end")


def upsert_edges(edges: DataFrame) -> DataFrame:
    """Return the latest write for each (source, target) pair. Edges are never deleted."""
    return latest_per_key(edges, EDGE_KEY, "seq")


@dataclass(frozen=True)
class LineageGraph:
    """Nodes and transformations with unique names, and distinct edges between those nodes."""

    nodes: DataFrame
    edges: DataFrame
    transformations: DataFrame

    @classmethod
    def from_writes(cls, writes: DataFrame) -> "LineageGraph":
        nodes = upsert_nodes(node_writes(writes))
        edges = filter_valid_edges(
            with_missing_end(upsert_edges(edge_writes(writes)), nodes)
        )
        return cls(nodes, edges, upsert_transformations(transformation_writes(writes)))

    @cached_property
    def links(self) -> DataFrame:
        """The ``(source, target)`` edge list, checkpointed once for reuse across traversals."""
        return checkpoint_table(self.edges.select(*EDGE_KEY).toDF("source", "target"))

    def names(self) -> DataFrame:
        """Return all node names in a single ``node`` column."""
        return self.nodes.select(col("name").alias("node"))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "nodes": self.nodes,
            "edges": self.edges,
            "transformations": self.transformations,
        }


def _filter_named_writes(writes: DataFrame, kind: str) -> DataFrame:
    return writes.filter((col("kind") == kind) & isnotnull("name"))
