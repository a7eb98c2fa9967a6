"""Derive lineage and build order from templated SQL models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    zip_with,
)

from martlet.functions.labels import first_matching_label
from martlet.functions.times import timestamp_literal
from martlet.operators.keyed import MIN_SEQUENCE, latest_per_key, lookup_join, union_all
from martlet.operators.lineage.graph import (
    LineageGraph,
    edge_writes,
    node_writes,
    transformation_writes,
    upsert_edges,
)
from martlet.sources.landed import conform_to_schema
from martlet.sources.scratch import RollingCheckpoint, checkpoint_table

# The two template calls that declare a dependency: {{ ref('x') }} and {{ source('a', 'b') }}.
REF_PATTERN = r"""\{\{\s*ref\(['"]([^'"]+)['"]\)\s*\}\}"""
SOURCE_PATTERN = r"""\{\{\s*source\(['"]([^'"]+)['"],\s*['"]([^'"]+)['"]\)\s*\}\}"""

# Distances within a cycle double on every iteration, so they are capped to prevent overflow.
_MAX_INT = 2**31 - 1


def extract_dependencies(sql_text: Column) -> Column:
    """Return the sorted, distinct names a model references, including those in SQL comments."""

    def extract_matches(pattern: str, group: int) -> Column:
        return regexp_extract_all(sql_text, lit(pattern), group)

    sources = zip_with(
        extract_matches(SOURCE_PATTERN, 1),
        extract_matches(SOURCE_PATTERN, 2),
        lambda source, table: concat_ws(".", source, table),
    )
    return sort_array(array_union(extract_matches(REF_PATTERN, 1), sources))


def scan_models(files: DataFrame) -> DataFrame:
    """Filter to ``.sql`` files and add ``model_name``, ``model_type`` and ``dependencies``.

    The model type is inferred from the file's directory.
    """
    path = col("file_path")
    file_name = substring_index(path, "/", -1)
    layer_conditions = {
        "staging": path.like("staging%/%"),
        "mart": path.like("marts%/%"),
    }
    return files.filter(path.endswith(".sql")).withColumns(
        {
            "model_name": left(file_name, length(file_name) - len(".sql")),
            "model_type": first_matching_label(layer_conditions, "intermediate"),
            "dependencies": extract_dependencies(col("sql_text")),
        }
    )


def deduplicate_models(model_files: DataFrame) -> DataFrame:
    """Deduplicate models by name, keeping the file whose path sorts last."""
    return latest_per_key(model_files, ["model_name"], "file_path")


def build_model_graph(model_files: DataFrame, as_of: datetime) -> LineageGraph:
    """Build a lineage graph from the output of ``scan_models``.

    Dependencies that are not models become source nodes. Every file contributes edges, while model
    nodes and transformations come from ``deduplicate_models``.
    """
    models = deduplicate_models(model_files)
    name = col("model_name").alias("name")
    metadata = to_json(struct("file_path", "model_type")).alias("metadata")

    def to_lineage_writes(df: DataFrame, kind: str) -> DataFrame:
        header = {
            "kind": lit(kind),
            "seq": lit(MIN_SEQUENCE),
            "written_at": timestamp_literal(as_of),
        }
        return conform_to_schema(df.withColumns(header), "lineage_writes")

    def build_transformations(files: DataFrame) -> DataFrame:
        transformations = files.select(
            name,
            lit("sql_model").alias("object_type"),
            concat(lit("Builds model "), "model_name").alias("description"),
            col("dependencies").alias("input_tables"),
            array("model_name").alias("output_tables"),
            col("sql_text").alias("logic"),
            metadata,
        )
        return to_lineage_writes(transformations, "transformation")

    model_nodes = models.select(name, col("model_type").alias("object_type"), metadata)
    dependencies = model_files.select(explode("dependencies").alias("name")).distinct()
    source_nodes = dependencies.join(model_nodes, "name", "left_anti").withColumn(
        "object_type", lit("source")
    )
    nodes = node_writes(
        to_lineage_writes(union_all([model_nodes, source_nodes]), "node")
    )
    return LineageGraph(
        nodes.withColumn("first_seq", lit(None).cast("long")),
        upsert_edges(edge_writes(build_transformations(model_files))),
        transformation_writes(build_transformations(models)),
    )


def compute_build_levels(models: DataFrame) -> DataFrame:
    """Compute each model's topological build level, or null if a cycle blocks it.

    Expects the output of ``deduplicate_models``. The iteration state holds constraints of the form
    "``model`` is at least ``gap`` levels after ``parent``", where a null parent represents the
    start of the build. A model is resolved once its only constraint has a null parent.
    """
    model_dependencies = checkpoint_table(
        models.selectExpr("model_name AS model", "dependencies")
    )
    names = model_dependencies.select("model")
    parents = model_dependencies.selectExpr(
        "model", "explode(dependencies) AS parent"
    ).join(names.toDF("parent"), "parent", "left_semi")

    checkpoint = RollingCheckpoint(models.sparkSession)
    constraints = union_all(
        [parents.selectExpr("*", "1L AS gap"), names.selectExpr("*", "0L AS gap")]
    )
    previous_count = None
    while True:
        constraints, unresolved_count = checkpoint.save_and_count(
            constraints, "parent IS NOT NULL"
        )
        # Without cycles, some unresolved model always has only resolved parents, so the count
        # decreases. An unchanged count means the remaining models are blocked by a cycle.
        if unresolved_count in (0, previous_count):
            break
        constraints = _compress_dependency_chains(constraints)
        previous_count = unresolved_count

    is_blocked = count("parent") > 0
    levels = constraints.groupBy("model").agg(
        when(~is_blocked, F.max("gap").cast("int")).alias("build_level"),
        is_blocked.alias("blocked"),
    )
    parent_counts = parents.groupBy("model").agg(count("*").alias("parent_count"))
    return (
        levels.join(parent_counts, "model", "left")
        .fillna({"parent_count": 0})
        .selectExpr("model AS model_name", "parent_count", "build_level", "blocked")
    )


def _compress_dependency_chains(constraints: DataFrame) -> DataFrame:
    """Inline the constraints of each parent that has at most one unresolved dependency.

    This never increases the number of unresolved dependencies and halves the length of chains, so
    deep projects converge in few iterations.
    """
    compressible_parents = (
        constraints.groupBy("model")
        .agg(
            count("parent").alias("waits"),
            expr("max(gap) FILTER (WHERE parent IS NULL)").alias("start_gap"),
            expr("max(gap) FILTER (WHERE parent IS NOT NULL)").alias("next_gap"),
            F.max("parent").alias("next"),
        )
        .filter("waits <= 1")
        .withColumnRenamed("model", "parent")
    )
    replacement_expr = """
        stack(
            3,
            parent, if(waits IS NULL, gap, NULL),
            NULL, gap + start_gap,
            next, gap + next_gap
        ) AS (parent, gap)
    """
    return (
        lookup_join(constraints, compressible_parents, "parent")
        .selectExpr("model", replacement_expr)
        .filter("gap IS NOT NULL")
        .groupBy("model", "parent")
        .agg(least(F.max("gap"), lit(_MAX_INT)).alias("gap"))
    )
