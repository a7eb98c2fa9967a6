"""DuckDB reference queries for the expected output of the lineage jobs, run on the landed tables."""

from martlet.plans.catalog_sql import CATALOG_CTES
from martlet.plans.quality_sql import CHECK_CTES

_GRAPH = """
named AS (
    SELECT *, min(seq) OVER (PARTITION BY kind, name) AS first_seq
    FROM lineage_writes WHERE name IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY kind, name)
),
nodes AS (SELECT *, name AS node FROM named WHERE kind = 'node'),
transformations AS (SELECT * FROM named WHERE kind = 'transformation'),
written AS (
    SELECT source_name, target_name, object_type AS relationship_type,
        logic AS transformation_logic, written_at AS created_at, seq
    FROM lineage_writes WHERE kind = 'edge'
    UNION
    SELECT input_name, unnest(output_tables), 'transforms', 'Transformation: ' || name, written_at,
        seq
    FROM (SELECT *, unnest(input_tables) AS input_name FROM lineage_writes)
    WHERE kind = 'transformation'
),
edges AS MATERIALIZED (
    SELECT * FROM written
    WHERE source_name IN (SELECT node FROM nodes) AND target_name IN (SELECT node FROM nodes)
    QUALIFY seq = max(seq) OVER (PARTITION BY source_name, target_name)
)
"""

# Reflexive transitive closure: pairs each node with itself (0 hops) and every reachable node.
_REACH = f"""
{_GRAPH},
reach(root, node, hops) USING KEY (root, node) AS (
    SELECT node, node, 0 FROM nodes
    UNION ALL
    SELECT DISTINCT root, target_name, hops + 1 FROM reach JOIN edges ON node = source_name
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reach AS known
        WHERE known.root = reach.root AND known.node = target_name)
)
"""

_COMPONENTS = f"""
{_GRAPH},
neighbours(node, other) AS MATERIALIZED (
    SELECT source_name, target_name FROM edges UNION SELECT target_name, source_name FROM edges
),
components(node, component) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT other, min(changed.component)
    FROM components AS changed JOIN neighbours USING (node)
    JOIN recurring.components AS known ON known.node = other
    WHERE changed.component < known.component GROUP BY other
)
"""

_ORPHANS = """
    FROM nodes WHERE node NOT IN (SELECT source_name FROM edges UNION SELECT target_name FROM edges)
"""

LINEAGE_NODE_UPSERT = f"""
WITH {_GRAPH}
SELECT name, object_type AS node_type, schema_name, table_name, description, owner,
    written_at AS created_at, written_at AS updated_at,
    coalesce(len(column_specs), 0)::INT AS column_count, coalesce(tags, []) AS tags,
    coalesce(metadata, '{{}}') AS metadata
FROM nodes
"""

LINEAGE_EDGE_UPSERT = f"WITH {_GRAPH} SELECT * FROM edges"

LINEAGE_EXPORT = f"""
WITH {_GRAPH}
SELECT kind, name, '' AS target_name, object_type, description, written_at AS created_at
FROM named WHERE kind IN ('node', 'transformation')
UNION ALL SELECT 'edge', source_name, target_name, relationship_type, NULL, created_at FROM edges
"""

LINEAGE_ORPHANS = (
    f"WITH {_GRAPH} SELECT node, object_type AS node_type, owner {_ORPHANS}"
)

LINEAGE_TOP_CONNECTED = f"""
WITH {_GRAPH}, degrees AS (
    SELECT node, first_seq, (SELECT count(*) FROM edges WHERE target_name = node) AS in_degree,
        (SELECT count(*) FROM edges WHERE source_name = node) AS out_degree
    FROM nodes
)
SELECT (row_number() OVER (ORDER BY in_degree + out_degree DESC, first_seq))::INT AS node_rank,
    node, in_degree, out_degree, in_degree + out_degree AS connections
FROM degrees QUALIFY node_rank <= 10
"""

LINEAGE_COMPONENTS = f"""
WITH RECURSIVE {_COMPONENTS}
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM components
"""

LINEAGE_REPORT = f"""
WITH RECURSIVE {_COMPONENTS}, sizes AS (
    SELECT (SELECT count(*) FROM nodes) AS n, (SELECT count(*) FROM edges) AS m
)
SELECT 'summary' AS section, unnest(['total_nodes', 'total_edges', 'density']) AS item,
    unnest([n, m, if(n > 1, m / (n * (n - 1)), 0)]::DOUBLE[]) AS value FROM sizes
UNION ALL SELECT 'summary', 'total_transformations', count(*) FROM transformations
UNION ALL SELECT 'summary', 'connected_components', count(DISTINCT component) FROM components
UNION ALL SELECT 'summary', 'orphaned_nodes', count(*) {_ORPHANS}
UNION ALL SELECT kind || 's_by_type', coalesce(object_type, 'null'), count(*)
FROM named WHERE kind IN ('node', 'transformation') GROUP BY ALL
"""

LINEAGE_UPSTREAM = f"""
WITH RECURSIVE {_REACH}
SELECT reach.node AS root, reach.root AS ancestor, hops, object_type AS ancestor_type,
    reach.root NOT IN (SELECT target_name FROM edges) AS is_origin
FROM reach JOIN nodes ON reach.root = nodes.node WHERE hops > 0
"""

LINEAGE_DOWNSTREAM = f"""
WITH RECURSIVE {_REACH}
SELECT root, source_name, target_name, hops + 1 AS hops FROM reach JOIN edges ON node = source_name
"""

LINEAGE_SUBGRAPHS = f"""
WITH RECURSIVE {_REACH}, listed(root, side, kind, name, target_name, hops) AS (
    SELECT root, 'downstream', 'node', node, NULL, hops FROM reach WHERE hops > 0
    UNION ALL SELECT node, 'upstream', 'node', root, NULL, hops FROM reach WHERE hops > 0
    UNION ALL SELECT root, 'downstream', 'edge', source_name, target_name, hops + 1
    FROM reach JOIN edges ON node = source_name
    UNION ALL SELECT node, 'upstream', 'edge', source_name, target_name, hops + 1
    FROM reach JOIN edges ON root = target_name
)
SELECT * FROM listed
"""

LINEAGE_FULL = f"""
WITH RECURSIVE {_REACH}, sides AS (
    SELECT name AS node,
        (SELECT count(*) - 1 FROM reach WHERE node = name) AS upstream_nodes,
        (SELECT count(*) FROM reach JOIN edges ON root = target_name WHERE node = name)
            AS upstream_edges,
        (SELECT count(*) - 1 FROM reach WHERE root = name) AS downstream_nodes,
        (SELECT count(*) FROM reach JOIN edges ON node = source_name WHERE root = name)
            AS downstream_edges
    FROM nodes
)
SELECT *, upstream_nodes + downstream_nodes + 1 AS total_nodes FROM sides
"""

LINEAGE_IMPACT_ANALYSIS = f"""
WITH RECURSIVE {_REACH},
affected AS (
    SELECT root, count(*) - 1 AS n, count(DISTINCT owner) FILTER (hops > 0) AS owners
    FROM reach JOIN nodes USING (node) GROUP BY root
),
readers AS (
    SELECT root, count(DISTINCT name) AS transformations
    FROM (SELECT name, unnest(input_tables) AS root FROM transformations) GROUP BY root
)
SELECT root AS node, n AS affected_nodes, owners AS affected_owners,
    coalesce(transformations, 0) AS affected_transformations,
    CASE WHEN n > 5 THEN 'high' WHEN n > 2 THEN 'medium' ELSE 'low' END AS impact_level
FROM affected LEFT JOIN readers USING (root)
"""

LINEAGE_CYCLES = f"""
WITH RECURSIVE {_GRAPH}, walks(visited, head) AS (
    SELECT [source_name], target_name FROM edges
    UNION ALL
    SELECT list_append(visited, head), target_name FROM walks JOIN edges ON head = source_name
    WHERE head > visited[1] AND NOT list_contains(visited, head)
)
SELECT array_to_string(visited, ' -> ') AS cycle_path, head AS start_node,
    len(visited)::INT AS cycle_length
FROM walks WHERE head = visited[1]
"""

RESTRICTED_DATA_SPREAD = f"""
WITH RECURSIVE {_REACH}, {CATALOG_CTES},
placed AS (
    SELECT id AS asset_id, node, classification
    FROM assets JOIN nodes USING (schema_name, table_name)
)
SELECT asset_id, node, classification, count(*) AS restricted_sources, min(hops) AS hops,
    first(root ORDER BY reach.hops, root) AS nearest_source
FROM placed JOIN reach USING (node)
WHERE classification IS DISTINCT FROM 'restricted' AND root != node
    AND root IN (SELECT node FROM placed WHERE classification = 'restricted')
GROUP BY asset_id, node, classification
"""

FAILED_CHECK_DOWNSTREAM = f"""
WITH RECURSIVE {_REACH}, {CHECK_CTES},
failing AS (
    SELECT check_name FROM checks GROUP BY check_name, category
    HAVING last(failed ORDER BY run_ts, run_id)
)
SELECT node, count(*) AS failing_sources, min(hops) AS hops,
    first(root ORDER BY reach.hops, root) AS nearest_source,
    node IN (SELECT check_name FROM failing) AS is_failing
FROM reach WHERE root != node AND root IN (SELECT check_name FROM failing) GROUP BY node
"""

_MODELS = r"""
scanned AS (
    SELECT file_path, regexp_extract(file_path, '([^/]*)\.sql$', 1) AS model_name,
        CASE WHEN regexp_matches(file_path, '(?s)^staging.*/') THEN 'staging'
            WHEN regexp_matches(file_path, '(?s)^marts.*/') THEN 'mart'
            ELSE 'intermediate' END AS model_type,
        list_sort(list_distinct(list_transform(
            regexp_extract_all(replace(sql_text, '''', '"'),
                '\{\{\s*(ref\(|source\("[^"]+",\s*)"[^"]+"\)\s*\}\}'),
            lambda found: concat_ws('.', string_split(found, '"')[2], string_split(found, '"')[4])
        ))) AS dependencies
    FROM model_files WHERE ends_with(file_path, '.sql')
)
"""

LINEAGE_MODEL_SCAN = f"WITH {_MODELS} SELECT * FROM scanned"

MODEL_BUILD_LEVELS = f"""
WITH RECURSIVE {_MODELS},
models AS (SELECT * FROM scanned QUALIFY file_path = max(file_path) OVER (PARTITION BY model_name)),
parents AS MATERIALIZED (
    SELECT * FROM (SELECT model_name AS child, unnest(dependencies) AS parent FROM models)
    WHERE parent IN (SELECT model_name FROM models)
),
above(model, ancestor) AS (
    SELECT child, parent FROM parents
    UNION SELECT model, parent FROM above JOIN parents ON ancestor = child
),
stuck AS MATERIALIZED (
    SELECT model FROM above WHERE ancestor IN (SELECT model FROM above WHERE model = ancestor)
),
waves(model, wave) AS (
    SELECT model_name, 0 FROM models WHERE model_name NOT IN (SELECT model FROM stuck)
    UNION
    SELECT child, wave + 1 FROM waves JOIN parents ON model = parent
    WHERE child NOT IN (SELECT model FROM stuck)
)
SELECT model_name, (SELECT count(*) FROM parents WHERE child = model_name) AS parent_count,
    (SELECT max(wave) FROM waves WHERE model = model_name) AS build_level,
    model_name IN (SELECT model FROM stuck) AS blocked
FROM models
"""

SCANNED_MODEL_LINEAGE = f"""
WITH RECURSIVE {_GRAPH}, {_MODELS},
links AS MATERIALIZED (
    SELECT source_name, target_name FROM edges
    UNION SELECT unnest(dependencies), model_name FROM scanned
),
named_by AS (
    SELECT node, 'registered' AS origin FROM nodes
    UNION SELECT unnest(list_append(dependencies, model_name)), 'scanned' FROM scanned
),
paths(head, tail) AS (
    SELECT * FROM links UNION SELECT head, target_name FROM paths JOIN links ON tail = source_name
),
counted AS (
    SELECT node, if(count(*) = 2, 'both', min(origin)) AS origin,
        node IN (SELECT model_name FROM scanned) AS is_model,
        (SELECT count(*) FROM paths WHERE tail = node AND head != node) AS upstream_nodes,
        (SELECT count(*) FROM paths WHERE head = node AND tail != node) AS affected_nodes,
        (SELECT count(*) FROM paths WHERE head = node AND tail != node
            AND tail IN (SELECT model_name FROM scanned)) AS affected_models
    FROM named_by GROUP BY node
)
SELECT *, CASE WHEN affected_nodes > 5 THEN 'high' WHEN affected_nodes > 2 THEN 'medium'
    ELSE 'low' END AS impact_level
FROM counted
"""
