"""DuckDB reference queries for the catalog jobs, run against the landed tables."""

CATALOG_CTES = """
assets AS (
    SELECT id, * EXCLUDE (id), count(*) OVER (PARTITION BY id) AS writes
    FROM asset_writes WHERE name IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
user_writes AS (SELECT * FROM access_writes WHERE kind = 'user' AND name IS NOT NULL),
users AS (
    SELECT id, seq, name, email, user_role, department, access_level, created_at, last_login,
        permissions, metadata
    FROM user_writes AS u
    WHERE NOT EXISTS (SELECT 1 FROM user_writes WHERE seq > u.seq AND id = u.id)
        AND NOT EXISTS (SELECT 1 FROM user_writes WHERE seq > u.seq AND email = u.email)
),
grants AS (
    SELECT id, seq, user_id, asset_id, access_type, granted_at, expires_at, granted_by, purpose,
        metadata
    FROM access_writes WHERE kind = 'grant' QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
metrics AS (
    SELECT DISTINCT asset_id, metric_name,
        concat_ws('_', asset_id, metric_name, strftime(measured_at, '%Y%m%d_%H%M%S')) AS metric_id,
        update_seq, if(isfinite(metric_value), metric_value, 0) AS metric_value,
        if(isfinite(threshold), threshold, 0) AS threshold, coalesce(status, 'unknown') AS status,
        measured_at, coalesce(metadata, '{}') AS metadata
    FROM metric_updates QUALIFY update_seq = max(update_seq) OVER (PARTITION BY asset_id)
)
"""

CATALOG_ASSET_UPSERT = f"WITH {CATALOG_CTES} SELECT * EXCLUDE (writes) FROM assets"
CATALOG_USER_UPSERT = f"WITH {CATALOG_CTES} SELECT * FROM users"
CATALOG_GRANT_UPSERT = f"WITH {CATALOG_CTES} SELECT * FROM grants"
CATALOG_METRIC_REPLACE = f"WITH {CATALOG_CTES} SELECT * FROM metrics"

CATALOG_ASSET_SCORING = f"""
WITH {CATALOG_CTES}, scores AS (
    SELECT asset_id AS id, count(*) AS n, avg(metric_value) AS score FROM metrics GROUP BY asset_id
)
SELECT id, name, coalesce(n, 0) AS metric_count, coalesce(score, quality_score) AS quality_score,
    CASE WHEN n IS NULL THEN assets.quality_level WHEN round(score, 9) >= 0.95 THEN 'excellent'
        WHEN round(score, 9) >= 0.85 THEN 'good' WHEN round(score, 9) >= 0.70 THEN 'fair'
        ELSE 'poor' END AS quality_level,
    assets.quality_level AS previous_level,
    if(n IS NULL, updated_at, '2025-07-01T00:00:00') AS updated_at
FROM assets LEFT JOIN scores USING (id)
"""

CATALOG_REPORT = f"""
WITH {CATALOG_CTES}, counted(section, item) AS (
    SELECT 'summary', 'total_assets' FROM assets
    UNION ALL SELECT 'summary', 'total_users' FROM users
    UNION ALL SELECT 'summary', 'total_access_records' FROM grants
    UNION ALL SELECT 'assets_by_classification', classification FROM assets
    UNION ALL SELECT 'assets_by_quality', quality_level FROM assets
    UNION ALL SELECT 'users_by_role', user_role FROM users
    UNION ALL SELECT 'access_by_type', access_type FROM grants
),
figures AS (
    SELECT section, coalesce(item, 'null') AS item, 1::DOUBLE AS value FROM counted
    UNION ALL SELECT 'summary', unnest(['total_assets', 'total_users', 'total_access_records']), 0
    UNION ALL SELECT 'summary', 'average_quality_score', coalesce(round(avg(metric_value), 3), 0)
    FROM metrics
)
SELECT section, item, sum(value) AS value FROM figures GROUP BY section, item
"""

CATALOG_EXPORT = f"""
WITH {CATALOG_CTES}, texts(dataset, text) AS (
    SELECT 'assets', description FROM assets UNION ALL SELECT 'users', email FROM users
    UNION ALL SELECT 'grants', purpose FROM grants
    UNION ALL SELECT 'metrics', metric_name FROM metrics
),
figures AS (
    SELECT name, count(dataset) AS row_count, count(dataset) - count(text) AS null_texts,
        coalesce(sum(length(text)), 0)::BIGINT AS text_length
    FROM unnest(['assets', 'users', 'grants', 'metrics']) AS names(name)
    LEFT JOIN texts ON dataset = name GROUP BY name
)
SELECT name AS dataset, unnest(['json', 'csv']) AS export_format, * EXCLUDE (name) FROM figures
"""

CATALOG_SEARCH = f"""
WITH {CATALOG_CTES}, texts AS (
    SELECT id, classification, translate(unnest([name, description, schema_name, table_name, tags]),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM assets
),
hits AS (
    SELECT 1 AS search_id, id FROM texts WHERE text LIKE '%ledger%'
    UNION SELECT 2, id FROM texts WHERE text LIKE '%stg_%ent%'
    UNION SELECT 3, id FROM texts WHERE text LIKE '%pii%' AND classification = 'confidential'
    UNION SELECT 4, id FROM assets WHERE owner = 'team_billing' AND quality_level = 'good'
    UNION SELECT 5, id FROM texts WHERE text LIKE '%café%'
    UNION SELECT 6, id FROM assets
)
SELECT search_id, id, name, classification, owner, quality_level FROM hits JOIN assets USING (id)
"""

CATALOG_ASSET_LOOKUP = rf"""
WITH {CATALOG_CTES}, wanted AS (
    SELECT id, name, COLUMNS('created_at|updated_at|last_accessed'),
        try_cast(coalesce(nullif(COLUMNS('column_specs|tags'), ''), '[]') AS JSON),
        try_cast(coalesce(nullif(
            COLUMNS('business_glossary|lineage|usage_statistics|compliance_info|metadata'), ''
        ), '{{}}') AS JSON)
    FROM assets WHERE id IN (SELECT asset_id FROM grants)
)
SELECT id, name,
    try_cast(regexp_extract(COLUMNS('created_at|updated_at|last_accessed'),
        '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP),
    column_specs ->> '$[*].name' AS column_names, tags ->> '$[*]' AS tags,
    list_sort(json_keys(business_glossary)) AS glossary_terms,
    lineage ->> '$.sources[*]' AS sources,
    if(json_type(usage_statistics, 'queries_per_day') LIKE '%INT',
        try_cast(usage_statistics ->> 'queries_per_day' AS BIGINT), NULL) AS queries_per_day,
    compliance_info ->> 'retention_period' AS retention_period, metadata ->> 'version' AS version
FROM wanted
"""

CATALOG_INTEGRITY_CHECKS = f"""
WITH {CATALOG_CTES}, offences(rule, bad_value) AS (
    SELECT 'grant_user', user_id FROM grants WHERE user_id NOT IN (SELECT id FROM users)
    UNION ALL SELECT 'grant_asset', asset_id
    FROM grants WHERE asset_id NOT IN (SELECT id FROM assets)
    UNION ALL SELECT 'metric_asset', asset_id
    FROM metrics WHERE asset_id NOT IN (SELECT id FROM assets)
    UNION ALL SELECT 'asset_classification', classification FROM assets
    WHERE classification NOT IN ('public', 'internal', 'confidential', 'restricted')
    UNION ALL SELECT 'asset_quality_level', quality_level FROM assets
    WHERE quality_level NOT IN ('excellent', 'good', 'fair', 'poor')
)
SELECT rule, bad_value, count(*) AS row_count FROM offences WHERE bad_value IS NOT NULL GROUP BY ALL
"""

CATALOG_ACCESS_REVIEW = f"""
WITH {CATALOG_CTES}, joined AS (
    SELECT coalesce(department, 'unknown') AS department,
        coalesce(classification, 'unknown') AS classification, user_id, asset_id,
        coalesce(expires_at > '2025-07-01', true) AS live
    FROM grants LEFT JOIN users ON user_id = users.id LEFT JOIN assets ON asset_id = assets.id
)
SELECT department, classification, count(*) FILTER (live) AS live_grants,
    count(*) FILTER (NOT live) AS expired_grants,
    count(DISTINCT user_id) FILTER (live) AS live_users,
    count(DISTINCT asset_id) FILTER (live) AS live_assets
FROM joined GROUP BY department, classification
"""

CATALOG_STORE_RUN = f"""
WITH {CATALOG_CTES}, report AS ({CATALOG_REPORT}),
graded AS (
    SELECT 'written' AS stage, id, quality_level, quality_score FROM assets
    UNION ALL SELECT 'scored', id, quality_level, quality_score FROM ({CATALOG_ASSET_SCORING})
)
SELECT stage, section, item,
    if(stage = 'written' AND section = 'summary' AND item LIKE 'average%', 0, value) AS value
FROM (SELECT unnest(['written', 'scored']) AS stage, * FROM report)
WHERE section != 'assets_by_quality'
UNION ALL SELECT stage, 'assets_by_quality', coalesce(quality_level, 'null'), count(*)
FROM graded GROUP BY ALL
UNION ALL SELECT stage, 'search_poor', id, quality_score FROM graded WHERE quality_level = 'poor'
UNION ALL SELECT stage, 'search_ledger_excellent', id, quality_score FROM graded
WHERE quality_level = 'excellent' AND id IN (
    SELECT id FROM assets
    WHERE concat_ws(' ', name, description, schema_name, table_name, tags) ILIKE '%ledger%')
"""
