"""DuckDB reference queries for the expected output of the error jobs, run on the landed tables."""

ERROR_CTES = """
events AS (
    SELECT DISTINCT ON (event_id) * REPLACE (
        coalesce(severity, CASE
            WHEN error_type IN ('SystemExit', 'KeyboardInterrupt', 'MemoryError') THEN 'critical'
            WHEN error_type IN ('ConnectionError', 'TimeoutError', 'PermissionError',
                'FileNotFoundError') THEN 'high'
            WHEN error_type IN ('ValueError', 'TypeError', 'KeyError', 'AttributeError')
                THEN 'medium'
            ELSE 'low' END) AS severity,
        coalesce(category, CASE
            WHEN regexp_matches(lower(message), 'connection|network') THEN 'network'
            WHEN regexp_matches(lower(message), 'database|sql') THEN 'database'
            WHEN regexp_matches(lower(message), 'auth|login') THEN 'authentication'
            WHEN regexp_matches(lower(message), 'permission|access') THEN 'authorization'
            WHEN regexp_matches(lower(message), 'config|setting') THEN 'configuration'
            WHEN regexp_matches(lower(message), 'data|quality') THEN 'data_quality'
            WHEN regexp_matches(lower(message), 'performance|timeout') THEN 'performance'
            WHEN regexp_matches(lower(message), 'external|api') THEN 'external_service'
            ELSE 'system' END) AS category)
    FROM error_events
),
records AS (
    SELECT *, category || '_' || error_type AS pattern_key, context.component, context.operation
    FROM events
),
patterns AS (
    SELECT category, error_type, pattern_key, count(*) AS occurrences,
        min(ts) AS first_occurrence, max(ts) AS last_occurrence,
        first(severity ORDER BY ts, event_id) AS severity
    FROM records GROUP BY category, error_type, pattern_key
),
thresholds(severity, threshold) AS (VALUES ('critical', 5), ('high', 20), ('medium', 50))
"""

ERROR_LOG_INGEST = f"""
WITH {ERROR_CTES}
SELECT event_id, 'ERR_' || strftime(ts, '%Y%m%d_%H%M%S') || '_' || event_id AS error_id, ts,
    severity, category, error_type, pattern_key, message, component, operation,
    ts >= '2025-06-01' AS retained
FROM records
"""

ERROR_PATTERNS = f"WITH {ERROR_CTES} SELECT * FROM patterns"

ERROR_TOP_PATTERNS = f"""
WITH {ERROR_CTES}
SELECT (row_number() OVER (ORDER BY occurrences DESC, first_occurrence, pattern_key))::INT
        AS pattern_rank,
    pattern_key, category, error_type, severity, occurrences
FROM patterns QUALIFY pattern_rank <= 10
"""

ERROR_PATTERN_CONTEXTS = f"""
WITH {ERROR_CTES}, counts AS (
    SELECT pattern_key,
        coalesce(component, 'None') || '_' || coalesce(operation, 'None') AS context_key,
        count(*) AS occurrences
    FROM records GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY pattern_key ORDER BY occurrences DESC, context_key))::INT
    AS context_rank
FROM counts
"""

ERROR_STATISTICS = f"""
WITH {ERROR_CTES},
items(section, item) AS (
    SELECT 'total', 'all'
    UNION ALL SELECT 'recent', unnest(['last_hour', 'last_day', 'last_week'])
    UNION ALL SELECT 'severity', unnest(['low', 'medium', 'high', 'critical'])
    UNION ALL SELECT 'category', unnest(['network', 'database', 'authentication', 'authorization',
        'configuration', 'data_quality', 'performance', 'external_service', 'system',
        'business_logic'])
),
counted AS (
    SELECT event_id,
        unnest(['total', 'recent', 'recent', 'recent', 'severity', 'category']) AS section,
        unnest(['all', if(ts > '2025-06-30 23:00:00', 'last_hour', NULL),
            if(ts > '2025-06-30', 'last_day', NULL), if(ts > '2025-06-24', 'last_week', NULL),
            severity, category]) AS item
    FROM records
)
SELECT section, item, count(event_id) AS errors
FROM items LEFT JOIN counted USING (section, item) GROUP BY ALL
"""

ERROR_RATE_BREACHES = f"""
WITH {ERROR_CTES}, tested AS (
    SELECT event_id, ts, severity AS own, unnest(['critical', 'high', 'medium']) AS severity
    FROM records
)
SELECT event_id, severity AS breached_severity, ts,
    count(*) FILTER (own = severity) OVER (
        PARTITION BY severity ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING) AS hour_count,
    threshold, 'system' AS alert_type, 'high' AS alert_severity
FROM tested JOIN thresholds USING (severity) QUALIFY hour_count >= threshold
"""

ERROR_NOTIFICATIONS = f"""
WITH {ERROR_CTES}
SELECT event_id, ts, 'system' AS alert_type, severity, category,
    if(severity IN ('high', 'critical'), 'severity', 'repeated') AS reason,
    error_type || ' was raised' AS title, message, component, operation,
    left(stack_trace, 500) AS stack_excerpt
FROM records
QUALIFY reason = 'severity'
    OR row_number() OVER (PARTITION BY category, error_type ORDER BY ts, event_id) > 5
"""

ERROR_RETENTION = f"""
WITH {ERROR_CTES}
SELECT category, error_type, count(*) AS occurrences,
    count(*) FILTER (ts >= '2025-06-01') AS kept, occurrences - kept AS purged,
    min(ts) FILTER (ts >= '2025-06-01') AS oldest_kept
FROM records GROUP BY category, error_type
"""

ERROR_RESOLUTION_MERGE = f"""
WITH {ERROR_CTES}, winners AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS n FROM error_resolutions
    QUALIFY seq = max(seq) OVER (PARTITION BY event_id)
)
SELECT event_id, ts, error_type, resolution, resolved_at, resolved_by AS assigned_to,
    coalesce(n, 0) AS requests, requests > 0 AS is_resolved
FROM records LEFT JOIN winners USING (event_id)
"""

ERROR_INCREMENTAL_INGEST = f"""
WITH {ERROR_CTES},
runs(run_number, cutoff) AS (VALUES (1, DATE '2025-05-25'), (2, '2025-06-01'), (3, '2025-06-01')),
delivered AS (
    SELECT *, CASE WHEN ts < '2025-05-21' THEN 3 WHEN ts < '2025-06-24' THEN 1 ELSE 2 END AS run
    FROM records
),
decided AS (
    SELECT *, severity IN ('high', 'critical')
        OR row_number() OVER (PARTITION BY category, error_type ORDER BY run, ts, event_id) > 5
        AS is_due
    FROM delivered
)
SELECT run_number, category, error_type, count(*) AS occurrences, min(ts) AS first_occurrence,
    max(ts) AS last_occurrence, first(severity ORDER BY ts, event_id) AS severity,
    count(*) FILTER (run = run_number) AS new_events, count(*) FILTER (ts >= cutoff) AS kept,
    count(*) FILTER (run = run_number AND is_due) AS notified
FROM decided JOIN runs ON run <= run_number GROUP BY run_number, category, error_type
"""
