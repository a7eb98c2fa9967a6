"""DuckDB reference queries for the alert jobs, excluding message bodies and payloads."""

from martlet.plans.errors_sql import ERROR_NOTIFICATIONS, ERROR_RATE_BREACHES
from martlet.plans.quality_sql import QUALITY_RUN_ALERTS

_ALERT_CTES = """
valid AS (
    SELECT DISTINCT *,
        list_filter(list_transform(recipients, lambda r: trim(r, ' ')), lambda r: r != '') AS own,
        list_filter(coalesce(metadata, []), lambda m: m.name IS NOT NULL) AS entries
    FROM alert_requests
    WHERE title IS NOT NULL AND message IS NOT NULL
        AND severity IN ('low', 'medium', 'high', 'critical')
        AND alert_type IN ('data_quality', 'pipeline_failure', 'performance', 'security', 'system')
),
alerts AS (
    SELECT *, CASE WHEN len(own) > 0 THEN array_to_string(own, ', ')
        WHEN severity = 'medium' THEN 'desk@ops.example'
        WHEN severity = 'high' THEN 'lead@ops.example'
        WHEN severity = 'critical' THEN 'lead@ops.example, oncall@ops.example' END AS mail_to
    FROM valid
)
"""

ALERT_DISPATCH = f"""
WITH {_ALERT_CTES}
SELECT alert_id, unnest(['slack', 'teams']) AS channel, ts, severity, NULL AS recipients FROM alerts
UNION ALL SELECT alert_id, 'email', ts, severity, mail_to FROM alerts WHERE mail_to IS NOT NULL
UNION ALL SELECT alert_id, 'pagerduty', ts, severity, NULL
FROM alerts WHERE severity IN ('high', 'critical')
"""

ALERT_EMAIL_MESSAGES = f"""
WITH {_ALERT_CTES}
SELECT alert_id, mail_to, '[' || upper(severity) || '] ' || title AS subject,
    list_transform(entries, lambda m: m.name || ': ' || coalesce(m.value, 'None')) AS metadata_lines
FROM alerts WHERE mail_to IS NOT NULL
"""

ALERT_CHAT_PAYLOADS = rf"""
WITH {_ALERT_CTES}, colors(severity, channel, color) AS (VALUES
    ('low', 'slack', '#36a64f'), ('medium', 'slack', '#ffaa00'), ('high', 'slack', '#ff6600'),
    ('critical', 'slack', '#ff0000'), ('low', 'teams', '00ff00'), ('medium', 'teams', 'ffaa00'),
    ('high', 'teams', 'ff6600'), ('critical', 'teams', 'ff0000')
)
SELECT alert_id, channel, color, strftime(ts, '%Y-%m-%d %H:%M:%S UTC') AS time_text,
    list_transform(entries, lambda m: coalesce(list_aggregate(list_transform(
        regexp_extract_all(replace(m.name, '_', ' '), '\pL+|\PL+'),
        lambda word: upper(word[1]) || lower(word[2:])), 'string_agg', ''), '')) AS field_names,
    list_transform(entries, lambda m: coalesce(m.value, 'None')) AS field_values
FROM alerts JOIN colors USING (severity)
"""

ALERT_PAGER_EVENTS = f"""
WITH {_ALERT_CTES}, serious AS (
    SELECT *, list_filter(entries, lambda m: m.name = 'message') AS messages
    FROM alerts WHERE severity IN ('high', 'critical')
)
SELECT alert_id, ts, alert_type || '_' || severity AS dedup_key, 'trigger' AS event_action,
    severity, title AS summary,
    list_sort(list_distinct(['message', 'type', 'timestamp']
        || list_transform(entries, lambda m: m.name))) AS detail_names,
    if(len(messages) > 0, messages[-1].value, message) AS detail_message
FROM serious
"""

TASK_FAILURE_ALERTS = """
WITH failures AS (
    SELECT DISTINCT event_id, ts, message AS error_message,
        if(json_valid(context.metadata), context.metadata ->> 'dag_id', NULL) AS dag_id,
        if(json_valid(context.metadata), context.metadata ->> 'task_id', NULL) AS task_id
    FROM error_events
)
SELECT event_id, ts, 'pipeline_failure' AS alert_type, 'high' AS severity, dag_id, task_id,
    error_message, 'A task of ' || dag_id || ' failed' AS title,
    task_id || ' stopped: ' || coalesce(error_message, '(no message)') AS message
FROM failures WHERE dag_id IS NOT NULL AND task_id IS NOT NULL
"""

MONITOR_ALERT_DISPATCH = f"""
WITH raised AS (
    SELECT 'quality:' || run_id AS alert_id, ts, severity FROM ({QUALITY_RUN_ALERTS})
    UNION ALL SELECT 'task:' || event_id, ts, severity FROM ({TASK_FAILURE_ALERTS})
    UNION ALL SELECT 'error:' || event_id, ts, severity FROM ({ERROR_NOTIFICATIONS})
    UNION ALL SELECT 'rate:' || event_id || ':' || breached_severity, ts, alert_severity
    FROM ({ERROR_RATE_BREACHES})
),
routes(severity, channel, recipients) AS (
    SELECT unnest(['low', 'medium', 'high', 'critical']), 'slack', NULL
    UNION ALL SELECT unnest(['low', 'medium', 'high', 'critical']), 'teams', NULL
    UNION ALL SELECT unnest(['high', 'critical']), 'pagerduty', NULL
    UNION ALL VALUES ('medium', 'email', 'desk@ops.example'), ('high', 'email', 'lead@ops.example'),
        ('critical', 'email', 'lead@ops.example, oncall@ops.example')
)
SELECT alert_id, channel, ts, severity, recipients FROM raised JOIN routes USING (severity)
"""
