"""DuckDB reference queries for the streaming jobs' final output, run against the source tables."""

from martlet.plans.alerts_sql import ALERT_DISPATCH
from martlet.plans.catalog_sql import CATALOG_CTES
from martlet.plans.errors_sql import ERROR_PATTERNS, ERROR_CTES
from martlet.plans.market_sql import INDICATOR_CTES, TICK_CTES
from martlet.plans.prices_sql import BAR_CTES

STREAM_ERROR_PATTERNS = ERROR_PATTERNS
STREAM_ALERT_OUTBOX = ALERT_DISPATCH

STREAM_ERROR_NOTIFICATIONS = f"""
WITH {ERROR_CTES}
SELECT event_id, ts, pattern_key, severity,
    row_number() OVER (PARTITION BY category, error_type ORDER BY event_id) AS running_count,
    if(severity IN ('high', 'critical'), 'severity', 'repeated') AS reason
FROM records QUALIFY reason = 'severity' OR running_count > 5
"""

STREAM_ERROR_RATES = f"""
WITH {ERROR_CTES}, windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start, severity
    FROM records
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, severity, count(*) AS errors,
    threshold, coalesce(errors >= threshold, false) AS breached
FROM windows LEFT JOIN thresholds USING (severity) GROUP BY window_start, severity, threshold
"""

STREAM_PRICE_ALERTS = f"""
WITH {BAR_CTES}, series AS (
    SELECT *, bar_date AS "at" FROM usable
    QUALIFY coalesce(bar_date > max(bar_date) OVER (PARTITION BY symbol ORDER BY load_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
),
{INDICATOR_CTES}
SELECT symbol, "at" AS bar_date, alert_kind, severity, value, threshold FROM alerts
"""

STREAM_TICK_BARS = f"""
WITH {TICK_CTES} SELECT * EXCLUDE (bar_interval) FROM tick_bars WHERE bar_interval = '5m'
"""

STREAM_CATALOG_ASSETS = f"""
WITH {CATALOG_CTES}
SELECT id, seq, name, schema_name, table_name, classification, owner, quality_level, quality_score,
    writes
FROM assets
"""
