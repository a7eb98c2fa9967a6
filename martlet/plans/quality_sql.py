"""DuckDB reference queries for the quality report jobs, run against the source tables."""

CHECK_CTES = """
checks AS (
    SELECT DISTINCT *, coalesce(status = 'PASS' OR success, false) AS passed,
        coalesce(status = 'FAIL' OR NOT success, false) AS failed
    FROM check_results WHERE category IN ('freshness', 'volume', 'quality')
),
runs AS (SELECT run_id, min(run_ts) AS started FROM check_results GROUP BY run_id)
"""

QUALITY_RUN_REPORT = f"""
WITH {CHECK_CTES}
SELECT run_id, started AS run_ts, count(category) AS total_checks,
    count(*) FILTER (passed) AS passed_checks,
    count(*) FILTER (failed AND NOT passed) AS failed_checks,
    total_checks - passed_checks - failed_checks AS error_checks,
    100 * passed_checks / greatest(total_checks, 1) AS pass_rate,
    if(bool_or(failed), 'FAIL', 'PASS') AS overall_status,
    if(error_checks > 0, 'FAIL', overall_status) AS strict_status
FROM runs LEFT JOIN checks USING (run_id) GROUP BY run_id, started
"""

QUALITY_BY_CATEGORY = f"""
WITH {CHECK_CTES}
SELECT run_id, category, count(*) AS total_checks, count(*) FILTER (passed) AS passed_checks,
    count(*) FILTER (failed) AS failed_checks, count(*) FILTER (status = 'ERROR') AS error_checks
FROM checks GROUP BY run_id, category
"""

# Excludes the free-form details.
QUALITY_FAILED_CHECKS = f"""
WITH {CHECK_CTES}
SELECT run_id, upper(category[1]) || category[2:] AS category, check_name, run_ts,
    coalesce(status, 'FAIL') AS status, observed, error
FROM checks WHERE failed
"""

QUALITY_DAILY_TREND = f"""
WITH {CHECK_CTES}, days AS (
    SELECT run_ts::DATE AS run_date, count(DISTINCT run_id) AS runs, count(*) AS total_checks,
        count(*) FILTER (passed) AS passed_checks
    FROM checks GROUP BY 1
)
SELECT *, 100 * passed_checks / total_checks AS pass_rate,
    100 * sum(passed_checks) OVER week / sum(total_checks) OVER week AS pass_rate_7d
FROM days WINDOW week AS (ORDER BY run_date RANGE INTERVAL 6 DAY PRECEDING)
"""

QUALITY_RUN_ALERTS = f"""
WITH {CHECK_CTES}, failures AS (
    SELECT run_id, started AS ts, count(*) FILTER (failed) AS n,
        list_sort(coalesce(list(category || ': ' || check_name) FILTER (failed), [])) AS names
    FROM runs LEFT JOIN checks USING (run_id) GROUP BY run_id, started
)
SELECT run_id, ts, 'data_quality' AS alert_type,
    CASE WHEN n > 3 THEN 'high' WHEN n > 0 THEN 'medium' ELSE 'low' END AS severity,
    n AS failure_count, names AS failed_checks,
    'Quality run ' || run_id || ': ' || n || ' failed' AS title,
    if(n = 0, 'All checks passed.',
        array_to_string(['These checks failed:'] || names, e'\\n* ')) AS message
FROM failures
"""
