"""DuckDB reference queries for the order jobs and daily build, run against the landed source tables."""

from martlet.plans.prices_sql import PRICE_PERFORMANCE_FACT, PRICE_STAGING_MODEL

_MODEL_CTES = """
stg_orders AS (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
        try_cast(o_totalprice::VARCHAR AS DECIMAL(12, 2)) AS total_price,
        o_orderdate::DATE AS order_date
    FROM orders
),
stg_lines AS (
    SELECT md5(l_orderkey || '-'
            || coalesce(l_linenumber::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS order_item_key,
        l_orderkey AS order_key, l_partkey AS part_key, l_linenumber AS line_number,
        try_cast(l_quantity::VARCHAR AS DECIMAL(12, 2)) AS quantity,
        try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) AS extended_price,
        try_cast(l_discount::VARCHAR AS DECIMAL(12, 2)) AS discount_percentage,
        try_cast(l_tax::VARCHAR AS DECIMAL(12, 2)) AS tax_rate,
        coalesce(l_shipdate >= '2001-06-01', false) AS is_late
    FROM lineitem
),
items AS (
    SELECT order_item_key, part_key, line_number, extended_price, order_key, customer_key,
        order_date,
        try_cast(round(-extended_price::DECIMAL(20, 2) * discount_percentage, 2) AS DECIMAL(16, 2))
            AS item_discount_amount,
        is_late
    FROM stg_lines JOIN stg_orders USING (order_key)
),
sums AS (
    SELECT order_key, sum(extended_price)::DECIMAL(22, 2) AS gross_item_sales_amount,
        sum(item_discount_amount)::DECIMAL(26, 2) AS item_discount_amount
    FROM items GROUP BY order_key
),
fact AS (SELECT * FROM stg_orders JOIN sums USING (order_key))
"""

ORDER_STAGING = f"WITH {_MODEL_CTES} SELECT * FROM stg_orders"
ORDER_LINE_STAGING = f"WITH {_MODEL_CTES} SELECT * EXCLUDE (is_late) FROM stg_lines"
ORDER_ITEM_DISCOUNTS = f"WITH {_MODEL_CTES} SELECT * EXCLUDE (is_late) FROM items"
ORDER_FACT = f"WITH {_MODEL_CTES} SELECT * FROM fact"
ORDER_MART_BUILD = ORDER_FACT

ORDER_MART_LATE_LINE_MERGE = f"""
WITH {_MODEL_CTES}
SELECT * FROM fact JOIN (
    SELECT order_key, CASE WHEN bool_and(is_late) THEN 'inserted'
        WHEN bool_or(is_late) THEN 'updated' ELSE 'unchanged' END AS merge_action
    FROM items GROUP BY order_key
) USING (order_key)
"""

ORDER_MART_TESTS = f"""
WITH {_MODEL_CTES}, tests(test_name, severity, failures) AS (VALUES
    ('orders_key_unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM stg_orders GROUP BY order_key HAVING count(*) > 1))),
    ('fact_key_unique', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY order_key HAVING count(*) > 1))),
    ('orders_key_not_null', 'error', (SELECT count(*) FROM stg_orders WHERE order_key IS NULL)),
    ('fact_key_not_null', 'error', (SELECT count(*) FROM fact WHERE order_key IS NULL)),
    ('lineitem_has_order', 'error',
        (SELECT count(*) FROM stg_lines ANTI JOIN stg_orders USING (order_key))),
    ('fact_has_staged_order', 'warn',
        (SELECT count(*) FROM fact ANTI JOIN stg_orders USING (order_key))),
    ('fact_status_accepted', 'error',
        (SELECT count(DISTINCT status_code) FROM fact WHERE status_code NOT IN ('P', 'O', 'F'))),
    ('fact_discount_sign', 'error', (SELECT count(*) FROM fact WHERE item_discount_amount > 0)),
    ('fact_date_valid', 'error',
        (SELECT count(*) FROM fact WHERE order_date NOT BETWEEN '1990-01-01' AND '2001-06-30'))
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM tests
"""

_EXPECTATION_CTES = f"""
{_MODEL_CTES},
keys AS (
    SELECT 'fct_orders' AS table_name, order_key::VARCHAR AS value FROM fact
    UNION ALL SELECT 'stg_line_items', order_item_key FROM stg_lines
),
outcomes AS (
    SELECT table_name, 'column_exists' AS rule, value IS NULL AS missing, false AS broken FROM keys
    UNION ALL SELECT table_name, 'not_null', value IS NULL, value IS NULL FROM keys
    UNION ALL SELECT table_name, 'unique', value IS NULL,
        count(value) OVER (PARTITION BY table_name, value) > 1 FROM keys
    UNION ALL SELECT 'fct_orders', 'in_set', status_code IS NULL,
        status_code NOT IN ('P', 'O', 'F') FROM fact
    UNION ALL SELECT 'fct_orders', 'between', total_price IS NULL,
        total_price NOT BETWEEN 0 AND 1000000 FROM fact
),
rules(table_name, rule, column_name) AS (VALUES
    ('fct_orders', 'column_exists', 'order_key'),
    ('fct_orders', 'not_null', 'order_key'),
    ('fct_orders', 'unique', 'order_key'),
    ('fct_orders', 'in_set', 'status_code'),
    ('fct_orders', 'between', 'total_price'),
    ('stg_line_items', 'column_exists', 'order_item_key'),
    ('stg_line_items', 'not_null', 'order_item_key'),
    ('stg_line_items', 'unique', 'order_item_key')
),
expectations AS (
    SELECT table_name, rule, column_name, count(missing) AS element_count,
        count(*) FILTER (missing) AS missing_count, count(*) FILTER (broken) AS unexpected_count,
        100 * unexpected_count
            / nullif(element_count - if(rule = 'not_null', 0, missing_count), 0)
            AS unexpected_percent,
        unexpected_count = 0 AS success
    FROM rules LEFT JOIN outcomes USING (table_name, rule)
    GROUP BY table_name, rule, column_name
)
"""

ORDER_EXPECTATION_SUITE = f"""
WITH {_EXPECTATION_CTES}
SELECT *, bool_and(success) OVER (PARTITION BY table_name) AS suite_success FROM expectations
"""

ORDER_QUALITY_RUN = f"""
WITH {_EXPECTATION_CTES},
sizes AS (
    SELECT 'stg_orders' AS check_name, 24 AS allowed, max(order_date) AS latest, count(*) AS n
    FROM stg_orders
    UNION ALL SELECT 'fct_orders', 25, max(order_date), count(*) FROM fact
),
checks AS (
    SELECT 'freshness' AS category, check_name,
        date_diff('hour', latest::TIMESTAMP, TIMESTAMP '2001-08-02 01:30:00') AS observed,
        observed <= allowed AS passed
    FROM sizes
    UNION ALL SELECT 'volume', check_name, n, n BETWEEN 1000 AND 1000000 FROM sizes
    UNION ALL SELECT 'quality', 'fct_orders', count(*) FILTER (success), bool_and(success)
    FROM expectations WHERE table_name = 'fct_orders'
)
SELECT category, check_name, observed,
    CASE WHEN passed THEN 'PASS' WHEN NOT passed THEN 'FAIL' ELSE 'ERROR' END AS status,
    if(bool_and(passed) OVER (), 'PASS', 'FAIL') AS overall_status
FROM checks
"""

WAREHOUSE_DAILY_BUILD = f"""
WITH {_MODEL_CTES}, prices AS (
    SELECT symbol FROM raw_bars
    WHERE symbol IS NOT NULL AND bar_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
)
SELECT 'stg_orders' AS model, 'view' AS materialization, count(*) AS row_count,
    count(DISTINCT order_key) AS key_count FROM stg_orders
UNION ALL SELECT 'stg_line_items', 'view', count(*), count(DISTINCT order_key) FROM stg_lines
UNION ALL SELECT 'int_order_items', 'table', count(*), count(DISTINCT order_key) FROM items
UNION ALL SELECT 'int_order_items_summary', 'table', count(*), count(DISTINCT order_key) FROM sums
UNION ALL SELECT 'fct_orders', 'table', count(*), count(DISTINCT order_key) FROM fact
UNION ALL SELECT 'stg_prices', 'view', count(*), count(DISTINCT symbol) FROM prices
UNION ALL SELECT 'fct_price_performance', 'view', count(*), count(DISTINCT symbol) FROM prices
"""


def _null_counts_sql(model_name: str, model_query: str, key_columns: str) -> str:
    return f"""
    WITH model AS MATERIALIZED ({model_query})
    SELECT '{model_name}' AS asset_id, column_name, null_count, (SELECT count(*) FROM model) AS row_count,
        (SELECT count(DISTINCT ({key_columns})) FROM model) AS key_count
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM model) ON COLUMNS(*)
        INTO NAME column_name VALUE null_count)
    """


WAREHOUSE_CATALOG_UPDATE = f"""
WITH counted AS (
    ({_null_counts_sql("stg_orders", ORDER_STAGING, "order_key")})
    UNION ALL ({_null_counts_sql("stg_line_items", ORDER_LINE_STAGING, "order_item_key")})
    UNION ALL ({_null_counts_sql("int_order_items", ORDER_ITEM_DISCOUNTS, "order_item_key")})
    UNION ALL ({_null_counts_sql("int_order_items_summary", f"WITH {_MODEL_CTES} FROM sums", "order_key")})
    UNION ALL ({_null_counts_sql("fct_orders", ORDER_FACT, "order_key")})
    UNION ALL ({_null_counts_sql("stg_prices", PRICE_STAGING_MODEL, "symbol, trading_date")})
    UNION ALL (
        {_null_counts_sql("fct_price_performance", PRICE_PERFORMANCE_FACT, "symbol, trading_date")})
),
measured AS (
    SELECT * EXCLUDE (key_count),
        if(row_count = 0, 0, 1 - avg(null_count) OVER (PARTITION BY asset_id) / row_count)
            AS completeness,
        if(row_count = 0, 0, key_count / row_count) AS uniqueness
    FROM counted
)
SELECT *, (completeness + uniqueness) / 2 AS quality_score,
    CASE WHEN round(quality_score, 9) >= 0.95 THEN 'excellent'
        WHEN round(quality_score, 9) >= 0.85 THEN 'good'
        WHEN round(quality_score, 9) >= 0.70 THEN 'fair' ELSE 'poor' END AS quality_level
FROM measured
"""
