"""DuckDB reference queries for the market jobs, run against the landed source tables."""

from martlet.plans.prices_sql import BAR_CTES

# Requires a preceding CTE series(symbol, at, close_price, ...) with ``at`` as its ordering column.
# The lookback is capped at 500 rows because older weights are below double precision.
_MACD_CTES = """
closes AS (
    SELECT *, row_number() OVER w AS n, list(close_price) OVER (w ROWS 500 PRECEDING) AS xs
    FROM series WINDOW w AS (PARTITION BY symbol ORDER BY "at")
),
means AS (
    SELECT * EXCLUDE (xs),
        list_reduce(xs, lambda s, x: s * 11 / 13 + x) * 2 / 13 / (1 - pow(11 / 13, n)) AS ewm_12,
        list_reduce(xs, lambda s, x: s * 25 / 27 + x) * 2 / 27 / (1 - pow(25 / 27, n)) AS ewm_26
    FROM closes
),
lines AS (
    SELECT *, ewm_12 - ewm_26 AS macd,
        list(ewm_12 - ewm_26) OVER (PARTITION BY symbol ORDER BY n ROWS 200 PRECEDING) AS xs
    FROM means
),
with_macd AS (
    SELECT * EXCLUDE (xs),
        list_reduce(xs, lambda s, x: s * 8 / 10 + x) * 2 / 10 / (1 - pow(8 / 10, n)) AS macd_signal
    FROM lines
)
"""

# Requires the same ``series`` CTE, with an additional ``volume`` column.
INDICATOR_CTES = f"""
{_MACD_CTES},
steps AS (
    SELECT *, coalesce(close_price - lag(close_price) OVER w, 0) AS step,
        close_price / lag(close_price) OVER w - 1 AS price_change,
        close_price / lag(close_price, 5) OVER w - 1 AS price_change_5d,
        close_price / lag(close_price, 4) OVER w - 1 AS week_change,
        close_price / first(close_price) OVER w - 1 AS period_change,
        avg(volume::DOUBLE) OVER (PARTITION BY symbol) AS avg_volume,
        lead(n) OVER w IS NULL AS is_latest
    FROM with_macd WINDOW w AS (PARTITION BY symbol ORDER BY n)
),
indicators AS (
    SELECT *,
        if(n >= 5, avg(close_price) OVER (w ROWS 4 PRECEDING), NULL) AS ma_5,
        if(n >= 20, avg(close_price) OVER (w ROWS 19 PRECEDING), NULL) AS ma_20,
        if(n >= 50, avg(close_price) OVER (w ROWS 49 PRECEDING), NULL) AS ma_50,
        if(n >= 14, 100 * sum(greatest(step, 0)) OVER (w ROWS 13 PRECEDING)
            / nullif(sum(abs(step)) OVER (w ROWS 13 PRECEDING), 0), NULL) AS rsi,
        ma_20 + 2 * stddev_samp(close_price) OVER (w ROWS 19 PRECEDING) AS bb_upper,
        ma_20 - 2 * stddev_samp(close_price) OVER (w ROWS 19 PRECEDING) AS bb_lower,
        if(count(volume) OVER (w ROWS 19 PRECEDING) = 20,
            avg(volume::DOUBLE) OVER (w ROWS 19 PRECEDING), NULL) AS volume_ma,
        volume / nullif(volume_ma, 0) AS volume_ratio,
        if(n > 20, stddev_samp(price_change) OVER (w ROWS 19 PRECEDING), NULL) AS volatility
    FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY n)
),
measures AS (
    SELECT symbol, "at", is_latest,
        unnest(['price_change', 'volume_spike', 'rsi_overbought', 'rsi_oversold',
            'high_volatility']) AS alert_kind,
        unnest([100 * price_change, volume_ratio, rsi, rsi, volatility]) AS value,
        unnest([5, 2, 70, 30, 0.02]::DOUBLE[]) AS threshold
    FROM indicators
),
alerts AS (
    SELECT *,
        if(alert_kind = 'price_change' AND abs(value) > 10 + 1e-9, 'high', 'medium') AS severity
    FROM measures
    WHERE CASE alert_kind WHEN 'rsi_oversold' THEN threshold - value
        WHEN 'price_change' THEN abs(value) - threshold ELSE value - threshold END > 1e-9
)
"""

_HISTORY_CTES = (
    f'{BAR_CTES}, series AS (SELECT *, bar_date AS "at" FROM bars), {INDICATOR_CTES}'
)

_PROFILE_CTES = """
documents AS (
    SELECT * FROM company_info WHERE if(json_valid(info), json_type(info) = 'OBJECT', false)
    QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY symbol)
),
profiles AS (
    SELECT symbol, coalesce(info ->> 'longName', 'N/A') AS name,
        coalesce(info ->> 'sector', 'N/A') AS sector,
        coalesce(info ->> 'industry', 'N/A') AS industry,
        coalesce(if(json_type(info, 'marketCap') LIKE '%INT',
            try_cast(info ->> 'marketCap' AS BIGINT), 0), 0) AS market_cap,
        coalesce(if(json_type(info, 'fullTimeEmployees') LIKE '%INT',
            try_cast(info ->> 'fullTimeEmployees' AS BIGINT), 0), 0) AS employees,
        coalesce(info ->> 'website', 'N/A') AS website,
        coalesce(info ->> 'longBusinessSummary', 'N/A') AS description,
        coalesce(info ->> 'country', 'N/A') AS country,
        coalesce(info ->> 'currency', 'N/A') AS currency,
        coalesce(info ->> 'exchange', 'N/A') AS exchange, fetched_at
    FROM documents
)
"""

_LATEST_BAR_CTES = f"""
{INDICATOR_CTES}, {_PROFILE_CTES},
latest AS (SELECT *, coalesce(100 * price_change, 0) AS change FROM indicators WHERE is_latest)
"""

_QUARTER_CTES = f"""
{BAR_CTES},
series AS (
    SELECT *, bar_date AS "at" FROM bars WHERE bar_date BETWEEN '2025-04-01' AND '2025-06-30'
),
{_LATEST_BAR_CTES}
"""

COMPANY_PROFILES = f"WITH {_PROFILE_CTES} SELECT * FROM profiles"

TECHNICAL_INDICATORS = f"""
WITH {_HISTORY_CTES}
SELECT symbol, bar_date, close_price, volume, ma_5, ma_20, ma_50, rsi, ma_20 AS bb_middle,
    bb_upper, bb_lower, macd, macd_signal, macd - macd_signal AS macd_histogram, volume_ma,
    volume_ratio, price_change, price_change_5d, volatility
FROM indicators
"""

MARKET_ANOMALY_BACKFILL = f"""
WITH {_HISTORY_CTES} SELECT symbol, "at" AS bar_date, alert_kind, severity, value, threshold FROM alerts
"""

# Omits the job's ``message`` column.
MARKET_MONITORING_RUN = f"""
WITH {_QUARTER_CTES}
SELECT symbol, alert_kind, "at" AS bar_date, 'data_quality' AS alert_type, severity, value,
    threshold
FROM alerts WHERE is_latest
"""

_PERFORMANCE_QUERY = """
SELECT symbol, name AS company_name, n AS bar_count, "at" AS latest_date,
    close_price AS current_price, step AS day_change, change AS day_change_percent,
    if(n > 5, 100 * week_change, 0) AS week_change_percent,
    100 * period_change AS month_change_percent, volume, avg_volume, rsi, volatility,
    CASE WHEN volatility > 0.03 THEN 'high' WHEN volatility > 0.02 THEN 'medium'
        ELSE 'low' END AS risk_level
FROM latest LEFT JOIN profiles USING (symbol)
"""

_RECOMMENDATIONS_QUERY = """
SELECT symbol, if(ma_5 > ma_20 AND ma_20 > ma_50, 'bullish', 'bearish') AS trend,
    CASE WHEN round(rsi, 9) > 70 THEN 'overbought' WHEN round(rsi, 9) < 30 THEN 'oversold'
        ELSE 'neutral' END AS rsi_signal,
    CASE WHEN close_price > bb_upper THEN 'upper' WHEN close_price < bb_lower THEN 'lower'
        ELSE 'middle' END AS bollinger_position,
    if(macd - macd_signal > 1e-9 * close_price, 'bullish', 'bearish') AS macd_trend,
    string_split(concat_ws(' ',
        if(trend = 'bullish', 'buy_on_dips', 'consider_selling'),
        if(rsi_signal = 'overbought', 'take_profits', NULL),
        if(rsi_signal = 'oversold', 'buying_opportunity', NULL),
        if(volume > 1.5 * avg_volume, 'high_volume', NULL),
        if(volatility > 0.03, 'use_stop_loss', NULL),
        if(abs(round(price_change, 9)) > 0.10, 'monitor_closely', NULL)), ' ') AS advice
FROM latest
"""

MARKET_ANALYSIS_REPORT = f"WITH {_QUARTER_CTES} {_PERFORMANCE_QUERY}"
MARKET_RECOMMENDATIONS = f"WITH {_QUARTER_CTES} {_RECOMMENDATIONS_QUERY}"

_PRICE_CHANGE_AGGREGATES = """
    min(change) AS min_change_percent, max(change) AS max_change_percent,
    avg(change) AS avg_change_percent
"""

MARKET_OVERALL_SUMMARY = f"""
WITH {_QUARTER_CTES}, summary AS (
    SELECT count(*) AS total_symbols,
        (SELECT count(*) FROM alerts WHERE is_latest) AS total_alerts,
        (SELECT count(DISTINCT symbol) FROM alerts WHERE is_latest) AS symbols_with_alerts,
        avg(volatility) AS average_volatility, avg(rsi) AS average_rsi, {_PRICE_CHANGE_AGGREGATES}
    FROM latest
)
SELECT *, CASE WHEN average_volatility > 0.03 OR total_alerts > 3 THEN 'high'
    WHEN average_volatility > 0.02 OR total_alerts > 1 THEN 'medium'
    ELSE 'low' END AS risk_assessment
FROM summary
"""

SECTOR_MARKET_SUMMARY = f"""
WITH {_QUARTER_CTES}
SELECT coalesce(sector, 'N/A') AS sector, count(*) AS symbols,
    count(*) FILTER (abs(change) > 5 + 1e-9) AS big_movers, {_PRICE_CHANGE_AGGREGATES},
    sum(change * market_cap) FILTER (market_cap > 0) / sum(market_cap) FILTER (market_cap > 0)
        AS weighted_change_percent
FROM latest LEFT JOIN profiles USING (symbol) GROUP BY 1
"""

_SNAPSHOT_CTES = f"""
{BAR_CTES}, saved AS (
    SELECT *, strftime(run, '%Y%m%d_000000') AS run_stamp
    FROM bars JOIN unnest(['2025-05-01', '2025-06-01', '2025-07-01']::DATE[]) AS runs(run)
        ON bar_date >= run - INTERVAL 3 MONTH AND bar_date < run
)
"""

SNAPSHOT_EXPORT = f"""
WITH {_SNAPSHOT_CTES}
SELECT symbol, run_stamp, 'stock_data' AS data_type, count(*) AS records_count,
    min(bar_date) AS start_date, max(bar_date) AS end_date
FROM saved GROUP BY symbol, run_stamp
"""

SNAPSHOT_RELOAD = f"""
WITH {_SNAPSHOT_CTES}
SELECT symbol, bar_date, open_price, high_price, low_price, close_price, volume, data_fetched_at,
    count(*) AS snapshots, max(run_stamp) AS last_run_stamp
FROM saved GROUP BY ALL
"""

SNAPSHOT_ARCHIVE = f"""
WITH {_SNAPSHOT_CTES}
SELECT run_stamp, (DATE '2025-07-01' - run)::INT AS age_days, age_days > 30 AS archived,
    count(DISTINCT symbol) AS symbols, count(*) AS records_count,
    coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM saved GROUP BY run_stamp, run
"""

BARS_CALENDAR_RESAMPLE = f"""
WITH {BAR_CTES}, bucketed AS (
    SELECT *, unnest(['5d', '1wk', '1mo', '3mo']) AS bar_interval,
        unnest([time_bucket(INTERVAL 5 DAY, bar_date, DATE '1970-01-01'),
            date_trunc('week', bar_date), date_trunc('month', bar_date),
            date_trunc('quarter', bar_date)])::DATE AS bucket_start
    FROM bars
)
SELECT symbol, bar_interval, bucket_start,
    first(open_price ORDER BY bar_date) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY bar_date) AS close_price, sum(volume)::BIGINT AS volume,
    count(*) AS bar_count
FROM bucketed GROUP BY symbol, bar_interval, bucket_start
"""

TICK_CTES = """
ticks AS (SELECT DISTINCT * FROM price_ticks WHERE isfinite(price) AND price > 0),
tick_bars AS (
    SELECT symbol, if(minutes = 1440, '1d', minutes || 'm') AS bar_interval,
        time_bucket(to_minutes(minutes), ts, TIMESTAMP '1970-01-01') AS bucket_start,
        first(price ORDER BY ts, tick_id) AS open_price, max(price) AS high_price,
        min(price) AS low_price, last(price ORDER BY ts, tick_id) AS close_price,
        sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS tick_count
    FROM (SELECT *, unnest([1, 2, 5, 15, 30, 60, 90, 1440]) AS minutes FROM ticks)
    GROUP BY 1, 2, 3
)
"""

TICKS_INTRADAY_RESAMPLE = f"WITH {TICK_CTES} SELECT * FROM tick_bars"

INTRADAY_ANOMALIES = f"""
WITH {TICK_CTES},
series AS (SELECT *, bucket_start AS "at" FROM tick_bars WHERE bar_interval = '5m'),
{INDICATOR_CTES}
SELECT symbol, "at" AS bucket_start, alert_kind, severity, value, threshold FROM alerts
"""

TICK_MACD = f"""
WITH {TICK_CTES}, series AS (SELECT *, price AS close_price, (ts, tick_id) AS "at" FROM ticks),
{_MACD_CTES}
SELECT tick_id, symbol, ts, price, ewm_12, ewm_26, macd, macd_signal,
    macd - macd_signal AS macd_histogram
FROM with_macd
"""


def _interval_analysis_sql(period: str, interval: str, series_query: str) -> str:
    return f"""
    WITH {BAR_CTES}, {TICK_CTES}, series AS ({series_query}), {_LATEST_BAR_CTES},
    raised AS (
        SELECT symbol, list(alert_kind ORDER BY alert_kind) AS kinds
        FROM alerts WHERE is_latest GROUP BY symbol
    )
    SELECT '{period}' AS period, '{interval}' AS bar_interval, symbol, company_name, bar_count,
        latest_date::TIMESTAMP AS latest_bar, current_price, day_change_percent,
        week_change_percent, month_change_percent, volume, avg_volume, rsi, volatility, risk_level,
        trend, coalesce(kinds, []) AS alerts, advice
    FROM ({_PERFORMANCE_QUERY}) JOIN ({_RECOMMENDATIONS_QUERY}) USING (symbol) LEFT JOIN raised USING (symbol)
    """


def _calendar_series_sql(unit: str, start_date: str) -> str:
    return f"""
    SELECT symbol, date_trunc('{unit}', bar_date) AS "at", sum(volume)::BIGINT AS volume,
        last(close_price ORDER BY bar_date) AS close_price
    FROM bars WHERE bar_date BETWEEN '{start_date}' AND '2025-06-30' GROUP BY 1, 2
    """


_15M_BARS_QUERY = """
    SELECT *, bucket_start AS "at" FROM tick_bars
    WHERE bar_interval = '15m' AND bucket_start::DATE BETWEEN '2025-06-26' AND '2025-06-30'
"""

MARKET_INTERVAL_ANALYSIS = f"""
({_interval_analysis_sql("5d", "15m", _15M_BARS_QUERY)})
UNION ALL ({_interval_analysis_sql("6mo", "1d", _calendar_series_sql("day", "2025-01-01"))})
UNION ALL ({_interval_analysis_sql("2y", "1wk", _calendar_series_sql("week", "2023-07-01"))})
UNION ALL ({_interval_analysis_sql("max", "1mo", _calendar_series_sql("month", "-infinity"))})
"""
