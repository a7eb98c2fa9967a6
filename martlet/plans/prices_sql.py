"""DuckDB reference queries for the price feed jobs, run against the source tables."""

BAR_CTES = """
feed AS (
    SELECT * REPLACE (
        if(isfinite(open_price), open_price, NULL) AS open_price,
        if(isfinite(high_price), high_price, NULL) AS high_price,
        if(isfinite(low_price), low_price, NULL) AS low_price,
        if(isfinite(close_price), close_price, NULL) AS close_price,
        if(isfinite(adjusted_close), adjusted_close, NULL) AS adjusted_close)
    FROM raw_bars
),
usable AS (
    SELECT * FROM feed WHERE symbol IS NOT NULL AND bar_date IS NOT NULL AND close_price > 0
),
bars AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, bar_date) AS versions FROM usable
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY symbol, bar_date)
)
"""

_STAGING_CTES = f"""
{BAR_CTES},
candles AS (
    SELECT *, (close_price - open_price) / nullif(open_price, 0) AS r FROM usable
),
windows AS (
    SELECT *,
        avg(close_price) OVER (w ROWS 4 PRECEDING) AS ma_5,
        avg(close_price) OVER (w ROWS 19 PRECEDING) AS ma_20,
        avg(close_price) OVER (w ROWS 49 PRECEDING) AS ma_50,
        avg(volume::DOUBLE) OVER (w ROWS 19 PRECEDING) AS volume_ma_20,
        stddev_samp(r) OVER (w ROWS 19 PRECEDING) AS volatility_20d,
        stddev_samp(close_price) OVER (w ROWS 19 PRECEDING) AS deviation,
        sum(if(r > 0, r, 0)) OVER (w ROWS 13 PRECEDING) AS gains,
        sum(if(r < 0, -r, 0)) OVER (w ROWS 13 PRECEDING) AS losses
    FROM candles WINDOW w AS (PARTITION BY symbol ORDER BY bar_date, load_seq)
),
staged AS (
    SELECT load_seq, symbol, bar_date AS trading_date, open_price, high_price, low_price,
        close_price, volume, adjusted_close,
        close_price - open_price AS daily_change, r AS daily_change_percent,
        high_price - low_price AS daily_range,
        daily_range / nullif(open_price, 0) AS daily_range_percent,
        volume / 1e6 AS volume_millions,
        CASE WHEN daily_change > 0 THEN 'green' WHEN daily_change < 0 THEN 'red'
            ELSE 'neutral' END AS candle_color,
        CASE WHEN hour(data_fetched_at) < 12 THEN 'morning'
            WHEN hour(data_fetched_at) < 16 THEN 'afternoon' ELSE 'evening' END AS market_session,
        ma_5, ma_20, ma_50, volume_ma_20, volatility_20d,
        if(gains = 0, 0, 100 * gains / (gains + losses)) AS rsi_14,
        ma_20 + 2 * deviation AS bb_upper, ma_20 - 2 * deviation AS bb_lower, ma_20 AS bb_middle,
        if(volume_ma_20 > 0, volume / volume_ma_20, 1) AS volume_ratio,
        coalesce((close_price - bb_lower) / nullif(bb_upper - bb_lower, 0), 0.5) AS bb_position,
        CASE WHEN close_price > ma_20 AND ma_20 > ma_50 THEN 'bullish'
            WHEN close_price < ma_20 AND ma_20 < ma_50 THEN 'bearish'
            ELSE 'neutral' END AS trend_direction,
        CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
            ELSE 'neutral' END AS rsi_signal,
        CASE WHEN volatility_20d > 0.03 THEN 'high' WHEN volatility_20d > 0.02 THEN 'medium'
            ELSE 'low' END AS volatility_level,
        CASE WHEN volume_ratio > 2 THEN 'high' WHEN volume_ratio > 1.5 THEN 'above_average'
            WHEN volume_ratio < 0.5 THEN 'low' ELSE 'normal' END AS volume_classification,
        data_fetched_at, TIMESTAMP '2025-07-01' AS processed_at
    FROM windows
)
"""

PRICE_STAGING_MODEL = f"WITH {_STAGING_CTES} SELECT * FROM staged"

_CONFIDENCE_EXPR = """
    CASE WHEN volume > 2 * volume_ma_20
            AND (trend = 'bullish' AND rsi_14 < 30 OR trend = 'bearish' AND rsi_14 > 70) THEN 'high'
        WHEN trend != 'neutral' AND volume > 1.5 * volume_ma_20 THEN 'medium'
        ELSE 'low' END AS signal_confidence
"""

PRICE_PERFORMANCE_FACT = f"""
WITH {_STAGING_CTES}, lagged AS (
    SELECT *, trend_direction AS trend, lag(close_price, 1) OVER w AS c1,
        lag(close_price, 5) OVER w AS c5, lag(close_price, 20) OVER w AS c20,
        volume - lag(volume) OVER w AS volume_change_1d,
        round((close_price - c1) / c1 * 100, 9) AS p
    FROM staged WINDOW w AS (PARTITION BY symbol ORDER BY trading_date, load_seq)
)
SELECT load_seq, symbol, trading_date, close_price, volume,
    close_price - c1 AS price_change_1d, close_price - c5 AS price_change_5d,
    close_price - c20 AS price_change_20d, price_change_1d / c1 * 100 AS price_change_1d_percent,
    price_change_5d / c5 * 100 AS price_change_5d_percent,
    price_change_20d / c20 * 100 AS price_change_20d_percent,
    volatility_20d, rsi_14, trend_direction, rsi_signal, volume_classification, ma_20, ma_50,
    bb_position,
    CASE WHEN p > 5 THEN 'strong_gain' WHEN p > 2 THEN 'moderate_gain' WHEN p > 0 THEN 'small_gain'
        WHEN p > -2 THEN 'small_loss' WHEN p > -5 THEN 'moderate_loss'
        ELSE 'strong_loss' END AS daily_performance,
    if(trend = 'neutral', trend, 'strong_' || trend) AS trend_strength,
    CASE WHEN volatility_20d > 0.03 AND abs(p) > 3 THEN 'high_risk'
        WHEN volatility_20d > 0.02 OR abs(p) > 2 THEN 'medium_risk'
        ELSE 'low_risk' END AS risk_level,
    CASE WHEN volume > 2 * volume_ma_20 THEN 'exceptional_volume'
        WHEN volume > 1.5 * volume_ma_20 THEN 'high_volume'
        WHEN volume < 0.5 * volume_ma_20 THEN 'low_volume'
        ELSE 'normal_volume' END AS volume_significance,
    'hold' AS trading_signal, {_CONFIDENCE_EXPR},
    (close_price > ma_20)::INT AS above_ma_20, (close_price > ma_50)::INT AS above_ma_50,
    (ma_20 > ma_50)::INT AS ma_20_above_ma_50, volume_change_1d, volume_ma_20 AS avg_volume_20d,
    processed_at
FROM lagged
"""

TRADING_SIGNAL_SCREEN = f"""
WITH {_STAGING_CTES}, trends AS (
    SELECT *, volume > 1.5 * volume_ma_20 AS heavy,
        CASE WHEN ma_20 > ma_50 THEN 'bullish' WHEN ma_20 < ma_50 THEN 'bearish' END AS trend
    FROM staged
)
SELECT load_seq, symbol, trading_date, close_price, rsi_14, bb_position, trend,
    CASE WHEN trend = 'bullish' AND rsi_14 < 30 AND bb_position < 0.2 AND heavy THEN 'strong_buy'
        WHEN trend = 'bullish' AND rsi_14 < 50 AND bb_position < 0.5 THEN 'buy'
        WHEN trend = 'bearish' AND rsi_14 > 70 AND bb_position > 0.8 AND heavy THEN 'strong_sell'
        WHEN trend = 'bearish' AND rsi_14 > 50 AND bb_position > 0.5 THEN 'sell'
        END AS trading_signal,
    {_CONFIDENCE_EXPR}
FROM trends WHERE trading_signal IS NOT NULL
"""

_VIOLATION_CTES = f"""
{BAR_CTES},
numbers AS (
    SELECT * FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        open_price, high_price, low_price, close_price, adjusted_close, volume))
),
broken AS (
    SELECT load_seq, column_name, if(value IS NULL, 'not_null', 'accepted_range') AS test,
        value AS bad_value
    FROM numbers WHERE value IS NULL OR value < 0 OR (value > 10000 AND column_name != 'volume')
    UNION ALL SELECT load_seq, 'symbol', 'not_null', NULL FROM feed WHERE symbol IS NULL
    UNION ALL SELECT load_seq, 'bar_date', 'not_null', NULL FROM feed WHERE bar_date IS NULL
    UNION ALL SELECT load_seq, 'data_fetched_at', 'not_null', NULL
    FROM feed WHERE data_fetched_at IS NULL
    UNION ALL SELECT load_seq, 'symbol', 'accepted_values', NULL
    FROM feed ANTI JOIN company_info USING (symbol) WHERE symbol IS NOT NULL
),
quarantine AS (
    SELECT load_seq, column_name, test, symbol, bar_date, bad_value
    FROM broken JOIN feed USING (load_seq)
)
"""

PRICE_SOURCE_QUARANTINE = f"WITH {_VIOLATION_CTES} SELECT * FROM quarantine"

PRICE_SOURCE_TESTS = f"""
WITH {_VIOLATION_CTES}, tests(column_name, test) AS (
    SELECT column_name, unnest(['not_null', 'accepted_range']) FROM unnest(
        ['open_price', 'high_price', 'low_price', 'close_price', 'adjusted_close', 'volume']
    ) AS numeric_columns(column_name)
    UNION ALL SELECT unnest(['symbol', 'bar_date', 'data_fetched_at']), 'not_null'
    UNION ALL SELECT 'symbol', 'accepted_values'
)
SELECT column_name, test,
    if(test = 'accepted_values', count(DISTINCT symbol), count(load_seq)) AS failures,
    count(load_seq) AS failing_rows, if(failures = 0, 'pass', 'fail') AS status
FROM tests LEFT JOIN quarantine USING (column_name, test) GROUP BY column_name, test
"""

PRICE_DUPLICATE_BARS = f"""
WITH {BAR_CTES}
SELECT symbol, bar_date, count(*) AS n_records, min(load_seq) AS first_load_seq,
    max(load_seq) AS last_load_seq, count(DISTINCT close_price) AS distinct_closes,
    distinct_closes > 1 AS conflicting
FROM feed WHERE symbol IS NOT NULL AND bar_date IS NOT NULL
GROUP BY symbol, bar_date HAVING count(*) > 1
"""

PRICE_HISTORY_MERGE = f"""
WITH {BAR_CTES}
SELECT symbol, bar_date, open_price, high_price, low_price, close_price, volume, adjusted_close,
    data_fetched_at, load_seq, versions
FROM bars
"""

PRICE_FEED_FRESHNESS = """
SELECT symbol, count(load_seq) AS row_count, max(bar_date) AS latest_date,
    24 * (DATE '2025-07-01' - latest_date) AS hours_old, hours_old <= 24 AS is_fresh,
    CASE WHEN is_fresh THEN 'PASS' WHEN NOT is_fresh THEN 'FAIL' ELSE 'ERROR' END AS status
FROM (SELECT symbol FROM raw_bars UNION SELECT symbol FROM company_info)
LEFT JOIN raw_bars USING (symbol)
WHERE symbol IS NOT NULL GROUP BY symbol
"""

PRICE_FEED_QUALITY_SCORES = f"""
WITH {BAR_CTES}, listed AS (
    SELECT *, [open_price, high_price, low_price, close_price, adjusted_close] AS prices
    FROM feed WHERE symbol IS NOT NULL
)
SELECT symbol, count(*) AS row_count,
    count(*) FILTER (list_count(prices) = 5 AND bar_date IS NOT NULL AND volume IS NOT NULL
        AND data_fetched_at IS NOT NULL) / count(*) AS completeness,
    count(*) FILTER ((list_min(prices) < 0 OR list_max(prices) > 10000 OR volume < 0) IS NOT TRUE)
        / count(*) AS validity,
    count(DISTINCT [bar_date]) / count(*) AS uniqueness,
    (completeness + validity + uniqueness) / 3 AS quality_score,
    CASE WHEN round(quality_score, 9) >= 0.95 THEN 'excellent'
        WHEN round(quality_score, 9) >= 0.85 THEN 'good'
        WHEN round(quality_score, 9) >= 0.70 THEN 'fair' ELSE 'poor' END AS quality_level
FROM listed GROUP BY symbol
"""

PRICE_PERIOD_SCAN = f"""
WITH {BAR_CTES}, periods(period, first_day) AS (VALUES
    ('1d', '2025-06-30'), ('5d', '2025-06-26'), ('1mo', '2025-06-01'), ('3mo', '2025-04-01'),
    ('6mo', '2025-01-01'), ('1y', '2024-07-01'), ('2y', '2023-07-01'), ('5y', '2020-07-01'),
    ('10y', '2015-07-01'), ('ytd', '2025-01-01'), ('max', '-infinity')
)
SELECT period, symbol, count(*) AS bar_count, min(bar_date) AS first_date,
    max(bar_date) AS last_date, arg_min(close_price, bar_date) AS first_close,
    arg_max(close_price, bar_date) AS last_close
FROM bars JOIN periods ON bar_date BETWEEN first_day::DATE AND '2025-06-30'
WHERE symbol IN (SELECT symbol FROM company_info) GROUP BY period, symbol
"""
