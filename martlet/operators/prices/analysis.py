"""Monitoring analysis of each symbol's latest bar, plus market and sector summaries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from martlet.functions.labels import all_matching_labels, first_matching_label
from martlet.functions.numbers import FLOAT_TOLERANCE, round_float_noise, percent_change
from martlet.functions.signals import (
    HIGH_VOLATILITY,
    MEDIUM_VOLATILITY,
    rsi_signal,
    volatility_level,
)
from martlet.functions.times import timestamp_literal
from martlet.operators.keyed import latest_per_key
from martlet.operators.prices.anomalies import (
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    build_alert_array,
)
from martlet.operators.prices.bars import DAILY_SERIES
from martlet.operators.prices.indicators import INDICATOR_COLUMNS
from martlet.operators.prices.profiles import NOT_AVAILABLE

PERFORMANCE_COLUMNS = """
    bar_count latest_date current_price day_change day_change_percent week_change_percent
    month_change_percent volume avg_volume rsi volatility
""".split()
TECHNICAL_COLUMNS = ["trend", "rsi_signal", "bollinger_position", "macd_trend"]

_BARS_PER_WEEK = 5


def compute_performance_metrics(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its price changes, average volume and bar count.

    The weekly change spans the last five bars and requires at least six. The monthly change spans
    all input bars. A change defaults to 0 when its baseline bar is missing.
    """
    week_start_close = DAILY_SERIES.earlier("close_price", _BARS_PER_WEEK - 1)
    lagged_closes = {
        "_day": DAILY_SERIES.earlier("close_price"),
        "_week": when(DAILY_SERIES.position() > _BARS_PER_WEEK, week_start_close),
    }
    latest_bars = latest_per_key(
        bars.withColumns(lagged_closes),
        ["symbol"],
        "bar_date",
        bar_count=count("*"),
        avg_volume=avg("volume"),
        _month=min_by("close_price", "bar_date"),
    )
    close = col("close_price")
    changes = {"day_change": zeroifnull(close - col("_day"))}
    for period in ("day", "week", "month"):
        changes[f"{period}_change_percent"] = zeroifnull(
            percent_change(close, col(f"_{period}"))
        )
    return (
        latest_bars.withColumns(changes)
        .withColumnsRenamed({"bar_date": "latest_date", "close_price": "current_price"})
        .drop("_day", "_week", "_month")
    )


def technical_summary(latest_bars: DataFrame) -> DataFrame:
    """Add ``TECHNICAL_COLUMNS``. The trend defaults to bearish when history is insufficient."""
    price = col("current_price")
    is_uptrend = (col("ma_5") > col("ma_20")) & (col("ma_20") > col("ma_50"))
    band_breakouts = {
        "upper": price > col("bb_upper"),
        "lower": price < col("bb_lower"),
    }
    is_macd_positive = col("macd_histogram") > price * FLOAT_TOLERANCE
    return latest_bars.withColumns(
        {
            "trend": first_matching_label({"bullish": is_uptrend}, "bearish"),
            "rsi_signal": rsi_signal(round_float_noise(col("rsi"))),
            "bollinger_position": first_matching_label(band_breakouts, "middle"),
            "macd_trend": first_matching_label(
                {"bullish": is_macd_positive}, "bearish"
            ),
        }
    )


def build_recommendations(thresholds: AlertThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Build an array of recommendation codes from the technical summary, most general first."""
    trend = col("trend")
    signal = col("rsi_signal")
    abs_price_change = F.abs(round_float_noise(col("price_change")))
    return all_matching_labels(
        {
            "buy_on_dips": trend == "bullish",
            "consider_selling": trend == "bearish",
            "take_profits": signal == "overbought",
            "buying_opportunity": signal == "oversold",
            "high_volume": col("volume") > col("avg_volume") * 1.5,
            "use_stop_loss": col("volatility") > HIGH_VOLATILITY,
            "monitor_closely": abs_price_change
            > thresholds.severe_price_change_percent / 100,
        }
    )


def analyse_symbols(
    indicators: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one flat row per symbol with performance, technical summary, risk, anomalies and advice.

    Missing indicator columns default to 0 in the summary and do not trigger alerts.
    """
    defaults = {
        name: lit(0.0) for name in INDICATOR_COLUMNS if name not in indicators.columns
    }
    return technical_summary(
        compute_performance_metrics(indicators).withColumns(defaults)
    ).withColumns(
        {
            "risk_level": volatility_level(col("volatility")),
            "anomalies": build_alert_array(indicators.columns, thresholds),
            "advice": build_recommendations(thresholds),
        }
    )


def build_analysis_report(
    analysis: DataFrame, profiles: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one nested report per symbol. ``profile`` is null if the company has no profile."""
    nested_profiles = profiles.select(
        "symbol", struct(*profiles.columns[1:]).alias("profile")
    )
    return analysis.join(nested_profiles, "symbol", "left").select(
        "symbol",
        timestamp_literal(as_of).alias("generated_at"),
        "profile",
        struct(*PERFORMANCE_COLUMNS).alias("performance"),
        struct(*TECHNICAL_COLUMNS, "ma_20", "ma_50").alias("technical_summary"),
        struct(col("risk_level").alias("level"), "volatility", "rsi").alias("risk"),
        "anomalies",
        "advice",
    )


def extract_latest_anomalies(reports: DataFrame) -> DataFrame:
    """Explode the output of ``build_analysis_report`` into one row per alert."""
    return reports.select(
        "symbol", col("performance.latest_date").alias("bar_date"), inline("anomalies")
    )


def summarize_market(analysis: DataFrame) -> DataFrame:
    """Aggregate all symbols into a single market summary row.

    Averages ignore nulls, so a symbol with insufficient history does not null out the result.
    """
    alert_count = size("anomalies")
    summary = analysis.agg(
        count("*").alias("total_symbols"),
        zeroifnull(F.sum(alert_count)).alias("total_alerts"),
        count_if(alert_count > 0).alias("symbols_with_alerts"),
        avg("volatility").alias("average_volatility"),
        avg("rsi").alias("average_rsi"),
        *_price_change_aggregates(),
    )
    volatility = col("average_volatility")
    total_alerts = col("total_alerts")
    risk_conditions = {
        "high": (volatility > HIGH_VOLATILITY) | (total_alerts > 3),
        "medium": (volatility > MEDIUM_VOLATILITY) | (total_alerts > 1),
    }
    return summary.withColumn(
        "risk_assessment", first_matching_label(risk_conditions, "low")
    )


def summarize_sectors(
    performance: DataFrame,
    profiles: DataFrame,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Aggregate the latest price changes by sector, both unweighted and weighted by market cap."""
    change = col("day_change_percent")
    weight = when(col("market_cap") > 0, col("market_cap").cast("double"))
    return (
        performance.join(profiles, "symbol", "left")
        .fillna({"sector": NOT_AVAILABLE})
        .groupBy("sector")
        .agg(
            count("*").alias("symbols"),
            count_if(
                F.abs(change) > thresholds.price_change_percent + FLOAT_TOLERANCE
            ).alias("big_movers"),
            *_price_change_aggregates(),
            (F.sum(change * weight) / F.sum(weight)).alias("weighted_change_percent"),
        )
    )


def _price_change_aggregates() -> list[Column]:
    return [
        F.min("day_change_percent").alias("min_change_percent"),
        F.max("day_change_percent").alias("max_change_percent"),
        avg("day_change_percent").alias("avg_change_percent"),
    ]
