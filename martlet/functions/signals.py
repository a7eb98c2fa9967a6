"""Rules that derive classifications and trading signals from price indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.labels import first_matching_label

RSI_OVERBOUGHT = 70
RSI_OVERSOLD = 30
HIGH_VOLATILITY = 0.03
MEDIUM_VOLATILITY = 0.02
HIGH_VOLUME_LABELS = ["exceptional_volume", "high_volume"]


def candle_color(open_price: Column, close: Column) -> Column:
    return first_matching_label(
        {"green": close > open_price, "red": close < open_price}, "neutral"
    )


def market_session(fetched_at: Column) -> Column:
    """Classify a bar's fetch time by part of day. Null timestamps default to evening."""
    hour = F.hour(fetched_at)
    return first_matching_label(
        {"morning": hour < 12, "afternoon": hour < 16}, "evening"
    )


def trend_direction(close: Column, short_ma: Column, long_ma: Column) -> Column:
    """Return bullish or bearish if the close, short MA and long MA are strictly ordered."""
    rising = (close > short_ma) & (short_ma > long_ma)
    falling = (close < short_ma) & (short_ma < long_ma)
    return first_matching_label({"bullish": rising, "bearish": falling}, "neutral")


def crossover_trend(short_ma: Column, long_ma: Column) -> Column:
    """Classify the trend from the two moving averages only, ignoring the close."""
    rules = {"bullish": short_ma > long_ma, "bearish": short_ma < long_ma}
    return first_matching_label(rules, "neutral")


def rsi_signal(rsi: Column) -> Column:
    rules = {"overbought": rsi > RSI_OVERBOUGHT, "oversold": rsi < RSI_OVERSOLD}
    return first_matching_label(rules, "neutral")


def volatility_level(volatility: Column) -> Column:
    rules = {
        "high": volatility > HIGH_VOLATILITY,
        "medium": volatility > MEDIUM_VOLATILITY,
    }
    return first_matching_label(rules, "low")


def volume_classification(ratio: Column) -> Column:
    rules = {"high": ratio > 2, "above_average": ratio > 1.5, "low": ratio < 0.5}
    return first_matching_label(rules, "normal")


def daily_performance(percent: Column) -> Column:
    """Classify the daily percent change. Zero maps to ``small_loss``, null to ``strong_loss``."""
    rules = {
        "strong_gain": percent > 5,
        "moderate_gain": percent > 2,
        "small_gain": percent > 0,
        "small_loss": percent > -2,
        "moderate_loss": percent > -5,
    }
    return first_matching_label(rules, "strong_loss")


def trend_strength(trend: Column, above_short: Column, above_long: Column) -> Column:
    """Classify a trend as strong if both close-above-MA flags (0 or 1) agree with its direction."""
    bullish = trend == "bullish"
    bearish = trend == "bearish"
    n_above = above_short + above_long
    rules = {
        "strong_bullish": bullish & (n_above == 2),
        "weak_bullish": bullish,
        "strong_bearish": bearish & (n_above == 0),
        "weak_bearish": bearish,
    }
    return first_matching_label(rules, "neutral")


def risk_level(volatility: Column, percent: Column) -> Column:
    """Classify risk: high needs both volatility and price change elevated, medium needs either."""
    abs_change = F.abs(percent)
    rules = {
        "high_risk": (volatility > HIGH_VOLATILITY) & (abs_change > 3),
        "medium_risk": (volatility > MEDIUM_VOLATILITY) | (abs_change > 2),
    }
    return first_matching_label(rules, "low_risk")


def volume_significance(volume: Column, avg_volume: Column) -> Column:
    rules = {
        "exceptional_volume": volume > avg_volume * 2,
        "high_volume": volume > avg_volume * 1.5,
        "low_volume": volume < avg_volume * 0.5,
    }
    return first_matching_label(rules, "normal_volume")


def trading_signal(
    trend: Column, rsi: Column, position: Column, significance: Column
) -> Column:
    """Return a buy signal on dips in an uptrend and a sell signal on rallies in a downtrend.

    With ``trend_direction`` as the trend the result is always hold: a bullish close is above the
    band midpoint, while a buy requires one below it. Use ``crossover_trend`` to get other signals.
    """
    bullish = trend == "bullish"
    bearish = trend == "bearish"
    high_volume = significance.isin(HIGH_VOLUME_LABELS)
    rules = {
        "strong_buy": bullish & (rsi < RSI_OVERSOLD) & (position < 0.2) & high_volume,
        "buy": bullish & (rsi < 50) & (position < 0.5),
        "strong_sell": bearish
        & (rsi > RSI_OVERBOUGHT)
        & (position > 0.8)
        & high_volume,
        "sell": bearish & (rsi > 50) & (position > 0.5),
    }
    return first_matching_label(rules, "hold")


def signal_confidence(trend: Column, rsi: Column, significance: Column) -> Column:
    """Rate how strongly trading volume confirms a signal."""
    bullish = trend == "bullish"
    bearish = trend == "bearish"
    rsi_extreme = (bullish & (rsi < RSI_OVERSOLD)) | (bearish & (rsi > RSI_OVERBOUGHT))
    rules = {
        "high": rsi_extreme & (significance == "exceptional_volume"),
        "medium": (bullish | bearish) & significance.isin(HIGH_VOLUME_LABELS),
    }
    return first_matching_label(rules, "low")
