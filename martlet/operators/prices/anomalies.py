"""Threshold-based alert rules for price, volume, RSI and volatility."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from martlet.functions.numbers import FLOAT_TOLERANCE, finite
from martlet.functions.signals import MEDIUM_VOLATILITY, RSI_OVERBOUGHT, RSI_OVERSOLD


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds that a metric must cross to trigger an alert."""

    price_change_percent: float = 5.0
    severe_price_change_percent: float = 10.0
    volume_ratio: float = 2.0
    rsi_overbought: float = RSI_OVERBOUGHT
    rsi_oversold: float = RSI_OVERSOLD
    volatility: float = MEDIUM_VOLATILITY


DEFAULT_THRESHOLDS = AlertThresholds()


def build_alert_array(
    columns: Sequence[str], thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Build a bar's alerts as an array of ``(alert_kind, severity, value, threshold)`` structs.

    A rule does not trigger if its indicator is null or missing from ``columns``.
    """

    def get_indicator(name: str) -> Column:
        return finite(col(name)) if name in columns else lit(None).cast("double")

    change_percent = get_indicator("price_change") * 100
    volume_ratio, rsi, volatility = map(
        get_indicator, ("volume_ratio", "rsi", "volatility")
    )
    is_severe = (
        F.abs(change_percent) > thresholds.severe_price_change_percent + FLOAT_TOLERANCE
    )
    alerts = [
        _build_alert(
            "price_change",
            change_percent,
            thresholds.price_change_percent,
            F.abs(change_percent),
            is_severe,
        ),
        _build_alert("volume_spike", volume_ratio, thresholds.volume_ratio),
        _build_alert("rsi_overbought", rsi, thresholds.rsi_overbought),
        _build_alert("rsi_oversold", rsi, thresholds.rsi_oversold, below=True),
        _build_alert("high_volatility", volatility, thresholds.volatility),
    ]
    return array_compact(array(*alerts))


def detect_anomalies(
    indicators: DataFrame,
    keys: Sequence[str],
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per triggered alert, with the ``keys`` columns of its bar."""
    return indicators.select(
        *keys, inline(build_alert_array(indicators.columns, thresholds))
    )


def _build_alert(
    kind: str,
    value: Column,
    threshold: float,
    metric: Column | None = None,
    is_severe: Column | None = None,
    below: bool = False,
) -> Column:
    metric = value if metric is None else metric
    is_triggered = (
        metric < threshold - FLOAT_TOLERANCE
        if below
        else metric > threshold + FLOAT_TOLERANCE
    )
    severity = (
        lit("medium")
        if is_severe is None
        else when(is_severe, "high").otherwise("medium")
    )
    alert = struct(
        lit(kind).alias("alert_kind"),
        severity.alias("severity"),
        value.alias("value"),
        lit(float(threshold)).alias("threshold"),
    )
    return when(is_triggered, alert)
