"""The price performance fact table and trading signal screen, both built on the staging model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract, when

from martlet.functions import signals
from martlet.functions.numbers import round_float_noise, percent_change
from martlet.operators.prices.staging import RAW_BAR_SERIES
from martlet.operators.series import (
    BLOCK_ROWS,
    Series,
    find_skewed_keys,
    apply_over_series,
)
from martlet.sources.scratch import checkpoint_table

LAGS = (1, 5, 20)

_PASSTHROUGH_COLUMNS = """
    load_seq symbol trading_date close_price volume volatility_20d rsi_14 trend_direction
    rsi_signal volume_classification ma_20 ma_50 bb_position volume_ma_20 processed_at
""".split()

FACT_COLUMNS = """
    load_seq symbol trading_date close_price volume price_change_1d price_change_5d
    price_change_20d price_change_1d_percent price_change_5d_percent price_change_20d_percent
    volatility_20d rsi_14 trend_direction rsi_signal volume_classification ma_20 ma_50 bb_position
    daily_performance trend_strength risk_level volume_significance trading_signal
    signal_confidence above_ma_20 above_ma_50 ma_20_above_ma_50 volume_change_1d avg_volume_20d
    processed_at
""".split()


def price_changes(
    staged: DataFrame, series: Series, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add the closing price change and percent change per row lag, and the 1-row volume change."""
    close = col("close_price")
    lag_cols = {f"_close_{lag}": series.earlier("close_price", lag) for lag in lags}
    lag_cols["_volume"] = series.earlier("volume")
    change_cols = {"volume_change_1d": try_subtract("volume", "_volume")}
    for lag in lags:
        change_cols[f"price_change_{lag}d"] = close - col(f"_close_{lag}")
        change_cols[f"price_change_{lag}d_percent"] = percent_change(
            close, col(f"_close_{lag}")
        )
    return staged.withColumns(lag_cols).withColumns(change_cols).drop(*lag_cols)


def with_ma_flags(staged: DataFrame) -> DataFrame:
    """Add 0/1 flags comparing the closing price and its 20- and 50-bar moving averages."""
    close = col("close_price")
    short_ma = col("ma_20")
    long_ma = col("ma_50")
    flags = {
        "above_ma_20": close > short_ma,
        "above_ma_50": close > long_ma,
        "ma_20_above_ma_50": short_ma > long_ma,
    }
    return staged.withColumns(
        {name: when(flag, 1).otherwise(0) for name, flag in flags.items()}
    )


def fct_price_performance(staged: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build the fact table of lagged changes, labels and signals, reusing the staging shuffle."""
    base_df = staged.select(*_PASSTHROUGH_COLUMNS)
    skewed_symbols = find_skewed_keys(base_df, "symbol", block_rows)
    if skewed_symbols:
        # Splitting series into blocks scans the input repeatedly, and the input may be a view.
        base_df = checkpoint_table(base_df)
    changes_df = apply_over_series(
        base_df,
        RAW_BAR_SERIES,
        price_changes,
        skewed_symbols,
        max(LAGS),
        block_rows=block_rows,
    )
    daily_change_pct = round_float_noise(col("price_change_1d_percent"))
    trend = col("trend_direction")
    rsi = col("rsi_14")
    significance = signals.volume_significance(col("volume"), col("volume_ma_20"))
    derived_cols = {
        "daily_performance": signals.daily_performance(col("_day")),
        "trend_strength": signals.trend_strength(
            trend, col("above_ma_20"), col("above_ma_50")
        ),
        "risk_level": signals.risk_level(col("volatility_20d"), col("_day")),
        "volume_significance": significance,
        "trading_signal": signals.trading_signal(
            trend, rsi, col("bb_position"), significance
        ),
        "signal_confidence": signals.signal_confidence(trend, rsi, significance),
        "avg_volume_20d": col("volume_ma_20"),
    }
    return (
        with_ma_flags(changes_df)
        .withColumn("_day", daily_change_pct)
        .withColumns(derived_cols)
        .select(*FACT_COLUMNS)
    )


def screen_trading_signals(staged: DataFrame) -> DataFrame:
    """Return bars with a buy or sell signal, using the moving average crossover as the trend."""
    trend = signals.crossover_trend(col("ma_20"), col("ma_50"))
    rsi = col("rsi_14")
    significance = signals.volume_significance(col("volume"), col("volume_ma_20"))
    signal = signals.trading_signal(trend, rsi, col("bb_position"), significance)
    return staged.select(
        "load_seq",
        "symbol",
        "trading_date",
        "close_price",
        "rsi_14",
        "bb_position",
        trend.alias("trend"),
        signal.alias("trading_signal"),
        signals.signal_confidence(trend, rsi, significance).alias("signal_confidence"),
    ).filter(col("trading_signal") != "hold")
