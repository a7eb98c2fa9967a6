"""The price staging model: all valid raw bars, with candlestick metrics and indicators."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from martlet.functions import signals
from martlet.functions.numbers import percent_of, snap_to_target
from martlet.functions.times import timestamp_literal
from martlet.operators.prices.bars import filter_usable_bars
from martlet.operators.series import (
    BLOCK_ROWS,
    Series,
    find_skewed_keys,
    apply_over_series,
)

# Dates ingested more than once are not deduplicated, so the length of this series is unbounded.
RAW_BAR_SERIES = Series(("symbol",), ("trading_date", "load_seq"))
MA_WINDOW_SIZES = (5, 20, 50)

STAGING_COLUMNS = """
    load_seq symbol trading_date open_price high_price low_price close_price volume adjusted_close
    daily_change daily_change_percent daily_range daily_range_percent volume_millions candle_color
    market_session ma_5 ma_20 ma_50 volume_ma_20 volatility_20d rsi_14 bb_upper bb_lower bb_middle
    volume_ratio bb_position trend_direction rsi_signal volatility_level volume_classification
    data_fetched_at
""".split()


def clean_bars(raw: DataFrame) -> DataFrame:
    """Filter out invalid raw bars and rename ``bar_date`` to ``trading_date``."""
    return filter_usable_bars(raw).withColumnRenamed("bar_date", "trading_date")


def with_candle_metrics(bars: DataFrame) -> DataFrame:
    """Add per-bar candlestick metrics. The ``_percent`` columns are fractions of the open price."""
    open_price = col("open_price")
    close = col("close_price")
    change = close - open_price
    price_range = col("high_price") - col("low_price")
    return bars.withColumns(
        {
            "daily_change": change,
            "daily_change_percent": try_divide(change, open_price),
            "daily_range": price_range,
            "daily_range_percent": try_divide(price_range, open_price),
            "volume_millions": col("volume") / 1e6,
            "candle_color": signals.candle_color(open_price, close),
            "market_session": signals.market_session(col("data_fetched_at")),
        }
    )


def moving_averages(
    series: Series, window_sizes: Sequence[int] = MA_WINDOW_SIZES
) -> dict[str, Column]:
    """Return ``ma_<n>`` columns averaging the last ``n`` closes, allowing partial windows."""
    return {
        f"ma_{n}": avg("close_price").over(series.trailing(n)) for n in window_sizes
    }


def correct_ma_rounding(bars: DataFrame) -> DataFrame:
    """Snap near-equal moving averages to the close, so rounding error is not read as a trend."""
    ma_columns = [f"ma_{size}" for size in MA_WINDOW_SIZES]
    return bars.withColumns(
        {name: snap_to_target(col(name), col("close_price")) for name in ma_columns}
    )


def intraday_volatility(series: Series, window_size: int = 20) -> Column:
    """Compute the rolling sample stddev of open-to-close returns; null with fewer than two."""
    return stddev_samp("daily_change_percent").over(series.trailing(window_size))


def intraday_rsi(series: Series, window_size: int = 14) -> Column:
    """Compute the RSI of open-to-close returns: 0 with no gains, 100 with gains but no losses."""
    change = col("daily_change_percent")
    window = series.trailing(window_size)
    zero = lit(0.0)
    gains = F.sum(greatest(change, zero)).over(window)
    losses = F.sum(greatest(-change, zero)).over(window)
    return coalesce(percent_of(gains, gains + losses), zero)


def bollinger_bands(
    middle: Column, stddev: Column, num_stddev: float = 2
) -> dict[str, Column]:
    """Return Bollinger Bands ``num_stddev`` standard deviations above and below ``middle``."""
    offset = stddev * num_stddev
    return {
        "bb_middle": middle,
        "bb_upper": middle + offset,
        "bb_lower": middle - offset,
    }


def volume_profile(volume: Column, avg_volume: Column) -> dict[str, Column]:
    """Return the volume-to-average ratio (1 unless the average is positive) and its label."""
    ratio = when(avg_volume > 0, try_divide(volume, avg_volume)).otherwise(1.0)
    return {
        "volume_ratio": ratio,
        "volume_classification": signals.volume_classification(ratio),
    }


def stg_prices(
    raw: DataFrame, as_of: datetime, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build the price staging model. All window functions share one shuffle and one sort."""
    bars = clean_bars(raw)
    skewed_symbols = find_skewed_keys(bars, "symbol", block_rows)
    lookback = max(MA_WINDOW_SIZES) - 1
    staged = apply_over_series(
        bars,
        RAW_BAR_SERIES,
        _with_indicators,
        skewed_symbols,
        lookback,
        block_rows=block_rows,
    )
    return staged.select(
        *STAGING_COLUMNS, timestamp_literal(as_of).alias("processed_at")
    )


def _with_indicators(bars: DataFrame, series: Series) -> DataFrame:
    close = col("close_price")
    ma_20 = col("ma_20")
    rolling_df = with_candle_metrics(bars).withColumns(
        {
            **moving_averages(series),
            "volume_ma_20": avg("volume").over(series.trailing(20)),
            "volatility_20d": intraday_volatility(series),
            "rsi_14": intraday_rsi(series),
            "_deviation": stddev_samp(close).over(series.trailing(20)),
        }
    )
    bands = bollinger_bands(ma_20, col("_deviation"))
    bb_position = try_divide(
        close - bands["bb_lower"], bands["bb_upper"] - bands["bb_lower"]
    )
    return correct_ma_rounding(rolling_df).withColumns(
        {
            **bands,
            **volume_profile(col("volume"), col("volume_ma_20")),
            "bb_position": coalesce(bb_position, lit(0.5)),
            "trend_direction": signals.trend_direction(close, ma_20, col("ma_50")),
            "rsi_signal": signals.rsi_signal(col("rsi_14")),
            "volatility_level": signals.volatility_level(col("volatility_20d")),
        }
    )
