"""Technical indicators for the price monitor. Rolling ones are null until their window is full."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from martlet.functions.numbers import percent_of
from martlet.operators.keyed import repartition_by_keys
from martlet.operators.prices.bars import DAILY_SERIES
from martlet.operators.prices.staging import (
    MA_WINDOW_SIZES,
    bollinger_bands,
    correct_ma_rounding,
)
from martlet.operators.series import Series, ewm, ewm_lookback

INDICATOR_COLUMNS = """
    ma_5 ma_20 ma_50 rsi bb_middle bb_upper bb_lower macd macd_signal macd_histogram volume_ma
    volume_ratio price_change price_change_5d volatility
""".split()

FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9

# Number of preceding rows needed by the alert indicators and the exponential moving averages.
ALERT_LOOKBACK = 20
MACD_LOOKBACK = ewm_lookback(SLOW_SPAN)


def sma(series: Series, window_size: int) -> Column:
    """Return the simple moving average of the last ``window_size`` closing prices."""
    return _null_before_bar(
        series, window_size, avg("close_price").over(series.trailing(window_size))
    )


def rolling_close_stddev(series: Series, window_size: int = 20) -> Column:
    """Return the sample standard deviation of the last ``window_size`` closing prices."""
    return _null_before_bar(
        series,
        window_size,
        stddev_samp("close_price").over(series.trailing(window_size)),
    )


def rolling_volume_mean(series: Series, window_size: int = 20) -> Column:
    """Return the mean of the last ``window_size`` volumes, or null if any of them is null."""
    window = series.trailing(window_size)
    return when(count("volume").over(window) == window_size, avg("volume").over(window))


def returns(series: Series, bars: int = 1) -> Column:
    """Return the fractional change in closing price over ``bars`` bars."""
    return try_divide("close_price", series.earlier("close_price", bars)) - 1


def rsi(series: Series, price_diff: Column, window_size: int = 14) -> Column:
    """Return the relative strength index over ``window_size`` bars, or null if the price is flat.

    Uses unsmoothed sums, and treats the first bar's null price difference as 0.
    """
    window = series.trailing(window_size)
    zero = lit(0.0)
    gains = F.sum(greatest(price_diff, zero)).over(window)
    total_abs_change = F.sum(F.abs(price_diff)).over(window)
    return _null_before_bar(series, window_size, percent_of(gains, total_abs_change))


def return_volatility(
    series: Series, return_col: Column, window_size: int = 20
) -> Column:
    """Compute the sample standard deviation of the last ``window_size`` returns, not annualised."""
    return _null_before_bar(
        series,
        window_size + 1,
        stddev_samp(return_col).over(series.trailing(window_size)),
    )


def macd(
    rows: DataFrame,
    series: Series = DAILY_SERIES,
    price: str = "close_price",
    fast: int = FAST_SPAN,
    slow: int = SLOW_SPAN,
    signal: int = SIGNAL_SPAN,
) -> DataFrame:
    """Add the fast and slow EMAs, their difference ``macd``, its signal line and its histogram."""
    macd_line = col(f"ewm_{fast}") - col(f"ewm_{slow}")
    ewm_specs = {f"ewm_{span}": (col(price), span) for span in (fast, slow)}
    return ewm(rows, series, ewm_specs, {"macd_signal": (macd_line, signal)}).select(
        *rows.columns,
        *ewm_specs,
        macd_line.alias("macd"),
        "macd_signal",
        (macd_line - col("macd_signal")).alias("macd_histogram"),
    )


def alert_indicators(bars: DataFrame, series: Series = DAILY_SERIES) -> DataFrame:
    """Add the indicators used by the alert rules."""
    price_diff = col("close_price") - series.earlier("close_price")
    base_cols = {
        "price_change": returns(series),
        "volume_ma": rolling_volume_mean(series),
        "_step": price_diff,
    }
    indicator_cols = {
        "rsi": rsi(series, col("_step")),
        "volatility": return_volatility(series, col("price_change")),
        "volume_ratio": try_divide("volume", "volume_ma"),
    }
    return bars.withColumns(base_cols).withColumns(indicator_cols).drop("_step")


def with_technical_indicators(
    bars: DataFrame, series: Series = DAILY_SERIES
) -> DataFrame:
    """Add all of ``INDICATOR_COLUMNS``. Every bar must have a non-null closing price.

    Requires a single shuffle, and Spark prunes any indicators that are not selected.
    """
    window_cols = {f"ma_{size}": sma(series, size) for size in MA_WINDOW_SIZES}
    window_cols |= {
        "_deviation": rolling_close_stddev(series),
        "price_change_5d": returns(series, 5),
    }
    macd_df = macd(repartition_by_keys(bars, *series.keys), series)
    rolling_df = alert_indicators(macd_df.withColumns(window_cols), series)
    bollinger_df = correct_ma_rounding(rolling_df).withColumns(
        bollinger_bands(col("ma_20"), col("_deviation"))
    )
    return bollinger_df.select(*bars.columns, *INDICATOR_COLUMNS)


def _null_before_bar(series: Series, min_periods: int, value: Column) -> Column:
    return when(series.position() >= min_periods, value)
