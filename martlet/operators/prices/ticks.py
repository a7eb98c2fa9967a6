"""Indicators for ticks and intraday bars, where the data can be heavily skewed by symbol."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from martlet.functions.times import micros_between
from martlet.operators.keyed import deduplicate_by_key
from martlet.operators.prices.bars import is_valid_price
from martlet.operators.prices.indicators import (
    ALERT_LOOKBACK,
    MACD_LOOKBACK,
    alert_indicators,
    macd,
)
from martlet.operators.prices.resample import tick_bars
from martlet.operators.series import (
    BLOCK_ROWS,
    Series,
    find_skewed_keys,
    apply_over_series,
)

TRADE_SERIES = Series(("symbol",), ("ts", "tick_id"))
INTRADAY_SERIES = Series(("symbol",), ("bucket_start",))


def clean_ticks(raw: DataFrame) -> DataFrame:
    """Keep ticks with a positive, finite price and deduplicate them. Supports streaming input."""
    return deduplicate_by_key(raw.filter(is_valid_price(col("price"))), "tick_id")


def compute_tick_macd(raw: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute EMAs and MACD for every valid tick, without resetting between trading days."""
    ticks = clean_ticks(raw).select("tick_id", "symbol", "ts", "price")
    skewed_symbols = find_skewed_keys(raw, "symbol", block_rows)
    add_macd = partial(macd, price="price")
    return apply_over_series(
        ticks,
        TRADE_SERIES,
        add_macd,
        skewed_symbols,
        MACD_LOOKBACK,
        block_rows=block_rows,
    )


def compute_intraday_indicators(
    raw: DataFrame, minutes: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Aggregate ticks into ``minutes``-minute bars and add the indicators used by alert rules."""
    bars = tick_bars(clean_ticks(raw), minutes)
    max_buckets = (
        ceil(micros_between(F.min("ts"), F.max("ts")) / (minutes * 60_000_000)) + 1
    )
    skewed_symbols = find_skewed_keys(raw, "symbol", block_rows, at_most=max_buckets)
    return apply_over_series(
        bars,
        INTRADAY_SERIES,
        alert_indicators,
        skewed_symbols,
        ALERT_LOOKBACK,
        block_rows=block_rows,
    )
