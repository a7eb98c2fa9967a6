"""Load bars for a trailing period at any supported interval, from one minute to one quarter."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martlet.operators.prices.bars import scan_bars, in_period
from martlet.operators.prices.resample import (
    CALENDAR_INTERVALS,
    INTERVAL_MINUTES,
    resample_bars,
    tick_bars,
)
from martlet.operators.prices.ticks import clean_ticks

INTERVALS = (*INTERVAL_MINUTES, *CALENDAR_INTERVALS)

_OHLCV_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")


def load_interval_bars(
    load_table: Callable[[str], DataFrame],
    period: str,
    interval: str,
    as_of: datetime,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return OHLCV bars with the daily bar column names, where ``bar_date`` is the start time.

    Intraday intervals are built from the ``price_ticks`` table, all others from ``raw_bars``.
    The period filter is applied before resampling, so the first and last buckets may be partial.
    """
    if interval not in INTERVALS:
        raise ValueError(
            f"unknown interval {interval!r}; choose from {', '.join(INTERVALS)}"
        )
    if interval == "1d":
        daily_bars = scan_bars(load_table("raw_bars"), as_of, period, symbols)
        bars = daily_bars.withColumnRenamed("bar_date", "bucket_start")
    elif interval in CALENDAR_INTERVALS:
        bars = resample_bars(
            scan_bars(load_table("raw_bars"), as_of, period, symbols), [interval]
        )
    else:
        ticks = load_table("price_ticks").withColumn("bar_date", col("ts").cast("date"))
        if symbols is not None:
            ticks = ticks.filter(col("symbol").isin(list(symbols)))
        bars = tick_bars(
            clean_ticks(ticks.filter(in_period(period, as_of))),
            INTERVAL_MINUTES[interval],
        )
    bucket_start = col("bucket_start").cast("timestamp_ntz")
    return bars.select("symbol", bucket_start.alias("bar_date"), *_OHLCV_COLUMNS)
