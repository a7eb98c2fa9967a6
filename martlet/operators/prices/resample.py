"""Resample ticks and daily bars to coarser OHLCV bars. Empty buckets are not filled."""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from martlet.functions.times import floor_minutes

# Intervals for resampling ticks, in minutes. Buckets are aligned to midnight.
INTRADAY_INTERVALS = {
    "1m": 1,
    "2m": 2,
    "5m": 5,
    "15m": 15,
    "30m": 30,
    "60m": 60,
    "90m": 90,
    "1d": 1440,
}
INTERVAL_MINUTES = INTRADAY_INTERVALS | {"1h": 60}

# Intervals for resampling daily bars. Each function truncates a date to the start of its bucket.
_BUCKET_STARTS = {
    "5d": lambda day: date_sub(day, pmod(unix_date(day), 5)),
    "1wk": lambda day: trunc(day, "week"),
    "1mo": lambda day: trunc(day, "month"),
    "3mo": lambda day: trunc(day, "quarter"),
}
CALENDAR_INTERVALS = tuple(_BUCKET_STARTS)


def tick_bars(ticks: DataFrame, minutes: int) -> DataFrame:
    """Aggregate valid, deduplicated ticks into bars of one interval. Supports streaming input."""
    sort_key = struct("ts", "tick_id")
    return ticks.groupBy(
        "symbol", floor_minutes(col("ts"), minutes).alias("bucket_start")
    ).agg(
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        F.sum(zeroifnull("volume")).alias("volume"),
        count("*").alias("tick_count"),
    )


def resample_ticks(
    ticks: DataFrame, intervals: Sequence[str] = tuple(INTRADAY_INTERVALS)
) -> DataFrame:
    """Resample ticks to several intervals, rolling up from bars at the intervals' GCD."""
    _validate_intervals(intervals, INTERVAL_MINUTES)
    base_bars = tick_bars(
        ticks, math.gcd(*(INTERVAL_MINUTES[name] for name in intervals))
    )
    base_bars = base_bars.withColumnRenamed("bucket_start", "start")
    bucket_starts = {
        name: floor_minutes(col("start"), INTERVAL_MINUTES[name]) for name in intervals
    }
    return _group_by_bucket(base_bars, bucket_starts).agg(
        min_by("open_price", "start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "start").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
    )


def resample_bars(
    bars: DataFrame, intervals: Sequence[str] = CALENDAR_INTERVALS
) -> DataFrame:
    """Resample deduplicated daily bars to calendar intervals, ignoring null prices and volumes."""
    _validate_intervals(intervals, _BUCKET_STARTS)
    bar_date = col("bar_date")
    return _group_by_bucket(
        bars, {name: _BUCKET_STARTS[name](bar_date) for name in intervals}
    ).agg(
        min_by("open_price", when(isnotnull("open_price"), bar_date)).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", bar_date).alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )


def _group_by_bucket(df: DataFrame, bucket_starts: Mapping[str, Column]) -> GroupedData:
    buckets = [
        struct(lit(name).alias("bar_interval"), start.alias("bucket_start"))
        for name, start in bucket_starts.items()
    ]
    exploded_df = df.select("*", inline(array(*buckets)))
    return exploded_df.groupBy("symbol", "bar_interval", "bucket_start")


def _validate_intervals(intervals: Sequence[str], supported: Collection[str]) -> None:
    if not intervals or not set(intervals) <= set(supported):
        raise ValueError(
            f"choose intervals from {', '.join(supported)}, not {list(intervals)}"
        )
