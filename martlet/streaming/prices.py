"""Streaming monitors for daily bars and trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from martlet.operators.keyed import latest_per_key
from martlet.operators.prices.anomalies import (
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    detect_anomalies,
)
from martlet.operators.prices.bars import BAR_KEY, DAILY_SERIES, filter_usable_bars
from martlet.operators.prices.indicators import ALERT_LOOKBACK, alert_indicators
from martlet.operators.prices.resample import tick_bars
from martlet.operators.prices.ticks import clean_ticks
from martlet.sources.warehouse import Batch, Warehouse
from martlet.streaming.runner import for_each_batch, upsert_aggregate

PRICE_ALERTS = "live_price_alerts"
TICK_BARS = "live_tick_bars"


def watch_bars(
    raw: DataFrame, warehouse: Warehouse, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataStreamWriter:
    """Append alerts to ``PRICE_ALERTS`` for each bar that is its symbol's latest on arrival.

    Each symbol's most recent bars are stored in a lookback table and prepended to the next
    micro-batch, so the batch indicators can be reused unchanged. That table is overwritten last,
    so a retried batch either reads the same lookback rows or is a no-op.
    """
    alerts_table = warehouse.table(PRICE_ALERTS)
    lookback_table = warehouse.table(f"{PRICE_ALERTS}_recent_bars")

    def process_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        bars_df = latest_per_key(batch_df, BAR_KEY, bitwise_not("load_seq"))
        bars_df = bars_df.withColumn("is_new", lit(True))
        if lookback_table.exists():
            bars_df = bars_df.unionByName(
                lookback_table.read().withColumn("is_new", lit(False))
            )
        bars_df = _drop_out_of_order_bars(bars_df)
        new_bars_df = alert_indicators(bars_df).filter("is_new")
        alerts_table.append(detect_anomalies(new_bars_df, BAR_KEY, limits), batch_id)
        in_lookback = (
            lead("bar_date", ALERT_LOOKBACK).over(DAILY_SERIES.window).isNull()
        )
        lookback_table.replace(
            bars_df.withColumn("needed", in_lookback)
            .filter("needed")
            .select(*batch_df.columns)
        )
        lookback_table.release()

    stream_df = filter_usable_bars(raw).select(
        *BAR_KEY, "load_seq", "close_price", "volume"
    )
    return for_each_batch(
        stream_df, warehouse, PRICE_ALERTS, process_batch, write_first=False
    )


def watch_ticks(
    raw: DataFrame, warehouse: Warehouse, minutes: int = 5
) -> DataStreamWriter:
    """Aggregate trades into bars in the ``TICK_BARS`` table. Late trades update their bars."""
    day = col("bucket_start").cast("date")
    table = warehouse.table(TICK_BARS, part_of=day, key=["symbol", "bucket_start"])
    return upsert_aggregate(
        tick_bars(clean_ticks(raw), minutes), warehouse, TICK_BARS, table
    )


def _drop_out_of_order_bars(bars_df: DataFrame) -> DataFrame:
    """Keep only the bars dated after every previously loaded bar for the same symbol."""
    prior_bars_window = (
        Window.partitionBy("symbol")
        .orderBy("is_new", "load_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bars_df.withColumn("newest", F.max("bar_date").over(prior_bars_window))
        .filter("newest IS NULL OR bar_date > newest")
        .drop("newest")
    )
