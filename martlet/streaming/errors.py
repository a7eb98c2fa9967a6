"""Streaming monitors for error events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, trunc, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from martlet.operators.errors.patterns import (
    QUIET_OCCURRENCES,
    notify_reason,
    pattern_summary,
)
from martlet.operators.errors.rates import HOURLY_THRESHOLDS, hourly_windows
from martlet.operators.errors.records import PATTERN_KEY, error_records
from martlet.operators.keyed import lookup_join
from martlet.operators.series import Series, with_row_number
from martlet.sources.warehouse import Batch, Warehouse
from martlet.streaming.runner import for_each_batch, upsert_aggregate

PATTERNS = "live_error_patterns"
RATES = "live_error_rates"
NOTIFICATIONS = "live_error_notifications"

_EVENT_SERIES = Series(("pattern_key", "category"), ("event_id",))


def watch_patterns(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a running pattern summary of all events in the ``PATTERNS`` table."""
    patterns_df = pattern_summary(error_records(events))
    return upsert_aggregate(
        patterns_df, warehouse, PATTERNS, warehouse.table(PATTERNS, key=PATTERN_KEY)
    )


def watch_rates(
    events: DataFrame,
    warehouse: Warehouse,
    thresholds: Mapping[str, int] = HOURLY_THRESHOLDS,
) -> DataStreamWriter:
    """Maintain hourly error counts in the ``RATES`` table. Late events update their windows."""
    week = trunc("window_start", "week")
    table = warehouse.table(RATES, part_of=week, key=["window_start", "severity"])
    return upsert_aggregate(
        hourly_windows(error_records(events), thresholds), warehouse, RATES, table
    )


def watch_notifications(
    events: DataFrame, warehouse: Warehouse, quiet: int = QUIET_OCCURRENCES
) -> DataStreamWriter:
    """Append severe or recurring error events to the ``NOTIFICATIONS`` table.

    Per-pattern counts are stored in a table rather than in keyed state, so that the events of a
    hot key can be numbered across many tasks. The counts are updated last, so a retried batch
    reads the same counts as its first attempt.
    """
    notifications_table = warehouse.table(NOTIFICATIONS)
    counts_table = warehouse.table(f"{NOTIFICATIONS}_counts")
    key_cols = list(_EVENT_SERIES.keys)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(F.sum("seen").alias("seen"))

    def process_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        numbered_df = with_row_number(batch_df, _EVENT_SERIES, "running_count")
        running_count = col("running_count")
        if counts_table.exists():
            numbered_df = lookup_join(numbered_df, counts_table.read(), key_cols)
            numbered_df = numbered_df.withColumn(
                "running_count", running_count + zeroifnull("seen")
            )
        reason = notify_reason(running_count > quiet).alias("reason")
        candidates_df = numbered_df.select(
            "event_id", "ts", "pattern_key", "severity", running_count, reason
        )
        notifications_table.append(candidates_df.filter(isnotnull("reason")), batch_id)
        counts_table.merge(
            batch_df.select(*key_cols, lit(1).alias("seen")), sum_counts, batch_id
        )
        counts_table.release()

    records_df = error_records(events).select("event_id", "ts", "severity", *key_cols)
    return for_each_batch(records_df, warehouse, NOTIFICATIONS, process_batch)
