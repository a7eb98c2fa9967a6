"""Build monitoring run snapshots and consolidate overlapping snapshots into a single history."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    to_timestamp_ntz,
    zeroifnull,
)

from martlet.functions.labels import all_matching_labels
from martlet.functions.times import micros_between, timestamp_literal, run_stamp
from martlet.operators.keyed import latest_per_key
from martlet.operators.prices.bars import BAR_KEY, in_period
from martlet.operators.prices.indicators import with_technical_indicators
from martlet.operators.series import Series

_MICROS_PER_DAY = 86_400_000_000


def build_snapshot_rows(
    bars: DataFrame, run_times: Sequence[datetime], period: str = "3mo"
) -> DataFrame:
    """Return the bars in each run's trailing period, with indicators computed over that period."""
    period_filters = {
        run_stamp(run_time): in_period(period, run_time) for run_time in run_times
    }
    run_bars = bars.filter(reduce(or_, period_filters.values())).select(
        explode(all_matching_labels(period_filters)).alias("run_stamp"), "*"
    )
    return with_technical_indicators(
        run_bars, Series(("run_stamp", "symbol"), ("bar_date",))
    )


def consolidate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with the number of ``snapshots`` that contain it."""
    latest_df = latest_per_key(snapshots, BAR_KEY, "run_stamp", snapshots=count("*"))
    return latest_df.withColumnRenamed("run_stamp", "last_run_stamp")


def build_run_inventory(
    snapshots: DataFrame, archived_runs: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return each saved run's age in whole days, archive status, and summary counts."""
    saved_at = to_timestamp_ntz("run_stamp", lit("yyyyMMdd_HHmmss"))
    age_days = floor(
        micros_between(saved_at, timestamp_literal(as_of)) / _MICROS_PER_DAY
    )
    return snapshots.groupBy("run_stamp").agg(
        age_days.cast("int").alias("age_days"),
        col("run_stamp").isin(list(archived_runs)).alias("archived"),
        count_distinct("symbol").alias("symbols"),
        count("*").alias("records_count"),
        zeroifnull(F.sum("volume")).alias("total_volume"),
    )
