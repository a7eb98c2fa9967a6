"""Approximate error impact metrics (affected users and resolution times) using mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    when,
)

from martlet.functions.text import to_string_or_default
from martlet.functions.times import micros_between
from martlet.operators.errors.records import resolve_errors

# 2**14 HyperLogLog registers give a 0.8% standard error; low cardinalities are nearly exact.
_SKETCH_BITS = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def affected_users(errors_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Return error counts and approximate distinct users per component and day.

    Distinct users are estimated both for the day and over a trailing window of ``window_days`` days.
    """
    daily_df = errors_df.groupBy(
        to_string_or_default(col("component")).alias("component"),
        col("ts").cast("date").alias("error_date"),
    ).agg(
        count("*").alias("errors"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
    )
    trailing_window = (
        Window.partitionBy("component")
        .orderBy(unix_date("error_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_df.withColumns(
        {
            "users": hll_sketch_estimate("sketch"),
            f"users_{window_days}d": hll_sketch_estimate(
                hll_union_agg("sketch").over(trailing_window)
            ),
        }
    ).drop("sketch")


def resolution_times(errors_df: DataFrame, resolutions_df: DataFrame) -> DataFrame:
    """Return the resolution rate and approximate p50/p95 seconds to resolve per severity and component."""
    resolution_micros = micros_between(col("ts"), col("resolved_at"))
    resolution_seconds = when(resolution_micros < 0, 0.0).otherwise(
        resolution_micros / 1e6
    )
    return (
        resolve_errors(errors_df, resolutions_df)
        .groupBy("severity", to_string_or_default(col("component")).alias("component"))
        .agg(
            count("*").alias("errors"),
            count_if(col("requests") > 0).alias("resolved"),
            percentile_approx(
                resolution_seconds, [0.5, 0.95], _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {
                "resolved_share": col("resolved") / col("errors"),
                "p50_seconds": get("quantiles", 0),
                "p95_seconds": get("quantiles", 1),
            }
        )
        .drop("quantiles")
    )
