"""Column profiling and quality score grading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from martlet.functions.labels import first_matching_label
from martlet.functions.numbers import round_float_noise, finite

# Minimum score for each quality level.
QUALITY_LEVELS = {"excellent": 0.95, "good": 0.85, "fair": 0.70}
LOWEST_QUALITY_LEVEL = "poor"

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def quality_level(score: Column) -> Column:
    """Map a score between 0 and 1 to a quality level."""
    conditions = {
        level: round_float_noise(score) >= min_score
        for level, min_score in QUALITY_LEVELS.items()
    }
    return first_matching_label(conditions, LOWEST_QUALITY_LEVEL)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns: exact counts and min/max, approximate cardinality and quantiles.

    Scans the input once and shuffles only fixed-size sketches. Non-finite values count as null.
    """
    numeric_df = df.select(
        *(finite(col(name).cast("double")).alias(name) for name in columns)
    )
    value = col("value")
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)
    profiles_df = (
        numeric_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name")
        .agg(
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            hll_sketch_estimate(sketch).alias("distinct_values"),
            percentile_approx(
                value, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .withColumns({name: get("at", index) for index, name in enumerate(QUANTILES)})
        .drop("at")
    )
    # An empty table produces no groups, so left join from the column names to report every column.
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    count_columns = ["row_count", "null_count", "distinct_values"]
    return column_names_df.join(profiles_df, "column_name", "left").fillna(
        0, count_columns
    )
