"""Skew-tolerant window calculations over ordered series.

A window function processes each series in a single task. ``apply_over_series`` and
``with_row_number`` first split skewed series into blocks, without changing the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from martlet.operators.keyed import lookup_join, repartition_by_keys, union_all
from martlet.session import get_shuffle_partitions
from martlet.sources.scratch import checkpoint_table

BLOCK_ROWS = 20_000

# Exponential weights grow from this value by at most 250 orders of magnitude, which leaves headroom
# against underflow and overflow of the weighted values. It is a power of two, so scaling is exact.
_INITIAL_WEIGHT = 2.0**-400
_WEIGHT_DIGITS = 250


@dataclass(frozen=True)
class Series:
    """A series definition: rows partitioned by ``keys`` and totally ordered by ``order``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @cached_property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def trailing(self, num_rows: int) -> WindowSpec:
        """Return a window over the current row and the ``num_rows - 1`` preceding rows."""
        return self.window.rowsBetween(1 - num_rows, Window.currentRow)

    def so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def earlier(self, column: str, offset: int = 1) -> Column:
        return lag(column, offset).over(self.window)

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return row_number().over(self.window)


def find_skewed_keys(
    df: DataFrame, key: str, block_rows: int = BLOCK_ROWS, at_most: Column | None = None
) -> list:
    """Return the keys whose series exceeds both ``block_rows`` and the mean shuffle partition size.

    By definition there are fewer such keys than shuffle partitions. The length of a series is its
    key's row count in ``df``, capped by the aggregate ``at_most`` if given.
    """
    length = count("*") if at_most is None else least(count("*"), at_most)
    lengths_df = df.filter(isnotnull(key)).groupBy(key).agg(length.alias("length"))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    longest_series = (
        lengths_df.filter(col("length") > block_rows)
        .orderBy(desc("length"))
        .take(num_partitions)
    )
    if not longest_series:
        return []
    avg_partition_rows = lengths_df.agg(F.sum("length")).first()[0] / num_partitions
    return [
        key_value for key_value, length in longest_series if length > avg_partition_rows
    ]


def apply_over_series(
    df: DataFrame,
    series: Series,
    transform: Callable[[DataFrame, Series], DataFrame],
    skewed_keys: Sequence,
    lookback: int,
    lookahead: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``transform``, which must have a bounded lookback and lookahead, to every series.

    The series of ``skewed_keys`` are split into blocks of consecutive rows. Each block is padded
    with the overlapping rows it needs from its neighbours and processed as a separate series. The
    overlap rows are dropped afterwards.
    """
    if not skewed_keys:
        return transform(repartition_by_keys(df, *series.keys), series)
    non_skewed_df, skewed_df = _split_skewed_series(df, series, skewed_keys)
    block_size = max(block_rows, lookback + lookahead)

    def block_id_at(offset: int) -> Column:
        return expr(f"greatest(_position + {offset}, 0) div {block_size}")

    target_blocks = sequence(block_id_at(-lookahead), block_id_at(lookback))
    blocks_df = union_all(
        [skewed_df.withColumn("_block", explode(target_blocks)), non_skewed_df]
    )
    block_series = Series((*series.keys, "_block"), series.order)
    result_df = transform(
        repartition_by_keys(blocks_df, *block_series.keys), block_series
    )
    is_original_row = isnull("_position") | (col("_block") == block_id_at(0))
    return result_df.filter(is_original_row).drop("_block", "_position")


def with_row_number(
    df: DataFrame, series: Series, output_column: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a 1-based row number within each series. ``df`` is scanned more than once."""
    skewed_keys = find_skewed_keys(df, series.keys[0], block_rows)
    if not skewed_keys:
        return df.withColumn(output_column, series.position().cast("long"))
    non_skewed_df, skewed_df = _split_skewed_series(df, series, skewed_keys)
    start_positions = skewed_df.groupBy(*series.keys).agg(
        F.min("_position").alias("_start")
    )
    return (
        lookup_join(skewed_df, start_positions, list(series.keys))
        .select(
            *df.columns, (col("_position") - col("_start") + 1).alias(output_column)
        )
        .unionByName(non_skewed_df.withColumn(output_column, series.position()))
    )


def _split_skewed_series(
    df: DataFrame, series: Series, skewed_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Return the non-skewed rows, and the skewed rows with a consecutive ``_position`` index.

    Range partitioning spreads the skewed series across all tasks. The partition boundaries come
    from sampling, so the sorted data is checkpointed before its rows are counted.
    """
    is_skewed = col(series.keys[0]).isin(list(skewed_keys)).eqNullSafe(True)
    sort_columns = [*series.keys, *series.order]
    sorted_df = checkpoint_table(
        df.filter(is_skewed)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # One row per range partition, so small enough for an unpartitioned window and a broadcast.
    partition_sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_range")) - col("rows")
    partition_offsets = partition_sizes.select(
        "_range", (rows_before - col("first_id")).alias("_shift")
    )
    skewed_df = sorted_df.join(broadcast(partition_offsets), "_range").select(
        *df.columns, (col("_id") + col("_shift")).alias("_position")
    )
    return df.filter(~is_skewed), skewed_df


def ewm(
    df: DataFrame, series: Series, *stages: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add exponentially weighted means, given as ``name: (non-null value, span)``.

    Each mean covers all values up to the current row, with weight ``decay ** j`` at lag ``j``.
    A value may refer to the means of an earlier stage.

    Giving row ``i`` the weight ``decay ** -i`` turns the recurrence into a running sum, which a
    window function can compute. Those weights would overflow, so the sum restarts in each segment
    of ``ewm_lookback(span)`` rows and carries over the previous segment's total.
    """
    segment_lengths = {
        ewm_lookback(span) for stage in stages for _, span in stage.values()
    }
    segment_columns = {
        f"_stretch_{length}": expr(f"_index div {length}") for length in segment_lengths
    }
    df = df.withColumn("_index", series.position() - 1).withColumns(segment_columns)
    for stage in stages:
        df = df.withColumns(
            {
                name: _segment_weighted_sum(series, value, span)
                for name, (value, span) in stage.items()
            }
        ).withColumns(
            {
                name: _ewm_from_segment_sums(series, col(name), span)
                for name, (_, span) in stage.items()
            }
        )
    return df.drop("_index", *segment_columns)


def _segment_weighted_sum(series: Series, value: Column, span: int) -> Column:
    """Return the running weighted sum of ``value`` within the current segment."""
    length = ewm_lookback(span)
    weight = expr(
        f"pow({_decay_factor(span)}D, -(_index % {length})) * {_INITIAL_WEIGHT}D"
    )
    segment_series = Series((*series.keys, f"_stretch_{length}"), series.order)
    return F.sum(value * weight).over(segment_series.so_far()) / weight


def _ewm_from_segment_sums(series: Series, segment_sum: Column, span: int) -> Column:
    """Add the previous segment's decayed total, and divide by the sum of all weights."""
    length = ewm_lookback(span)
    decay = f"{_decay_factor(span)}D"
    # Match the row order of the per-segment window to avoid another sort.
    series_window = Series(series.keys, (f"_stretch_{length}", *series.order)).window
    segment_total = when(expr(f"(_index + 1) % {length} = 0"), segment_sum)
    previous_total = last(segment_total, True).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted_sum = segment_sum + zeroifnull(
        previous_total * expr(f"pow({decay}, _index % {length} + 1)")
    )
    return weighted_sum / expr(f"(1 - pow({decay}, _index + 1)) / (1 - {decay})")


def ewm_lookback(span: int) -> int:
    """Return a row count after which a value's weight is under 1e-62, far below double precision.

    Lengths are rounded down to twice a power of four, so that similar spans share a segment length.
    """
    max_length = _WEIGHT_DIGITS / -math.log10(_decay_factor(span))
    return 2 * 4 ** math.floor(math.log(max_length / 2, 4))


def _decay_factor(span: int) -> float:
    if span < 2:
        raise ValueError("an exponential mean needs a span of at least 2")
    return (span - 1) / (span + 1)
