"""Skew-tolerant building blocks for keyed tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from martlet.session import get_shuffle_partitions

# Event-time column of a watermarked stream.
EVENT_TIME = "event_time"
# Sequence number for derived rows, so that any write from a log supersedes them.
MIN_SEQUENCE = -(2**63)
# Number of salt buckets per key, one for each bit of a long.
NUM_SALTS = 64
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows by key. Watermarked streams evict state for keys older than the watermark."""
    return df.dropDuplicates([key, EVENT_TIME] if EVENT_TIME in df.columns else [key])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column, **aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value for each key, preserving nulls.

    Rows of the same key that tie on ``order_by`` must be identical. ``aggregates`` add or replace
    columns with values computed over all of the key's rows. Using an aggregation allows partial
    aggregation before the shuffle and pruning of unused columns.
    """
    latest_values = {
        name: max_by(name, order_by) for name in df.columns if name not in keys
    }
    columns = [
        value.alias(name) for name, value in (latest_values | aggregates).items()
    ]
    return df.groupBy(*keys).agg(*columns)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    (AQE) splits skewed partitions, but only if both sides come directly from a shuffle. A table
    just aggregated on the join key would skip that shuffle, so the key is recomputed with a no-op
    expression to force one.
    """
    keys = [on] if isinstance(on, str) else on
    return df.join(
        lookup_df.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``keys`` may be in ``keys_df`` and the rest.

    Only the possible matches need an exact join. A bounded-size bitmap of the key hashes is
    broadcast; its false positive rate rises as it fills up.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    bit_position = {
        "_word": pmod(key_hash, lit(num_words)),
        "_bit": shiftrightunsigned(key_hash, 58),
    }
    bits = expr("bit_or(shiftleft(1L, int(_bit))) AS _bits")
    bitmap = keys_df.withColumns(bit_position).groupBy("_word").agg(bits)
    probed = df.withColumns(bit_position).join(broadcast(bitmap), "_word", "left")
    might_match = expr("getbit(_bits, int(_bit)) <=> 1")
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` column by hashing ``columns``, which should vary between rows of the same key."""
    return df.withColumn("salt", pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int"))


def salt_bitmask() -> Column:
    """Aggregate a key's ``salt`` values into a ``salts`` bitmask with one bit set per salt in use."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` on a ``df`` from ``with_salt`` and a ``lookup_df`` with its ``salt_bitmask``.

    A hot key is split ``NUM_SALTS`` ways regardless of session settings, and AQE can split those
    partitions further. Lookup rows are replicated only for the salts in use, so a key with a
    single row adds no replication.
    """
    replicated = lookup_df.withColumn("salt", explode(lit([*range(NUM_SALTS)])))
    salted_lookup = replicated.filter(getbit("salts", "salt") == 1).drop("salts")
    return lookup_join(df, salted_lookup, [*on, "salt"], how).drop("salt")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions ahead of expensive per-row work.

    AQE sizes partitions by bytes and would otherwise coalesce narrow rows into a few slow tasks.
    A window or aggregation on the same keys needs no further shuffle.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with their row number prepended as ``rank_column``."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sequence_range_starts(
    log: DataFrame, sequence_column: str, num_batches: int
) -> range:
    """Return the starts of up to ``num_batches`` equal ranges covering the integer ``sequence_column``."""
    if num_batches < 1:
        raise ValueError("a log is cut into at least one batch")
    min_seq, max_seq = log.agg(F.min(sequence_column), F.max(sequence_column)).first()
    return (
        range(0)
        if min_seq is None
        else range(min_seq, max_seq + 1, (max_seq - min_seq) // num_batches + 1)
    )


def split_by_sequence(
    log: DataFrame, sequence_column: str, num_batches: int
) -> list[DataFrame]:
    """Split a log into up to ``num_batches`` consecutive ranges of a non-null integer ``sequence_column``."""
    batches, remaining = [], log
    for start in (
        ()
        if num_batches == 1
        else sequence_range_starts(log, sequence_column, num_batches)[1:]
    ):
        batches.append(remaining.filter(col(sequence_column) < start))
        remaining = log.filter(col(sequence_column) >= start)
    return [*batches, remaining]
