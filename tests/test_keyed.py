from collections import Counter

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from martlet.operators.keyed import (
    with_salt,
    salted_lookup_join,
    salt_bitmask,
    split_by_bloom_filter,
)
from tests.helpers import settings

NUM_ROWS = 30_000
STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def test_salted_lookup_join_splits_hot_key_without_aqe(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") > 1, col("id"))
    salted_df = with_salt(spark.range(NUM_ROWS).withColumn("key", key), "id")
    key_counts_df = salted_df.groupBy("key").agg(
        count("*").alias("size"), salt_bitmask()
    )
    with settings(spark, STATIC_PLAN_SETTINGS):
        joined_df = salted_lookup_join(salted_df, key_counts_df, ["key"])
        rows = joined_df.withColumn("task", spark_partition_id()).collect()

    assert joined_df.columns == ["key", "id", "size"]
    expected = {n: NUM_ROWS // 3 if n % 3 == 0 else 1 for n in range(NUM_ROWS)} | {
        1: None
    }
    assert sorted((row.id, row.size) for row in rows) == sorted(expected.items())
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 12


@pytest.mark.parametrize(("words", "most"), [(1, 1_000), (1 << 20, 110)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(1_000).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id % 10 = 0").selectExpr("int(key) AS key")
    candidate_ids, unmatched_ids = (
        [row.id for row in s.collect()]
        for s in split_by_bloom_filter(df, keys_df, ["key"], words)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1_000))
    assert set(candidate_ids) >= set(range(0, 1_000, 10)) and len(candidate_ids) <= most
