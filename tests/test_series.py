import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_distinct

from martlet.operators.keyed import latest_per_key, lookup_join, split_by_sequence
from martlet.operators.series import (
    Series,
    ewm,
    find_skewed_keys,
    apply_over_series,
    with_row_number,
)
from tests.helpers import make_df, physical_plan, settings, tuples

SERIES = Series(("key",), ("day", "id"))


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two skewed keys (one concentrated on a single day) and a few small ones."""
    keys = ["hot"] * 500 + ["warm"] * 300 + [None, "a", "b"] * 20
    data = [
        (key, 5 if key == "hot" and n % 10 else n % 9, n) for n, key in enumerate(keys)
    ]
    return make_df(spark, "key string, day int, id long", data).repartition(5)


def test_skewed_keys_exceed_both_block_size_and_per_partition_share(rows):
    assert find_skewed_keys(rows, "key", block_rows=10) == ["hot", "warm"]
    assert find_skewed_keys(rows, "key", block_rows=300) == ["hot"]
    assert (
        find_skewed_keys(rows, "key", block_rows=10, at_most=count_distinct("day"))
        == []
    )


@pytest.mark.parametrize("block_rows", [3, 64])
def test_splitting_series_into_blocks_preserves_window_results(rows, block_rows):
    def collect_window_ids(df, series):
        window = series.window.rowsBetween(-7, 2)
        return df.withColumn("seen", collect_list("id").over(window))

    result_df = apply_over_series(
        rows, SERIES, collect_window_ids, ["hot", "warm"], 7, 2, block_rows
    )
    assert tuples(result_df) == tuples(collect_window_ids(rows, SERIES))


def test_block_size_is_bounded_by_block_rows_plus_lookback(rows):
    def add_position(df, series):
        return df.withColumn("position", series.position())

    result_df = apply_over_series(
        rows, SERIES, add_position, ["hot", "warm"], lookback=7, block_rows=50
    )
    assert result_df.agg(F.max("position")).first()[0] == 57


def test_row_numbers_for_skewed_keys_match_plain_window(rows):
    expected_df = rows.withColumn("n", SERIES.position())
    assert tuples(with_row_number(rows, SERIES, "n", block_rows=10)) == tuples(
        expected_df
    )


@pytest.mark.parametrize("scale", [1.0, 1e-90, 1e150])
def test_ewm_matches_pandas_across_segments(spark, scale):
    values = scale * np.exp(np.random.default_rng(1).normal(0, 0.05, 4_500).cumsum())
    data = [("k", 0, n, float(value)) for n, value in enumerate(values)] + [
        ("other", 0, 0, 7.0)
    ]
    df = make_df(spark, "key string, day int, id long, value double", data)
    spans = (2, 9, 26, 200)
    means_pdf = ewm(
        df, SERIES, {f"mean_{span}": (col("value"), span) for span in spans}
    ).toPandas()

    series_pdf = means_pdf[means_pdf.key == "k"].sort_values("id")
    for span in spans:
        expected = pd.Series(values).ewm(span=span).mean()
        np.testing.assert_allclose(series_pdf[f"mean_{span}"], expected, rtol=1e-11)
        assert means_pdf[means_pdf.key == "other"][f"mean_{span}"].item() == 7.0


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark, "k int, seq int, v string", [(1, 1, "old"), (1, 2, None), (2, 0, "x")]
    )
    latest_df = latest_per_key(df, ["k"], "seq", n=count("*"))
    assert tuples(latest_df) == [(1, 2, None, 2), (2, 0, "x", 1)]


def test_lookup_join_uses_skew_join_against_unmaterialized_aggregate(spark):
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    lookup_df = spark.range(500).groupBy(col("id").alias("k")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(facts_df, lookup_df, "k")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in physical_plan(joined_df)


def test_split_by_sequence_returns_each_row_once_in_order(spark):
    seq_values = [-(2**63), -1, 0, 5, 2**63 - 1]
    batches = split_by_sequence(
        make_df(spark, "seq long", [(n,) for n in seq_values]), "seq", 3
    )
    assert len(batches) == 3
    assert [n for batch in batches for (n,) in tuples(batch)] == seq_values
