"""Profile tables and convert the profiles to catalog assets and metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    from_json,
    get_json_object,
    isnull,
    lit,
    struct,
    to_json,
    try_divide,
    zeroifnull,
)

from martlet.functions.times import timestamp_literal, to_utc
from martlet.operators.catalog.writes import Catalog, asset_rows, metric_rows
from martlet.operators.keyed import MIN_SEQUENCE
from martlet.operators.quality.profiling import quality_level
from martlet.sources.landed import conform_to_schema

METRICS = ["completeness", "uniqueness"]

_COLUMN_PROFILE_SCHEMA = "array<struct<name: string, type: string, null_count: bigint>>"


def profile_table(name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row profile: ``id``, ``columns`` with null counts, ``row_count``, ``METRICS``.

    Completeness is the fraction of non-null cells, and uniqueness is the ratio of distinct keys to
    rows. Both are 0 for an empty table. Only the key columns are shuffled.
    """
    null_counts = [count_if(isnull(column)) for column in df.columns]
    column_specs = [
        struct(
            lit(column).alias("name"),
            lit(dtype).alias("type"),
            count.alias("null_count"),
        )
        for (column, dtype), count in zip(df.dtypes, null_counts, strict=True)
    ]
    table_stats = df.agg(
        array(*column_specs).alias("columns"),
        F.count("*").alias("row_count"),
        sum(null_counts).alias("nulls"),
    )
    distinct_key_count = df.select(*key_columns).distinct().agg(F.count("*")).scalar()
    null_ratio = try_divide("nulls", col("row_count") * len(df.columns))
    return table_stats.select(
        lit(name).alias("id"),
        "columns",
        "row_count",
        zeroifnull(1 - null_ratio).alias("completeness"),
        zeroifnull(try_divide(distinct_key_count, "row_count")).alias("uniqueness"),
    )


def profiles_to_assets(profiles: DataFrame, as_of: datetime) -> DataFrame:
    """Convert ``profile_table`` rows to the stored asset schema, scored by their mean metric."""
    score = sum(map(col, METRICS)) / len(METRICS)
    timestamp = lit(to_utc(as_of).isoformat())
    asset_writes = profiles.select(
        lit(MIN_SEQUENCE).alias("seq"),
        "id",
        col("id").alias("name"),
        col("id").alias("table_name"),
        lit("internal").alias("classification"),
        timestamp.alias("created_at"),
        timestamp.alias("updated_at"),
        score.alias("quality_score"),
        quality_level(score).alias("quality_level"),
        to_json("columns").alias("column_specs"),
        to_json(struct("row_count")).alias("usage_statistics"),
    )
    assets = asset_rows(conform_to_schema(asset_writes, "asset_writes"))
    return assets.withColumn("metric_count", lit(len(METRICS)).cast("long"))


def profiles_to_metrics(profiles: DataFrame, as_of: datetime) -> DataFrame:
    """Convert ``profile_table`` rows to the stored metric schema."""
    metrics = profiles.unpivot("id", METRICS, "metric_name", "metric_value")
    common_columns = {
        "asset_id": col("id"),
        "update_seq": lit(MIN_SEQUENCE),
        "status": lit("measured"),
        "measured_at": timestamp_literal(as_of),
    }
    return metric_rows(
        conform_to_schema(metrics.withColumns(common_columns), "metric_updates")
    )


def list_asset_columns(catalog: Catalog, asset_ids: Sequence[str]) -> DataFrame:
    """Return the catalog's statistics for the given profiled assets, with one row per column."""
    metrics = (
        catalog.metrics.filter(col("asset_id").isin(*asset_ids))
        .groupBy("asset_id")
        .pivot("metric_name", METRICS)
        .max("metric_value")
    )
    assets = catalog.assets.filter(col("id").isin(*asset_ids)).select(
        col("id").alias("asset_id"),
        explode(from_json("column_specs", _COLUMN_PROFILE_SCHEMA)).alias("spec"),
        get_json_object("usage_statistics", "$.row_count")
        .cast("long")
        .alias("row_count"),
        "quality_score",
        "quality_level",
    )
    return assets.join(metrics, "asset_id").select(
        "asset_id",
        col("spec.name").alias("column_name"),
        "spec.null_count",
        "row_count",
        *METRICS,
        "quality_score",
        "quality_level",
    )
