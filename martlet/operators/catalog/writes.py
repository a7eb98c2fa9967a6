"""Build the current catalog tables from change logs of full-row writes.

Each ``upsert_`` function takes the union of stored rows and new writes and returns the rows to
store. Upserts are idempotent: the result does not depend on how the log is batched, the order in
which batches arrive, or whether they are replayed.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from martlet.functions.numbers import finite
from martlet.functions.times import stamp, to_utc
from martlet.operators.keyed import latest_per_key, lookup_join
from martlet.operators.quality.profiling import quality_level

USER_COLUMNS = """
    id seq name email user_role department access_level created_at last_login permissions metadata
""".split()
GRANT_COLUMNS = """
    id seq user_id asset_id access_type granted_at expires_at granted_by purpose metadata
""".split()
SCORING_COLUMNS = ("metric_count", "previous_level")


def user_writes(access_writes: DataFrame) -> DataFrame:
    return access_writes.filter(col("kind") == "user").select(*USER_COLUMNS)


def grant_writes(access_writes: DataFrame) -> DataFrame:
    return access_writes.filter(col("kind") == "grant").select(*GRANT_COLUMNS)


def filter_valid_writes(writes: DataFrame) -> DataFrame:
    """Return the writes with a non-null name. An empty string is valid."""
    return writes.filter(isnotnull("name"))


def filter_rejected_writes(writes: DataFrame) -> DataFrame:
    """Return the writes with a null name, adding a rejection ``reason``."""
    return writes.filter(isnull("name")).withColumn("reason", lit("missing name"))


def upsert_by_id(writes: DataFrame) -> DataFrame:
    """Keep the write with the highest ``seq`` for each id."""
    return latest_per_key(writes, ["id"], "seq")


def asset_rows(writes: DataFrame) -> DataFrame:
    """Convert asset writes to the stored schema, adding ``SCORING_COLUMNS`` for ``score_assets``."""
    scoring_defaults = (lit(0).cast("long"), col("quality_level"))
    return writes.withColumns(dict(zip(SCORING_COLUMNS, scoring_defaults, strict=True)))


def upsert_assets(assets: DataFrame) -> DataFrame:
    """Like ``upsert_by_id``, but a replayed write does not overwrite its already scored row."""
    return latest_per_key(assets, ["id"], struct("seq", "metric_count"))


def user_key_claims(writes: DataFrame) -> DataFrame:
    """Convert user writes to the stored schema: one ``claim`` row per unique key (id, email)."""
    claims = array(concat(lit("id "), "id"), concat(lit("email "), "email"))
    return writes.select(explode(array_compact(claims)).alias("claim"), *USER_COLUMNS)


def upsert_claims(claims: DataFrame) -> DataFrame:
    """Keep the latest write per ``claim``, so older writes are ignored if late or replayed."""
    return latest_per_key(claims, ["claim"], "seq")


def live_users(claims: DataFrame) -> DataFrame:
    """Return the user writes that have not been superseded on either id or email."""
    claim_counts = claims.groupBy(*USER_COLUMNS).count()
    return claim_counts.filter(isnull("email") | (col("count") == 2)).drop("count")


def metric_rows(updates: DataFrame) -> DataFrame:
    """Convert metric updates to the stored schema, adding an id and defaults for missing values."""
    metric_id = concat_ws("_", "asset_id", "metric_name", stamp(col("measured_at")))
    return updates.select(
        "asset_id",
        "metric_name",
        metric_id.alias("metric_id"),
        "update_seq",
        zeroifnull(finite(col("metric_value"))).alias("metric_value"),
        zeroifnull(finite(col("threshold"))).alias("threshold"),
        coalesce("status", lit("unknown")).alias("status"),
        "measured_at",
        coalesce("metadata", lit("{}")).alias("metadata"),
    )


def upsert_metrics(metrics: DataFrame) -> DataFrame:
    """Keep only the metrics in each asset's latest update, dropping any that it omits."""
    latest_seqs = metrics.groupBy("asset_id").agg(
        F.max("update_seq").alias("update_seq")
    )
    latest_metrics = lookup_join(
        metrics, latest_seqs, ["asset_id", "update_seq"], "left_semi"
    )
    return latest_metrics.dropDuplicates(["asset_id", "metric_name"]).select(
        *metrics.columns
    )


def asset_scores(metrics: DataFrame) -> DataFrame:
    """Return the count (``metrics``) and mean (``score``) of the current metrics per asset ``id``."""
    return metrics.groupBy(col("asset_id").alias("id")).agg(
        count("*").alias("metrics"), avg("metric_value").alias("score")
    )


def score_assets(assets: DataFrame, scores: DataFrame, as_of: datetime) -> DataFrame:
    """Update the quality score and level of assets that have a score, leaving others unchanged.

    ``previous_level`` retains the quality level from the original asset write.
    """
    score = col("score")
    updates = {
        "metric_count": col("metrics"),
        "quality_score": score,
        "quality_level": quality_level(score),
        "updated_at": lit(to_utc(as_of).isoformat()),
    }
    has_score = score.isNotNull()
    return (
        assets.join(scores, "id", "left")
        .withColumns(
            {c: when(has_score, new).otherwise(col(c)) for c, new in updates.items()}
        )
        .select(*assets.columns)
    )


@dataclass(frozen=True)
class Catalog:
    """The current state of the four catalog tables."""

    assets: DataFrame
    users: DataFrame
    grants: DataFrame
    metrics: DataFrame


def current_assets(asset_writes: DataFrame) -> DataFrame:
    return upsert_by_id(filter_valid_writes(asset_writes))


def current_users(access_writes: DataFrame) -> DataFrame:
    """Return the same rows as ``live_users`` on the stored log, while allowing column pruning."""
    writes = filter_valid_writes(user_writes(access_writes))
    latest_seqs = (
        writes.filter(isnotnull("email"))
        .groupBy("email")
        .agg(F.max("seq").alias("seq"))
    )
    email_owners = latest_seqs.select("seq", lit(True).alias("owns_email"))
    users = upsert_by_id(writes).join(email_owners, "seq", "left")
    return users.filter(isnull("email") | col("owns_email")).select(*USER_COLUMNS)


def current_grants(access_writes: DataFrame) -> DataFrame:
    return upsert_by_id(grant_writes(access_writes))


def current_metrics(metric_updates: DataFrame) -> DataFrame:
    return upsert_metrics(metric_rows(metric_updates))
