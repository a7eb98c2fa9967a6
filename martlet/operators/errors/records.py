"""Standard error records: classification, retention and resolution."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from martlet.functions.labels import first_matching_label
from martlet.functions.times import timestamp_literal, stamp, to_utc
from martlet.operators.keyed import (
    latest_per_key,
    deduplicate_by_key,
    split_by_bloom_filter,
)

SEVERITIES = ("low", "medium", "high", "critical")
HIGH_SEVERITIES = ["high", "critical"]

# Exception classes by severity. Names must match exactly; any other class defaults to low.
ERROR_TYPES_BY_SEVERITY = {
    "critical": ["SystemExit", "KeyboardInterrupt", "MemoryError"],
    "high": ["ConnectionError", "TimeoutError", "PermissionError", "FileNotFoundError"],
    "medium": ["ValueError", "TypeError", "KeyError", "AttributeError"],
}

# Message keywords for each category, in order of precedence.
CATEGORY_KEYWORDS = {
    "network": ["connection", "network"],
    "database": ["database", "sql"],
    "authentication": ["auth", "login"],
    "authorization": ["permission", "access"],
    "configuration": ["config", "setting"],
    "data_quality": ["data", "quality"],
    "performance": ["performance", "timeout"],
    "external_service": ["external", "api"],
}
CATEGORIES = (*CATEGORY_KEYWORDS, "system", "business_logic")

PATTERN_KEY = ["category", "error_type"]
RETENTION_DAYS = 30

_RESOLUTION_COLUMN_TYPES = {
    "resolution": "string",
    "resolved_at": "timestamp_ntz",
    "assigned_to": "string",
}


def error_severity(error_type: Column) -> Column:
    rules = {
        severity: error_type.isin(types)
        for severity, types in ERROR_TYPES_BY_SEVERITY.items()
    }
    return first_matching_label(rules, "low")


def error_category(message: Column) -> Column:
    """Return the first category with a keyword in the lower-cased ``message``.

    Keywords match as substrings, so 'metadata' is classified as data_quality.
    """
    rules = {
        category: reduce(or_, map(message.contains, keywords))
        for category, keywords in CATEGORY_KEYWORDS.items()
    }
    return first_matching_label(rules, "system")


def error_records(events: DataFrame) -> DataFrame:
    """Return one unresolved standard record per event, keeping any caller-set severity or category.

    All columns are derived before deduplication, so only those selected downstream are shuffled.
    Also supports streaming DataFrames.
    """
    return deduplicate_by_key(standardise_events(events), "event_id")


def find_duplicate_ids(
    events: DataFrame, seen_ids: DataFrame | None = None
) -> DataFrame:
    """Return each ``event_id`` that occurs more than once across ``events`` and ``seen_ids``.

    The ``is_seen`` column flags the IDs that are present in ``seen_ids``.
    """
    ids = events.selectExpr("event_id", "false AS is_seen")
    ids = (
        ids if seen_ids is None else ids.union(seen_ids.selectExpr("event_id", "true"))
    )
    counts = ids.groupBy("event_id").agg(
        expr("count(*) AS n"), expr("any(is_seen) AS is_seen")
    )
    return counts.filter("n > 1").drop("n")


def deduplicate_full_records(
    events: DataFrame,
    duplicate_ids: DataFrame,
    apply_layout: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return deduplicated records, with all columns, for events that were not seen before.

    Only events that may be in ``duplicate_ids`` (from ``find_duplicate_ids``) are shuffled for
    deduplication. Columns are derived after ``apply_layout``, the only shuffle for most events.
    """
    candidates, unique_events = split_by_bloom_filter(
        events, duplicate_ids, ["event_id"]
    )
    unseen = candidates.join(duplicate_ids.filter("is_seen"), "event_id", "left_anti")
    return standardise_events(
        apply_layout(unique_events.unionByName(deduplicate_by_key(unseen, "event_id")))
    )


def deduplicate_projected_records(
    events: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return ``event_id`` and the given ``columns`` for each distinct record.

    Duplicates are identical, so no sort is needed.
    """
    return standardise_events(events).select("event_id", *columns).distinct()


def standardise_events(events: DataFrame) -> DataFrame:
    """Convert each event to a standard record without deduplicating."""
    classification_columns = {
        "severity": coalesce("severity", error_severity(col("error_type"))),
        "category": coalesce("category", error_category(col("_text"))),
    }
    derived_columns = {
        "error_id": concat_ws("_", lit("ERR"), stamp(col("ts")), "event_id"),
        "pattern_key": concat_ws("_", *PATTERN_KEY),
        "component": col("context.component"),
        "operation": col("context.operation"),
        "user_id": col("context.user_id"),
        **{
            name: lit(None).cast(data_type)
            for name, data_type in _RESOLUTION_COLUMN_TYPES.items()
        },
        "requests": lit(0).cast("long"),
    }
    classified = (
        events.withColumn("_text", lower("message"))
        .withColumns(classification_columns)
        .drop("_text")
    )
    return classified.withColumns(derived_columns)


def retention_cutoff(as_of: datetime, days: int = RETENTION_DAYS) -> datetime:
    """Return the earliest timestamp within the retention period."""
    return to_utc(as_of) - timedelta(days=days)


def is_retained(as_of: datetime, days: int = RETENTION_DAYS) -> Column:
    return col("ts") >= timestamp_literal(retention_cutoff(as_of, days))


def retention_summary(patterns: DataFrame, retained_records: DataFrame) -> DataFrame:
    """Add ``kept`` and ``purged`` counts and the ``oldest_kept`` timestamp to each pattern."""
    counts = retained_records.groupBy(*PATTERN_KEY).agg(
        count("*").alias("kept"), F.min("ts").alias("oldest_kept")
    )
    return (
        patterns.join(counts, PATTERN_KEY, "left")
        .fillna({"kept": 0})
        .withColumn("purged", col("occurrences") - col("kept"))
    )


def latest_resolutions(requests: DataFrame) -> DataFrame:
    """Return the latest resolution request for each error, with the total count in ``requests``."""
    latest = latest_per_key(requests, ["event_id"], "seq", requests=count("*"))
    return latest.withColumnRenamed("resolved_by", "assigned_to").drop("seq")


def resolve_errors(records: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Update records from the output of ``latest_resolutions``; nulls also overwrite existing values."""
    fields = [*_RESOLUTION_COLUMN_TYPES, "requests"]
    updates = resolutions.select("event_id", struct(*fields).alias("_new"))
    has_update = isnotnull("_new")
    return (
        records.join(updates, "event_id", "left")
        .withColumns(
            {f: when(has_update, col(f"_new.{f}")).otherwise(col(f)) for f in fields}
        )
        .select(*records.columns)
    )
