"""Jobs for ingesting and analyzing the error log."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from martlet.functions.times import timestamp_literal, run_stamp
from martlet.operators.alerts.raising import notification_alerts, threshold_alerts
from martlet.operators.errors import classifier, impact, patterns, records
from martlet.operators.errors.rates import HOURLY_THRESHOLDS, busy_hours, rate_breaches
from martlet.operators.errors.templates import mine_message_templates
from martlet.operators.keyed import union_all
from martlet.plans import defaults
from martlet.sources.files import Folder
from martlet.sources.landed import source_scan
from martlet.sources.scratch import checkpoint_table
from martlet.sources.warehouse import Warehouse
from martlet.stores.errors import ErrorStore


def error_log_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    thresholds: Mapping[str, int] = HOURLY_THRESHOLDS,
) -> DataFrame:
    """Classify and store a batch of errors, update pattern counts and raise alerts.

    Ingestion is idempotent, so the source may be the full log or any subset: previously ingested
    events are ignored. Expired records are purged. Returns one row per source event.
    """
    events = _load_events(spark, source_dir)
    ErrorStore(Warehouse(spark, target_dir)).ingest(
        events, as_of, thresholds=thresholds
    )
    columns = "error_id ts severity category error_type pattern_key message component operation"
    retained = records.is_retained(as_of).alias("retained")
    return records.deduplicate_projected_records(events, *columns.split(), retained)


def error_incremental_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    runs: Sequence[
        tuple[datetime, datetime | None, datetime | None]
    ] = defaults.ERROR_DELIVERIES,
) -> DataFrame:
    """Ingest time ranges of the log as separate batches and return a pattern snapshot after each.

    Each item in ``runs`` is ``(as_of, start, end)``. Ranges may overlap and arrive out of order.
    """
    store = ErrorStore(Warehouse(spark, target_dir))
    snapshots = []
    columns = (
        "occurrences first_occurrence last_occurrence severity new_events kept notified"
    )
    for run_number, (as_of, start, end) in enumerate(runs, 1):
        batch = _load_events(spark, source_dir)
        batch = (
            batch
            if start is None
            else batch.filter(col("ts") >= timestamp_literal(start))
        )
        batch = (
            batch if end is None else batch.filter(col("ts") < timestamp_literal(end))
        )
        store.ingest(batch, as_of)
        status = store.status().select(*records.PATTERN_KEY, *columns.split())
        snapshots.append(
            checkpoint_table(status).select(lit(run_number).alias("run_number"), "*")
        )
    return union_all(snapshots)


def error_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate errors by category and type, with count, time range and first severity."""
    columns = ("ts", *records.PATTERN_KEY, "severity")
    return patterns.pattern_summary(
        records.deduplicate_projected_records(_load_events(spark, source_dir), *columns)
    )


def error_top_patterns(
    spark: SparkSession, source_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the most frequent error patterns."""
    return patterns.top_patterns(error_patterns(spark, source_dir), count)


def error_pattern_contexts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the components and operations in which each pattern occurs, most frequent first."""
    return patterns.pattern_contexts(_load_records(spark, source_dir))


def error_statistics(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Save the dashboard metrics and top patterns as a JSON report, and return the metrics."""
    report = patterns.statistics_report(_load_records(spark, source_dir), as_of)
    saved_report = Warehouse(spark, target_dir).save_report(
        report, f"errors/{run_stamp(as_of)}"
    )
    return saved_report.select(inline("statistics"))


def error_rate_breaches(
    spark: SparkSession,
    source_dir: str,
    *,
    thresholds: Mapping[str, int] = HOURLY_THRESHOLDS,
) -> DataFrame:
    """Return an alert for each error at which a severity's trailing-hour count is at or above its threshold."""
    events = _load_events(spark, source_dir)
    timeline = records.deduplicate_projected_records(events, "ts", "severity")
    breaches = rate_breaches(timeline, thresholds, busy_hours(events))
    return threshold_alerts(breaches).select(
        *breaches.columns, "alert_type", col("severity").alias("alert_severity")
    )


def error_notifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a system alert for each error with high or critical severity or a recurring pattern."""
    alerts = notification_alerts(
        patterns.notified_records(_load_events(spark, source_dir))
    )
    return alerts.select(
        "event_id",
        "ts",
        "alert_type",
        "severity",
        "category",
        "reason",
        "title",
        col("error_message").alias("message"),
        "component",
        "operation",
        "stack_excerpt",
    )


def error_retention(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    days: int = records.RETENTION_DAYS,
) -> DataFrame:
    """Ingest the log, purge expired records, and return retention counts per pattern."""
    store = ErrorStore(Warehouse(spark, target_dir))
    store.ingest(_load_events(spark, source_dir))
    store.purge(as_of, days)
    retention_columns = ("occurrences", "kept", "purged", "oldest_kept")
    return store.status().select(*records.PATTERN_KEY, *retention_columns)


def error_resolution_merge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest new events, merge the resolution requests, and return each record's status.

    Records purged by an earlier run are not reinserted.
    """
    store = ErrorStore(Warehouse(spark, target_dir))
    store.ingest(_load_events(spark, source_dir))
    merged = store.resolve(source_scan(spark, source_dir, "error_resolutions"))
    return merged.select(
        "event_id",
        "ts",
        "error_type",
        "resolution",
        "resolved_at",
        "assigned_to",
        "requests",
        (col("requests") > 0).alias("is_resolved"),
    )


def error_affected_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of users affected by each component's errors, per day and trailing week."""
    return impact.affected_users(_load_records(spark, source_dir))


def error_resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the resolution rate and time to resolution per severity and component."""
    resolutions = records.latest_resolutions(
        source_scan(spark, source_dir, "error_resolutions")
    )
    return impact.resolution_times(_load_records(spark, source_dir), resolutions)


def error_message_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group messages into templates, allowing numbers, some tokens and suffixes to vary."""
    return mine_message_templates(_load_records(spark, source_dir))


def error_category_classifier(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    classify_from: datetime = defaults.CLASSIFY_FROM,
) -> DataFrame:
    """Train a category classifier on errors before ``classify_from`` and classify the rest.

    The ``error_classifier`` report contains the holdout accuracy and the path of the saved model.
    """
    columns = ("event_id", "ts", "error_type", "message", "category")
    events = checkpoint_table(
        _load_events(spark, source_dir).select(*columns).distinct()
    )
    is_holdout = col("ts") >= timestamp_literal(classify_from)
    model = classifier.train_classifier(events.filter(~is_holdout))
    predictions = classifier.classify(events.filter(is_holdout), model)

    warehouse = Warehouse(spark, target_dir)
    model_path = None
    if model is not None:
        models_folder = Folder(spark, f"{warehouse.root}/models")
        model_path = models_folder.path(models_folder.new_name("error_classifier"))
        model.save(model_path)
    evaluation = classifier.evaluate_classifier(predictions)
    path_column = lit(model_path).cast("string")
    warehouse.save_report(
        evaluation.withColumn("model_path", path_column), "error_classifier"
    )
    return predictions.selectExpr(
        "event_id", "category AS given_category", "predicted_category"
    )


def load_error_classifier(warehouse: Warehouse) -> PipelineModel | None:
    """Load the model from the latest ``error_category_classifier`` run, or None if none was trained."""
    path = warehouse.report("error_classifier").first().model_path
    return PipelineModel.load(path) if path else None


def _load_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_scan(spark, source_dir, "error_events")


def _load_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return records.error_records(_load_events(spark, source_dir))
