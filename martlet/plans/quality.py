"""Reporting jobs over the stored results of data quality runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martlet.operators.alerts.raising import quality_alerts
from martlet.operators.quality import history
from martlet.plans import defaults
from martlet.session import run_concurrently
from martlet.sources.landed import source_scan
from martlet.sources.warehouse import Warehouse, report_table_path


def quality_run_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Save one JSON report per quality run and return the summaries read back from storage.

    Each report references the JSON Lines table that contains its check details.
    """
    warehouse = Warehouse(spark, target_dir)
    results_df = _results(spark, source_dir)
    reports_df = history.quality_documents(
        results_df, as_of, report_table_path("quality_checks")
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: warehouse.save_report(reports_df, "quality_runs"),
        lambda: warehouse.save_report(
            history.check_details(results_df), "quality_checks"
        ),
    )
    return saved_df.select("run_id", "summary.*")


def quality_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count passed, failed and errored checks per run and category."""
    return history.quality_by_category(_results(spark, source_dir))


def quality_failed_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failed checks from all runs, with the details needed for triage."""
    return history.failed_checks(_results(spark, source_dir))


def quality_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day pass rates across all checks."""
    return history.quality_trend(_results(spark, source_dir))


def quality_run_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one alert per run, listing its failed checks."""
    return quality_alerts(_results(spark, source_dir)).select(
        "run_id",
        "ts",
        "alert_type",
        "severity",
        "failure_count",
        "failed_checks",
        "title",
        "message",
    )


def _results(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_scan(spark, source_dir, "check_results")
