"""Catalog reports: totals and recommendations, referential integrity checks and access reviews."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from martlet.functions.labels import all_matching_labels
from martlet.functions.times import timestamp_literal
from martlet.operators.catalog.writes import Catalog
from martlet.operators.keyed import lookup_join, union_all
from martlet.operators.quality.profiling import LOWEST_QUALITY_LEVEL, QUALITY_LEVELS
from martlet.operators.quality.rules import AcceptedValues, Relationship
from martlet.operators.reports import (
    count_by_value,
    aggregate_report_items,
    section_total,
)
from martlet.sources.scratch import checkpoint_table

CLASSIFICATIONS = ("public", "internal", "confidential", "restricted")
UNKNOWN = "unknown"

# The text column used to validate each table's export.
_EXPORT_CHECK_COLUMNS = {
    "assets": "description",
    "users": "email",
    "grants": "purpose",
    "metrics": "metric_name",
}


class CatalogReport:
    """Catalog totals, mean quality and breakdowns. Aggregates are computed once, at construction."""

    def __init__(self, catalog: Catalog) -> None:
        mean_quality = avg("metric_value").alias("value")
        sections = [
            count_by_value(
                catalog.assets, "assets_by_classification", "classification"
            ),
            count_by_value(catalog.assets, "assets_by_quality", "quality_level"),
            count_by_value(catalog.users, "users_by_role", "user_role"),
            count_by_value(catalog.grants, "access_by_type", "access_type"),
            catalog.metrics.agg(lit("mean_quality").alias("section"), mean_quality),
        ]
        self._figures = checkpoint_table(union_all(sections))
        self.breakdowns = self._figures.filter(col("section") != "mean_quality")

    def rows(self) -> DataFrame:
        """Return the report as ``(section, item, value)`` rows."""
        summary = aggregate_report_items(self._figures, {"summary": _summary_metrics()})
        return summary.unionByName(self.breakdowns)

    def document(self, as_of: datetime, breakdowns_table: str) -> DataFrame:
        """Return one row with the summary, recommendations and a reference to the breakdowns."""
        metrics = _summary_metrics()
        quality = section_total("mean_quality")
        recommendations = {
            "The catalog has fewer than 10 assets; register more.": metrics[
                "total_assets"
            ]
            < 10,
            "The catalog has fewer than 5 users; invite more.": metrics["total_users"]
            < 5,
            "Mean quality is below 0.8; improve the weakest assets.": quality < 0.8,
            "Mean quality is below 0.7; monitor quality and alert on it.": quality
            < 0.7,
        }
        row_count = count_if(col("section") != "mean_quality").alias("rows")
        return self._figures.agg(
            timestamp_literal(as_of).alias("generated_at"),
            struct(*(value.alias(name) for name, value in metrics.items())).alias(
                "summary"
            ),
            all_matching_labels(recommendations).alias("advice"),
            struct(lit(breakdowns_table).alias("table"), row_count).alias("breakdowns"),
        )


def _summary_metrics() -> dict[str, Column]:
    return {
        "total_assets": section_total("assets_by_classification"),
        "total_users": section_total("users_by_role"),
        "total_access_records": section_total("access_by_type"),
        "average_quality_score": F.round(section_total("mean_quality"), 3),
    }


def integrity_violations(catalog: Catalog) -> DataFrame:
    """Return ``(rule, bad_value, row_count)`` for each integrity violation.

    Checks for orphaned user and asset references, and invalid classifications and quality levels.
    """
    levels = [*QUALITY_LEVELS, LOWEST_QUALITY_LEVEL]
    checks = {
        "grant_user": (catalog.grants, Relationship("user_id", catalog.users, "id")),
        "grant_asset": (catalog.grants, Relationship("asset_id", catalog.assets, "id")),
        "metric_asset": (
            catalog.metrics,
            Relationship("asset_id", catalog.assets, "id"),
        ),
        "asset_classification": (
            catalog.assets,
            AcceptedValues("classification", CLASSIFICATIONS),
        ),
        "asset_quality_level": (
            catalog.assets,
            AcceptedValues("quality_level", levels),
        ),
    }
    return union_all(
        rule.violations(df).select(lit(name).alias("rule"), "*")
        for name, (df, rule) in checks.items()
    )


def access_review(
    grants: DataFrame, users: DataFrame, assets: DataFrame, as_of: datetime
) -> DataFrame:
    """Count active and expired grants per department and classification."""
    departments = users.select(col("id").alias("user_id"), "department")
    classifications = assets.select(col("id").alias("asset_id"), "classification")
    is_active = isnull("expires_at") | (col("expires_at") > timestamp_literal(as_of))
    return (
        lookup_join(
            lookup_join(grants, departments, "user_id"), classifications, "asset_id"
        )
        .fillna(UNKNOWN, ["department", "classification"])
        .groupBy("department", "classification")
        .agg(
            count_if(is_active).alias("live_grants"),
            count_if(~is_active).alias("expired_grants"),
            count_distinct(when(is_active, col("user_id"))).alias("live_users"),
            count_distinct(when(is_active, col("asset_id"))).alias("live_assets"),
        )
    )


def export_validation_metrics(
    exports: Mapping[tuple[str, str], DataFrame],
) -> DataFrame:
    """Compute row count, null count and text length per table and format to detect data loss."""
    return union_all(
        df.agg(
            lit(table).alias("dataset"),
            lit(file_format).alias("export_format"),
            count("*").alias("row_count"),
            count_if(isnull(_EXPORT_CHECK_COLUMNS[table])).alias("null_texts"),
            zeroifnull(F.sum(length(_EXPORT_CHECK_COLUMNS[table]))).alias(
                "text_length"
            ),
        )
        for (table, file_format), df in exports.items()
    )
