"""Data catalog jobs."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martlet.functions.times import run_stamp
from martlet.operators.catalog import reviews, writes
from martlet.operators.catalog.search import SearchQuery, get_assets, search_assets
from martlet.plans import defaults
from martlet.session import run_concurrently
from martlet.sources.exports import EXPORT_FORMATS, export_tables
from martlet.sources.landed import source_scan
from martlet.sources.scratch import checkpoint_table
from martlet.sources.warehouse import Warehouse
from martlet.stores.catalog import CatalogStore, save_catalog_report


def catalog_asset_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Upsert assets into ``catalog_assets`` by id."""
    store = CatalogStore(Warehouse(spark, target_dir))
    store.write_assets(source_scan(spark, source_dir, "asset_writes"), batches)
    return store.assets.read().drop(*writes.SCORING_COLUMNS)


def catalog_user_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Upsert users into ``catalog_users``, replacing any with the same id or email."""
    store = CatalogStore(Warehouse(spark, target_dir))
    store.write_users(source_scan(spark, source_dir, "access_writes"), batches)
    return writes.live_users(store.users.read())


def catalog_grant_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Upsert access grants into ``catalog_grants`` by id."""
    store = CatalogStore(Warehouse(spark, target_dir))
    store.write_grants(source_scan(spark, source_dir, "access_writes"), batches)
    return store.grants.read()


def catalog_metric_replace(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Replace each updated asset's rows in ``catalog_metrics`` with its latest metric update."""
    store = CatalogStore(Warehouse(spark, target_dir))
    store.write_metrics(source_scan(spark, source_dir, "metric_updates"), batches)
    return store.metrics.read()


def catalog_asset_scoring(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Update ``catalog_assets`` and score each asset from its latest metrics."""
    store = CatalogStore(Warehouse(spark, target_dir))
    store.write_assets(source_scan(spark, source_dir, "asset_writes"))
    store.score(
        writes.current_metrics(source_scan(spark, source_dir, "metric_updates")), as_of
    )
    return store.assets.read().select(
        "id",
        "name",
        "metric_count",
        "quality_score",
        "quality_level",
        "previous_level",
        "updated_at",
    )


def catalog_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Save catalog totals, breakdowns and recommendations as JSON, and return the statistics."""
    warehouse = Warehouse(spark, target_dir)
    report_name = f"catalog/{run_stamp(as_of)}"
    return save_catalog_report(
        warehouse, _load_catalog(spark, source_dir), report_name, as_of
    )


def catalog_store_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    searches: Mapping[str, SearchQuery] = defaults.QUALITY_SEARCHES,
) -> DataFrame:
    """Update the stored catalog, and query it before and after scoring.

    For each ``stage`` (written or scored), returns the report statistics and one section per
    search with the ids and scores of the matching assets.
    """
    store = CatalogStore(Warehouse(spark, target_dir))

    def query_catalog(stage: str) -> DataFrame:
        report_df = store.report(f"catalog/{run_stamp(as_of)}_{stage}", as_of)
        matches_df = checkpoint_table(
            store.search(searches).select("search_id", "id", "quality_score")
        )
        return report_df.union(matches_df).select(lit(stage).alias("stage"), "*")

    access_writes = source_scan(spark, source_dir, "access_writes")
    run_concurrently(
        spark,
        lambda: store.write_assets(source_scan(spark, source_dir, "asset_writes")),
        lambda: store.write_users(access_writes),
        lambda: store.write_grants(access_writes),
    )
    before_scoring_df = query_catalog("written")
    store.write_metrics(source_scan(spark, source_dir, "metric_updates"))
    store.score(store.metrics.read(), as_of)
    return before_scoring_df.union(query_catalog("scored"))


def catalog_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    formats: Sequence[str] = EXPORT_FORMATS,
) -> DataFrame:
    """Export the four catalog tables, read each export back and return its validation metrics."""
    tables = vars(_load_catalog(spark, source_dir))
    exports = export_tables(
        Warehouse(spark, target_dir), "catalog", tables, formats, as_of
    )
    return reviews.export_validation_metrics(exports)


def catalog_search(
    spark: SparkSession,
    source_dir: str,
    *,
    searches: Mapping[int, SearchQuery] = defaults.SAVED_SEARCHES,
) -> DataFrame:
    """Return the assets that match each search."""
    assets = writes.current_assets(source_scan(spark, source_dir, "asset_writes"))
    return search_assets(assets, searches).select(
        "search_id", "id", "name", "classification", "owner", "quality_level"
    )


def catalog_asset_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the assets referenced by grants, with their timestamp and JSON columns parsed."""
    catalog = _load_catalog(spark, source_dir)
    return get_assets(catalog.assets, catalog.grants.select("asset_id"))


def catalog_integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report unknown users, assets, classifications and quality levels, which writes do not reject."""
    return reviews.integrity_violations(_load_catalog(spark, source_dir))


def catalog_access_review(
    spark: SparkSession, source_dir: str, *, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Count active and expired grants per department and data classification."""
    catalog = _load_catalog(spark, source_dir)
    return reviews.access_review(catalog.grants, catalog.users, catalog.assets, as_of)


def _load_catalog(spark: SparkSession, source_dir: str) -> writes.Catalog:
    access_writes = source_scan(spark, source_dir, "access_writes")
    return writes.Catalog(
        assets=writes.current_assets(source_scan(spark, source_dir, "asset_writes")),
        users=writes.current_users(access_writes),
        grants=writes.current_grants(access_writes),
        metrics=writes.current_metrics(
            source_scan(spark, source_dir, "metric_updates")
        ),
    )
