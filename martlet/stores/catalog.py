"""Persistent storage for the data catalog."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martlet.operators.catalog import writes
from martlet.operators.catalog.reviews import CatalogReport
from martlet.operators.catalog.search import SearchQuery, search_assets
from martlet.operators.keyed import split_by_sequence
from martlet.session import run_concurrently
from martlet.sources.landed import empty_source_df
from martlet.sources.warehouse import Table, Warehouse, report_table_path


class CatalogStore:
    """Store for assets, users, grants and quality metrics, each hash-partitioned by its key.

    A write log can be split by sequence number into ``batches``. Applying it is idempotent and
    order-independent.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.assets = warehouse.table("catalog_assets", key=["id"])
        self.users = warehouse.table("catalog_users", key=["claim"])
        self.grants = warehouse.table("catalog_grants", key=["id"])
        self.metrics = warehouse.table("catalog_metrics", key=["asset_id"])

    def write_assets(self, asset_writes_df: DataFrame, batches: int = 1) -> None:
        """Upsert assets by id. Writes without a name go to ``catalog_assets_rejects``."""
        log = writes.asset_rows(asset_writes_df)
        merge = partial(
            _apply,
            self.assets,
            writes.filter_valid_writes(log),
            writes.upsert_assets,
            batches,
        )
        run_concurrently(
            self._warehouse.spark, merge, partial(self._reject, "catalog_assets", log)
        )

    def write_users(self, access_writes_df: DataFrame, batches: int = 1) -> None:
        """Upsert users, replacing any with the same id or email.

        Writes without a name go to ``catalog_users_rejects``.
        """
        log = writes.user_writes(access_writes_df)
        claims_df = writes.user_key_claims(writes.filter_valid_writes(log))
        merge = partial(_apply, self.users, claims_df, writes.upsert_claims, batches)
        run_concurrently(
            self._warehouse.spark, merge, partial(self._reject, "catalog_users", log)
        )

    def write_grants(self, access_writes_df: DataFrame, batches: int = 1) -> None:
        """Upsert grants by id."""
        _apply(
            self.grants,
            writes.grant_writes(access_writes_df),
            writes.upsert_by_id,
            batches,
        )

    def write_metrics(self, updates_df: DataFrame, batches: int = 1) -> None:
        """Replace each updated asset's metrics with those from its latest update."""
        log = writes.metric_rows(updates_df)
        _apply(self.metrics, log, writes.upsert_metrics, batches, "update_seq")

    def score(self, metrics_df: DataFrame, as_of: datetime) -> None:
        """Update each stored asset's quality score and level from its current metrics."""
        if self.assets.exists():
            apply_scores = partial(writes.score_assets, as_of=as_of)
            self.assets.update(writes.asset_scores(metrics_df), apply_scores)
            self.assets.release()

    def read(self) -> writes.Catalog:
        """Read the current catalog. Tables that were never written are returned empty."""

        def read_or_empty(
            table: Table, source: str, transform: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            return (
                table.read()
                if table.exists()
                else transform(empty_source_df(self._warehouse.spark, source))
            )

        def build_claims(log: DataFrame) -> DataFrame:
            return writes.user_key_claims(writes.user_writes(log))

        return writes.Catalog(
            assets=read_or_empty(self.assets, "asset_writes", writes.asset_rows),
            users=writes.live_users(
                read_or_empty(self.users, "access_writes", build_claims)
            ),
            grants=read_or_empty(self.grants, "access_writes", writes.grant_writes),
            metrics=read_or_empty(self.metrics, "metric_updates", writes.metric_rows),
        )

    def search(self, queries: Mapping[int | str, SearchQuery]) -> DataFrame:
        """Return one row per ``search_id`` and matching asset."""
        return search_assets(self.read().assets, queries)

    def report(self, name: str, as_of: datetime) -> DataFrame:
        """Save a report on the current catalog; see ``save_catalog_report``."""
        return save_catalog_report(self._warehouse, self.read(), name, as_of)

    def _reject(self, name: str, log: DataFrame) -> None:
        self._warehouse.table(f"{name}_rejects").append_new(
            writes.filter_rejected_writes(log), ["seq"]
        )


def save_catalog_report(
    warehouse: Warehouse, catalog: writes.Catalog, name: str, as_of: datetime
) -> DataFrame:
    """Save report ``name`` and return all of its metrics as rows.

    The report is a single document with totals and recommendations. The breakdowns by
    classification, level, role and access type are unbounded in size, so they are written as JSON
    Lines to a separate table that the document references.
    """
    report = CatalogReport(catalog)
    breakdowns_name = f"{name}_breakdowns"
    warehouse.save_report(report.breakdowns, breakdowns_name)
    warehouse.save_report(
        report.document(as_of, report_table_path(breakdowns_name)), name
    )
    return report.rows()


def _apply(
    table: Table,
    log: DataFrame,
    upsert: Callable[[DataFrame], DataFrame],
    batches: int,
    sequence: str = "seq",
) -> None:
    for batch_df in split_by_sequence(log, sequence, batches):
        table.merge(batch_df, upsert)
    table.release()
