"""Persistent error store with incremental batch ingestion."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from martlet.operators.alerts.raising import (
    ALERT_COLUMNS,
    notification_alerts,
    threshold_alerts,
)
from martlet.operators.errors import patterns, records
from martlet.operators.errors.rates import HOURLY_THRESHOLDS, busy_hours, rate_breaches
from martlet.operators.errors.records import PATTERN_KEY, RETENTION_DAYS
from martlet.operators.keyed import lookup_join, union_all
from martlet.session import run_concurrently
from martlet.sources.formats import with_concurrent_writers
from martlet.sources.scratch import RollingCheckpoint
from martlet.sources.warehouse import LOG_COMPRESSION, Batch, Warehouse

_FEED = "deliveries"


class ErrorStore:
    """Store for full error ``records``, ``patterns`` and ``contexts`` counts, and ``alerts``.

    Records are retained until they expire. The ``ledger`` keeps a narrow row for every event ever
    ingested, so a redelivered event is neither counted twice nor restored after a purge.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.ledger = warehouse.daily_table("error_ledger")
        self.records = warehouse.daily_table("error_records", key=["event_id"])
        self.alerts = warehouse.daily_table("error_alerts")
        self.patterns = warehouse.table("error_patterns", key=PATTERN_KEY)
        self.contexts = warehouse.table("error_contexts", key=patterns.CONTEXT_KEY)

    def ingest(
        self,
        events_df: DataFrame,
        as_of: datetime | None = None,
        retention_days: int = RETENTION_DAYS,
        thresholds: Mapping[str, int] = HOURLY_THRESHOLDS,
    ) -> None:
        """Ingest the new events in ``events_df``, and purge expired records if ``as_of`` is given.

        Records and alerts are inserted by key, which is idempotent. The ledger append then commits
        the batch. Counts are derived from the ledger, so a later run can recover them after an
        interruption.
        """
        self._catch_up()
        spark = self._warehouse.spark
        batch = self.ledger.next_batch(_FEED)
        staging_checkpoint = RollingCheckpoint(spark, LOG_COMPRESSION)
        quiet_checkpoint = RollingCheckpoint(spark)
        seen_df = self.ledger.read_beside(events_df) if self.ledger.exists() else None
        duplicate_ids_df = staging_checkpoint.save(
            records.find_duplicate_ids(events_df, seen_df)
        )
        deduplicated_df = records.deduplicate_full_records(
            events_df, duplicate_ids_df, self.records.gathered
        )
        # Staged data is clustered by day, so records, notifications and the ledger need no further
        # shuffle.
        staged_df, new_days = staging_checkpoint.save_and_list(
            deduplicated_df, col("ts").cast("date").cast("string")
        )

        prior_patterns_df = self.patterns.read() if self.patterns.exists() else None
        quiet_df = quiet_checkpoint.save(
            patterns.quiet_events(staged_df, earlier=prior_patterns_df)
        )
        classified_df = patterns.with_notify_reason(staged_df, quiet_df)
        entries_df = self._entries(classified_df, batch)
        retained_df = (
            staged_df
            if as_of is None
            else staged_df.filter(records.is_retained(as_of, retention_days))
        )

        def write_alerts() -> None:
            window_days = _with_adjacent_days(new_days)
            alert_dfs = (
                notification_alerts(classified_df.filter(isnotnull("reason"))),
                threshold_alerts(
                    self.alerts.gathered(
                        self._breaches(entries_df, window_days, thresholds)
                    )
                ),
            )
            alerts_df = union_all(df.select(*ALERT_COLUMNS) for df in alert_dfs)
            self.alerts.append_new_gathered(alerts_df, ["alert_id"], window_days)

        run_concurrently(
            spark,
            lambda: self.records.append_new_gathered(
                retained_df, ["event_id"], new_days
            ),
            write_alerts,
        )
        self.ledger.append_gathered(entries_df, batch)
        self._count(entries_df, batch)
        staging_checkpoint.discard()
        quiet_checkpoint.discard()
        if as_of is not None:
            self.purge(as_of, retention_days)

    def purge(self, as_of: datetime, retention_days: int = RETENTION_DAYS) -> None:
        """Drop expired records, reading only the partition at the retention cutoff.

        Older partitions are dropped without being read. Files from earlier runs are listed for
        expiry rather than deleted; see ``Table.expire``.
        """
        last_expired_ts = records.retention_cutoff(as_of, retention_days) - timedelta(
            microseconds=1
        )
        cutoff_day = last_expired_ts.date().isoformat()
        if expired_days := [day for day in self.records.parts() if day <= cutoff_day]:
            retained_df = self.records.read([cutoff_day]).filter(
                records.is_retained(as_of, retention_days)
            )
            self.records.replace_parts(
                expired_days, with_concurrent_writers(retained_df)
            )
            self.records.expire()

    def resolve(self, requests_df: DataFrame) -> DataFrame:
        """Merge resolution requests into the records table and return its contents.

        Each request is logged once and resolutions are derived from that log, so this is
        idempotent. Requests with no matching record also go to ``error_resolutions_unknown``.
        """
        log_table = self._warehouse.table("error_resolutions")
        log_table.append_new(requests_df, ["seq"])
        record_keys_df = self.records.read().select("event_id", "ts")
        resolutions_df = records.latest_resolutions(log_table.read()).join(
            requests_df.select("event_id").distinct(), "event_id", "left_semi"
        )
        unmatched_df = lookup_join(requests_df, record_keys_df, "event_id", "left_anti")
        run_concurrently(
            self._warehouse.spark,
            lambda: self.records.update(
                resolutions_df.join(record_keys_df, "event_id"), records.resolve_errors
            ),
            lambda: self._warehouse.table("error_resolutions_unknown").append_new(
                unmatched_df, ["seq"]
            ),
        )
        return self.records.read()

    def status(self) -> DataFrame:
        """Return each pattern with its retained record count (``kept``) and latest batch counts."""
        is_last_batch = col("delivery") == self._last_delivery().number
        batch_counts = {
            c: when(is_last_batch, col(c)).otherwise(0)
            for c in ("new_events", "notified")
        }
        patterns_df = self.patterns.read().withColumns(batch_counts)
        return records.retention_summary(patterns_df, self.records.read())

    def _entries(self, classified_df: DataFrame, batch: Batch) -> DataFrame:
        """Build ledger rows for new records. ``reason`` holds the notification reason, if any."""
        columns = (
            "event_id",
            "ts",
            *PATTERN_KEY,
            "severity",
            patterns.context_key(),
            "reason",
        )
        return classified_df.select(*columns, lit(batch.number).alias("delivery"))

    def _breaches(
        self, new_df: DataFrame, days: set[str], thresholds: Mapping[str, int]
    ) -> DataFrame:
        """Find rate breaches across the new events and the existing ledger events for ``days``."""
        events_df = (
            new_df.unionByName(self.ledger.read(days))
            if self.ledger.exists()
            else new_df
        )
        return rate_breaches(events_df, thresholds, busy_hours(events_df))

    def _count(self, entries_df: DataFrame, batch: Batch) -> None:
        pattern_counts_df = patterns.pattern_tallies(entries_df)
        context_counts_df = patterns.context_tallies(entries_df)
        run_concurrently(
            self._warehouse.spark,
            lambda: self.patterns.merge(
                pattern_counts_df, patterns.add_patterns, batch
            ),
            lambda: self.contexts.merge(
                context_counts_df, patterns.add_contexts, batch
            ),
        )

    def _last_delivery(self) -> Batch:
        return Batch(_FEED, self.ledger.next_batch(_FEED).number - 1)

    def _catch_up(self) -> None:
        """Backfill the last batch's counts if its run was interrupted before merging them."""
        last_batch = self._last_delivery()
        if not (
            self.patterns.has_batch(last_batch) and self.contexts.has_batch(last_batch)
        ):
            self._count(
                self.ledger.read().filter(col("delivery") == last_batch.number),
                last_batch,
            )


def _with_adjacent_days(days: set[str]) -> set[str]:
    """Extend ``days`` by one day on each side, since an event's time window can cross midnight."""
    return {
        str(date.fromisoformat(day) + timedelta(offset))
        for day in days
        for offset in (-1, 0, 1)
    }
