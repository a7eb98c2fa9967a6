"""Test that streaming monitors match batch results despite restarts and late or duplicate rows."""

from contextlib import nullcontext
from datetime import timedelta
from functools import partial
from operator import itemgetter

import pytest

from martlet.plans import defaults, streams, streams_sql
from martlet.session import STREAM_SETTINGS
from martlet.sources.landed import source_schema, read_source_stream
from martlet.streaming import alerts, catalog, errors, prices
from martlet.streaming.runner import run_available_now, apply_watermark
from tests.awkward_tables import NOW
from tests.helpers import (
    assert_matches_sql,
    index_by_key,
    make_df,
    write_source_tables,
    stop_at_commit,
)


@pytest.mark.parametrize(
    ("job", "table", "committed"),
    [
        ("stream_error_patterns", errors.PATTERNS, False),
        ("stream_error_rates", errors.RATES, True),
        ("stream_error_notifications", errors.NOTIFICATIONS, True),
        ("stream_error_notifications", f"{errors.NOTIFICATIONS}_counts", True),
        ("stream_price_alerts", prices.PRICE_ALERTS, True),
        ("stream_price_alerts", f"{prices.PRICE_ALERTS}_recent_bars", True),
        ("stream_tick_bars", prices.TICK_BARS, True),
        ("stream_alert_outbox", alerts.REJECTS, False),
        ("stream_catalog_assets", catalog.ASSETS, True),
    ],
)
def test_restart_after_mid_batch_failure_matches_batch_result(
    spark, awkward_dir, warehouse, job, table, committed
):
    run_job = partial(
        getattr(streams, job), spark, awkward_dir, warehouse.root, deliveries=4
    )
    with stop_at_commit(table, number=2, committed=committed):
        run_job()
    assert_matches_sql(run_job(), awkward_dir, getattr(streams_sql, job.upper()))


@pytest.mark.parametrize(
    ("job", "source", "table", "stop"),
    [
        ("stream_error_patterns", "error_events", errors.PATTERNS, False),
        ("stream_error_rates", "error_events", errors.RATES, True),
        ("stream_error_notifications", "error_events", errors.NOTIFICATIONS, True),
        ("stream_price_alerts", "raw_bars", prices.PRICE_ALERTS, False),
        ("stream_tick_bars", "price_ticks", prices.TICK_BARS, False),
        ("stream_alert_outbox", "alert_requests", alerts.OUTBOX, False),
        ("stream_catalog_assets", "asset_writes", catalog.ASSETS, True),
    ],
)
def test_incremental_run_on_growing_source_matches_full_recompute(
    spark, awkward, warehouse, tmp_path, job, source, table, stop
):
    id_column = source_schema(source).split()[0]
    rows = sorted(awkward[source], key=itemgetter(id_column))
    # Two monitors depend on arrival order. The others also receive late rows with low IDs.
    order_sensitive = table in (errors.NOTIFICATIONS, prices.PRICE_ALERTS)
    source_dir = write_source_tables(
        tmp_path / "feed",
        **{source: rows[: len(rows) // 2] if order_sensitive else rows[1:-9:2]},
    )
    run_job = partial(
        getattr(streams, job), spark, source_dir, warehouse.root, deliveries=2
    )
    with stop_at_commit(table, committed=True) if stop else nullcontext():
        run_job()
    write_source_tables(tmp_path / "feed", **{source: rows})
    assert_matches_sql(run_job(), source_dir, getattr(streams_sql, job.upper()))


@pytest.mark.parametrize(
    ("monitor", "source", "table", "statement"),
    [
        (
            errors.watch_patterns,
            "error_events",
            errors.PATTERNS,
            streams_sql.STREAM_ERROR_PATTERNS,
        ),
        (
            errors.watch_rates,
            "error_events",
            errors.RATES,
            streams_sql.STREAM_ERROR_RATES,
        ),
        (
            prices.watch_ticks,
            "price_ticks",
            prices.TICK_BARS,
            streams_sql.STREAM_TICK_BARS,
        ),
    ],
    ids=["patterns", "rates", "ticks"],
)
def test_late_and_duplicate_rows_are_counted_exactly_once(
    spark, awkward, awkward_dir, warehouse, tmp_path, monitor, source, table, statement
):
    run_overlapping_deliveries(
        spark, monitor, source, awkward[source], warehouse, tmp_path
    )
    assert_matches_sql(warehouse.table(table).read(), awkward_dir, statement)


def test_redelivered_alerts_are_deduplicated_in_outbox_and_rejects(
    spark, awkward, awkward_dir, warehouse, tmp_path
):
    monitor = partial(alerts.watch_alerts, routing=defaults.ROUTING)
    requests = awkward["alert_requests"]
    run_overlapping_deliveries(
        spark, monitor, "alert_requests", requests, warehouse, tmp_path
    )
    outbox_df = warehouse.table(alerts.OUTBOX).read()
    assert_matches_sql(outbox_df, awkward_dir, streams_sql.STREAM_ALERT_OUTBOX)
    rejected_ids = set(index_by_key(warehouse.table(alerts.REJECTS).read(), "alert_id"))
    queued_ids = {row.alert_id for row in outbox_df.collect()}
    assert rejected_ids == {alert["alert_id"] for alert in requests} - queued_ids


def test_watermark_evicts_deduplication_state_without_double_counting(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    for day_offsets in ([0, 1, 9, 10], [0, 2, 8, 9]):
        events = [
            {"event_id": n, "ts": NOW + timedelta(days=n), "error_type": "E"}
            for n in day_offsets
        ]
        make_df(spark, "error_events", events).write.mode("append").parquet(landing_dir)
        stream_df = apply_watermark(
            read_source_stream(spark, landing_dir, "error_events"), "3 days"
        )
        query = (
            errors.watch_patterns(stream_df, warehouse)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    assert warehouse.table(errors.PATTERNS).read().first().occurrences == 5
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] == 3


def test_replay_stores_state_on_disk_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    default_session = spark.newSession()
    for key in STREAM_SETTINGS:
        default_session.conf.unset(key)
    streams.stream_error_patterns(
        default_session, awkward_dir, str(tmp_path), deliveries=1
    )
    assert list(tmp_path.glob("checkpoints/*/state/**/*.changelog"))
    assert not set(STREAM_SETTINGS) & set(default_session.conf.getAll)
    assert (
        "stack_trace"
        not in spark.read.parquet(f"{tmp_path}/landing/*/delivery-0").columns
    )


def run_overlapping_deliveries(spark, monitor, source, rows, warehouse, tmp_path):
    """Write unordered rows in two deliveries overlapping by a third, running the monitor after each."""
    landing_dir = str(tmp_path / "landing")
    overlap_size = len(rows) // 3
    for delivery in (rows[: 2 * overlap_size], rows[overlap_size:]):
        make_df(spark, source, delivery).write.mode("append").parquet(landing_dir)
        run_available_now(
            monitor(read_source_stream(spark, landing_dir, source), warehouse)
        )
