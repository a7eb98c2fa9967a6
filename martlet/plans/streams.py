"""Jobs that replay a source table through a streaming monitor and return its output table.

Jobs are incremental: a rerun with the same target processes only rows added since the last run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martlet.operators.alerts.routing import Routing
from martlet.plans import defaults
from martlet.sources.warehouse import Warehouse
from martlet.streaming import alerts, catalog, errors, prices
from martlet.streaming.runner import Monitor, replay

# These columns account for most of an error event's size, and no monitor reads them.
_ERROR_DETAILS = ("stack_trace", "context")


def stream_error_patterns(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update the error pattern table from a stream of errors."""
    warehouse = Warehouse(spark, target_dir)
    monitor = errors.watch_patterns
    return _replay_errors(monitor, source_dir, warehouse, errors.PATTERNS, deliveries)


def stream_error_notifications(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Emit notifications for high-severity or recurring errors as they arrive."""
    warehouse = Warehouse(spark, target_dir)
    monitor = errors.watch_notifications
    return _replay_errors(
        monitor, source_dir, warehouse, errors.NOTIFICATIONS, deliveries
    )


def stream_error_rates(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Count errors per severity in one-hour windows and flag windows that reach a threshold."""
    warehouse = Warehouse(spark, target_dir)
    monitor = errors.watch_rates
    return _replay_errors(monitor, source_dir, warehouse, errors.RATES, deliveries)


def stream_price_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Emit price, volume, RSI and volatility alerts as daily bars arrive."""
    warehouse = Warehouse(spark, target_dir)
    replay(
        prices.watch_bars,
        source_dir,
        "raw_bars",
        warehouse,
        prices.PRICE_ALERTS,
        deliveries,
    )
    return warehouse.table(prices.PRICE_ALERTS).read()


def stream_tick_bars(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Aggregate a stream of trades into five-minute bars, updating them when late trades arrive."""
    warehouse = Warehouse(spark, target_dir)
    replay(
        prices.watch_ticks,
        source_dir,
        "price_ticks",
        warehouse,
        prices.TICK_BARS,
        deliveries,
    )
    return warehouse.table(prices.TICK_BARS).read()


def stream_alert_outbox(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    deliveries: int = 3,
    routing: Routing = defaults.ROUTING,
) -> DataFrame:
    """Route alerts into the outbox as they arrive, exactly once per alert and channel."""
    warehouse = Warehouse(spark, target_dir)
    monitor = partial(alerts.watch_alerts, routing=routing)
    replay(monitor, source_dir, "alert_requests", warehouse, alerts.OUTBOX, deliveries)
    return warehouse.table(alerts.OUTBOX).read()


def stream_catalog_assets(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update the catalog assets table from a stream of asset writes."""
    warehouse = Warehouse(spark, target_dir)
    replay(
        catalog.watch_assets,
        source_dir,
        "asset_writes",
        warehouse,
        catalog.ASSETS,
        deliveries,
    )
    columns = """
        id seq name schema_name table_name classification owner quality_level quality_score writes
    """.split()
    return warehouse.table(catalog.ASSETS).read().select(*columns)


def _replay_errors(
    monitor: Monitor, source_dir: str, warehouse: Warehouse, name: str, deliveries: int
) -> DataFrame:
    replay(
        monitor, source_dir, "error_events", warehouse, name, deliveries, _ERROR_DETAILS
    )
    return warehouse.table(name).read()
