"""Routes a stream of alerts to the outbox."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from martlet.operators.alerts.routing import Routing, outbox_messages, rejected_alerts
from martlet.operators.keyed import deduplicate_by_key
from martlet.session import run_concurrently
from martlet.sources.warehouse import Batch, Warehouse
from martlet.streaming.runner import for_each_batch

OUTBOX = "live_alert_outbox"
REJECTS = "live_alert_rejects"


def watch_alerts(
    alerts: DataFrame, warehouse: Warehouse, routing: Routing
) -> DataStreamWriter:
    """Deduplicate alerts and append them to ``OUTBOX`` per channel, or to ``REJECTS`` if invalid."""
    outbox_table = warehouse.table(OUTBOX)
    rejects_table = warehouse.table(REJECTS)

    def process_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: outbox_table.append(outbox_messages(batch_df, routing), batch_id),
            lambda: rejects_table.append(rejected_alerts(batch_df), batch_id),
        )

    return for_each_batch(
        deduplicate_by_key(alerts, "alert_id"), warehouse, OUTBOX, process_batch
    )
