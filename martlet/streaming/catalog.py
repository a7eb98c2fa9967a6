"""Updates the catalog from a stream of asset writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from martlet.operators.catalog.writes import filter_valid_writes, filter_rejected_writes
from martlet.operators.keyed import latest_per_key
from martlet.session import run_concurrently
from martlet.sources.warehouse import Batch, Warehouse
from martlet.streaming.runner import for_each_batch

ASSETS = "live_catalog_assets"
REJECTS = "live_catalog_asset_rejects"


def watch_assets(writes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert writes into ``ASSETS`` and count them per asset. Writes may arrive out of order."""
    assets_table = warehouse.table(ASSETS, key=["id"])
    rejects_table = warehouse.table(REJECTS)

    def upsert(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["id"], "seq", writes=F.sum("writes"))

    def process_batch(batch_df: DataFrame, batch_id: Batch) -> None:
        assets_table.release()
        run_concurrently(
            warehouse.spark,
            lambda: assets_table.merge(
                filter_valid_writes(batch_df).withColumn("writes", lit(1)),
                upsert,
                batch_id,
            ),
            lambda: rejects_table.append(filter_rejected_writes(batch_df), batch_id),
        )

    return for_each_batch(writes, warehouse, ASSETS, process_batch, write_first=False)
