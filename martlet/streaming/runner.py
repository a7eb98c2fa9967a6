"""Exactly-once sinks and helpers for replaying a source table as a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from martlet.functions.times import epoch_micros
from martlet.operators.keyed import EVENT_TIME, sequence_range_starts
from martlet.session import create_streaming_session
from martlet.sources.files import Folder
from martlet.sources.landed import source_scan, read_source_stream
from martlet.sources.scratch import RollingCheckpoint
from martlet.sources.warehouse import Batch, Table, Warehouse

Monitor = Callable[[DataFrame, Warehouse], DataStreamWriter]


def apply_watermark(stream_df: DataFrame, delay: str) -> DataFrame:
    """Add a watermark to bound a monitor's deduplication state, at the cost of dropping late rows.

    A row is dropped if its ``ts`` is more than ``delay`` (e.g. "3 days") behind the latest seen.
    """
    event_time = timestamp_micros(epoch_micros(col("ts")))
    return stream_df.withColumn(EVENT_TIME, event_time).withWatermark(EVENT_TIME, delay)


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Batch], None],
    write_first: bool = True,
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch, with a batch id that is stable across retries.

    A stateful stream's micro-batch must be fully consumed exactly once, or its state is not
    committed. With ``write_first``, the batch is materialized first, so ``process_batch`` may read
    it partially or repeatedly.
    """
    batch_checkpoint = RollingCheckpoint(warehouse.spark)

    def on_batch(batch_df: DataFrame, epoch_id: int) -> None:
        process_batch(
            batch_checkpoint.save(batch_df) if write_first else batch_df,
            Batch(name, epoch_id),
        )
        batch_checkpoint.discard()

    checkpoint_path = f"{warehouse.root}/checkpoints/{name}"
    return stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_path
    )


def upsert_aggregate(
    aggregate_df: DataFrame, warehouse: Warehouse, name: str, table: Table
) -> DataStreamWriter:
    """Upsert a streaming aggregate into ``table``, which must be keyed by the grouping columns.

    Only partitions with changed rows are rewritten. Data replaced by a batch stays readable until
    the next batch starts.
    """

    def process_batch(updates_df: DataFrame, _batch_id: Batch) -> None:
        table.release()
        table.put(updates_df)

    # ``put`` fully consumes its input exactly once, so the batch need not be materialized first.
    writer = for_each_batch(
        aggregate_df, warehouse, name, process_batch, write_first=False
    )
    return writer.outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    monitor: Monitor,
    source_dir: str,
    source_name: str,
    warehouse: Warehouse,
    name: str,
    deliveries: int = 3,
    drop_cols: Sequence[str] = (),
) -> None:
    """Stream the undelivered rows of a source table through the monitor ``name``.

    New rows are found with an anti join on the id, the first column of every source. No rows are
    lost or duplicated if the table has grown or been rewritten since the last run, regardless of
    the new rows' ids. The rows are written without ``drop_cols`` in up to ``deliveries`` batches of
    ascending id, and the monitor is restarted for each batch, as it would be by a scheduler.
    """
    spark = create_streaming_session(warehouse.spark)
    landing_dir = Folder(spark, f"{warehouse.root}/landing/{name}")
    delivery_glob = landing_dir.path("delivery-*")

    def run_monitor() -> None:
        run_available_now(
            monitor(read_source_stream(spark, delivery_glob, source_name), warehouse)
        )

    pending_df = source_scan(spark, source_dir, source_name).drop(*drop_cols)
    id_col = pending_df.columns[0]
    if delivery_count := len(landing_dir.names("delivery-*")):
        run_monitor()
        delivered_df = spark.read.schema(pending_df.schema).parquet(delivery_glob)
        pending_df = pending_df.join(delivered_df, id_col, "left_anti")

    staging_dir = landing_dir.new_name("draft")
    range_starts = sequence_range_starts(pending_df, id_col, deliveries)
    if range_starts:
        batch_index = sum(
            ((col(id_col) >= start).cast("int") for start in range_starts[1:]), lit(0)
        )
        pending_df.withColumn("turn", batch_index).write.partitionBy("turn").parquet(
            landing_dir.path(staging_dir)
        )
    elif not delivery_count:
        # Write an empty delivery so that the monitor still creates its output tables.
        pending_df.write.parquet(landing_dir.path(f"{staging_dir}/turn=0"))
    partition_dirs = (f"{staging_dir}/turn={index}" for index in range(deliveries))
    for delivery_id, partition_dir in enumerate(
        filter(landing_dir.has, partition_dirs), delivery_count
    ):
        landing_dir.publish(partition_dir, f"delivery-{delivery_id}")
        run_monitor()
    landing_dir.discard(staging_dir)
