"""Spark session setup and concurrent submission of independent actions."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Spark sizes tasks by compressed bytes, but narrow rows take about 20x that in a hash table.
TASK_BYTES = 16 << 20

# Monitors keep every seen ID in state, which the default state store would hold on the JVM heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **STREAM_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few months of daily partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording Python call sites triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "martlet",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended ``SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution will not resize.

    Uses the session's setting. If unset, a local session gets one partition per core, not 200.
    """
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS, None)
    configured_partitions = initial_partitions or spark.conf.get(
        SHUFFLE_PARTITIONS, None
    )
    if not configured_partitions and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured_partitions or spark.conf.get(SHUFFLE_PARTITIONS))


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` for running streaming monitors, using ``STREAM_SETTINGS`` as defaults."""
    return clone_session(
        spark, {**STREAM_SETTINGS, SHUFFLE_PARTITIONS: get_shuffle_partitions(spark)}
    )


def clone_session(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the settings of ``spark``, using ``defaults`` for unset keys."""
    session = spark.newSession()
    parent_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**defaults, **parent_conf}.items():
        session.conf.set(key, value)
    return session


def create_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone ``spark`` so that the task count, rather than task size, scales with the input.

    ``TASK_BYTES`` caps the scan split size and the target size of coalesced shuffle partitions.
    Shuffles start with one partition per split of ``input_bytes``. Smaller sizes and higher
    partition counts already set on ``spark`` are preserved.
    """
    # Unlike a new session, a clone keeps the caller's functions, views and storage options.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in (MAX_PARTITION_BYTES, ADVISORY_PARTITION_BYTES):
        session.conf.set(key, min(parse_bytes(spark.conf.get(key)), TASK_BYTES))
    num_splits = math.ceil(
        input_bytes / parse_bytes(session.conf.get(MAX_PARTITION_BYTES))
    )
    for key in (SHUFFLE_PARTITIONS, INITIAL_PARTITIONS):
        session.conf.set(key, max(get_shuffle_partitions(spark), num_splits))
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to ``spark``. Both must belong to the same Spark application."""
    if df.sparkSession is spark:
        return df
    view_name = f"martlet_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one action's straggler tasks with the next action's work. All actions finish
    before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
