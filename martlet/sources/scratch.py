"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
optimizer accurate size statistics, so Spark broadcasts it only when it really is small. Each
process writes to its own subdirectory and deletes it on exit.
"""

import atexit
import tempfile
from contextlib import suppress
from threading import Lock

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count_if, expr

from martlet.session import is_local
from martlet.sources.files import Folder

_process_folders: dict[str, str] = {}
_process_folders_lock = Lock()


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlet-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return this process's scratch directory under ``scratch_root``."""
    with _process_folders_lock:
        root = scratch_root(spark)
        if root not in _process_folders:
            parent = Folder(spark, root)
            name = parent.new_name("martlet")
            atexit.register(_delete_at_exit, parent, name)
            _process_folders[root] = parent.path(name)
        return _process_folders[root]


def _delete_at_exit(parent: Folder, name: str) -> None:
    # The JVM may already have shut down.
    with suppress(Py4JError, OSError):
        parent.discard(name)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table and return a DataFrame that reads from it."""
    return RollingCheckpoint(df.sparkSession).save(df)


class RollingCheckpoint:
    """Checkpoint for iterative jobs. Each save replaces the previous checkpoint."""

    def __init__(self, spark: SparkSession, compression: str | None = None) -> None:
        self._spark = spark
        self._compression = compression
        self._folder = Folder(spark, scratch_folder(spark))
        self._current: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back. The previous checkpoint can no longer be read."""
        name = self._folder.new_name("step")
        df.write.parquet(self._folder.path(name), compression=self._compression)
        self.discard()
        self._current = name
        return self._spark.read.schema(df.schema).parquet(self._folder.path(name))

    def save_and_count(
        self, df: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Save ``df`` and count the rows matching the SQL ``condition`` in the same pass."""
        observation = Observation()
        saved_df = self.save(
            df.observe(observation, count_if(expr(condition)).alias("rows"))
        )
        return saved_df, observation.get["rows"]

    def save_and_list(
        self, df: DataFrame, column: Column | None
    ) -> tuple[DataFrame, set | None]:
        """Save ``df`` and collect the distinct values of ``column``, if given, in the same pass.

        The column must have low cardinality, such as a date.
        """
        if column is None:
            return self.save(df), None
        observation = Observation()
        saved_df = self.save(
            df.observe(observation, collect_set(column).alias("labels"))
        )
        return saved_df, set(observation.get["labels"])

    def discard(self) -> None:
        """Delete the current checkpoint."""
        if self._current:
            self._folder.discard(self._current)
            self._current = None
