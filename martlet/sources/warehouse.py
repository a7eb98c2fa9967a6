"""Published tables with atomic commits, safe against interrupted or retried jobs.

Spark's overwrite mode clears a directory before writing, so an interrupted job loses the table,
and a merge cannot overwrite the table it reads. Here every write goes to a new directory and is
committed through a small manifest listing the directories that make up the table. Each table
supports one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from martlet.operators.keyed import split_by_bloom_filter
from martlet.session import get_shuffle_partitions
from martlet.sources.files import Folder
from martlet.sources.formats import (
    read_files,
    require_format,
    with_concurrent_writers,
    write_files,
)
from martlet.sources.scratch import RollingCheckpoint, scratch_folder

_PARTITION_COLUMN = "table_part"
# A feed's appends are compacted once a partition has this many directories of one generation.
_COMPACTION_FAN_IN = 16
# At or above this many changed rows, an update no longer relies on Spark broadcasting their keys.
_LARGE_CHANGE_THRESHOLD = 10_000
# Logs and messages are highly repetitive, so zstd compresses them far better than Spark's default.
LOG_COMPRESSION = "zstd"


class Batch(NamedTuple):
    """Identifier of a batch within a ``feed``. Batches arrive in ``number`` order."""

    feed: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    hash_parts: int | None = None
    view: dict | None = None


class Table:
    """A persistent table with atomic writes.

    ``part_of`` is the partition expression. It must yield a short, non-null value such as a day or
    month, and a write rewrites only the affected partitions. With a ``key``, which must determine
    the partition, only the existing rows that match a change are shuffled. A table with a key but
    no ``part_of`` is hash-partitioned, using the shuffle partition count of the creating session.

    A write tagged with a ``Batch`` is idempotent: it is skipped if that batch was already applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        part_of: Column | None = None,
        key: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        require_format(file_format)
        self.spark = spark
        self._format = file_format
        self._compression = compression
        self._key = list(key)
        self._folder = Folder(spark, path)
        self._written: set[str] = set()
        self._known = _Manifest()
        self._hash_parts = None
        if key and part_of is None:
            self._hash_parts = self._manifest().hash_parts or get_shuffle_partitions(
                spark
            )
            part_of = pmod(F.hash(*key), lit(self._hash_parts))
        self._part_of = None if part_of is None else part_of.cast("string")

    def exists(self) -> bool:
        return self._manifest().schema is not None

    def parts(self, compression: str = "") -> set[str]:
        """Return all partition values, or only those written with ``compression``."""
        return {
            _parse_partition_value(f)
            for f in self._manifest().folders
            if f.startswith(compression)
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of ``partitions``. Later commits are not visible."""
        if not self.exists():
            raise FileNotFoundError(
                f"no table has been published at {self._folder.root}"
            )
        return self._read_folders(self._folders(partitions))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        return self.read(self._touched(df))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new contents."""
        base = self._manifest()
        schema = df.schema.jsonValue()
        self._commit(base, schema=schema, folders=self._write(self.gathered(df)))
        return self.read()

    def replace_by_view(self, definition: dict) -> None:
        """Replace any materialized rows with a view ``definition`` for computing them."""
        self._commit(self._manifest(), view=definition)

    def view(self) -> dict | None:
        """Return the definition set by ``replace_by_view``, unless rows were written since."""
        return self._manifest().view

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, compression: str | None = None
    ) -> None:
        """Drop ``partitions`` and add ``df`` in a single commit."""
        self._change(
            df, self._folders(partitions), label=compression, compression=compression
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_batch(batch):
            self._change(self.gathered(df), (), batch)
            if batch is not None:
                self._fold()

    def new_rows(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not in the table. Matching is null-safe."""
        if not self.exists():
            return df
        return _matching(df, self.read_beside(df), keys, "left_anti")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.append(self.new_rows(df, keys))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by table partition, splitting any that is too large for one task."""
        if self._hash_parts:
            return df.repartition(self._hash_parts, *self._key)
        if self._part_of is None:
            return df
        return (
            df.withColumn(_PARTITION_COLUMN, self._part_of)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def append_gathered(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows already repartitioned by ``gathered``, without a shuffle or sort."""
        if not self.has_batch(batch):
            self._change(with_concurrent_writers(df), (), batch)
            if batch is not None:
                self._fold()

    def append_new_gathered(
        self, df: DataFrame, keys: Sequence[str], partitions: set[str]
    ) -> None:
        """Like ``append_gathered``, but skip rows whose ``keys`` are already in the table.

        All rows must belong to ``partitions``. Only rows in partitions that already exist are
        anti-joined, and therefore shuffled.
        """
        if overlap := partitions & self.parts():
            in_overlap = self._part_of.isin(sorted(overlap))
            # Force a sort-merge join: keys compress so well that Spark, going by file size, would
            # broadcast millions of them.
            existing_df = self.read(overlap).hint("merge")
            new_df = _matching(df.filter(in_overlap), existing_df, keys, "left_anti")
            df = df.filter(~in_overlap).unionByName(self.gathered(new_df))
        self.append_gathered(df)

    def update(
        self,
        changes_df: DataFrame,
        update_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Replace the affected rows with ``update_fn(existing_df, changes_df)``.

        Affected rows share a key with ``changes_df`` or, if the table has no key, a partition. If
        the table does not exist, it is created from ``changes_df``. Either way, ``changes_df`` is
        evaluated exactly once.
        """
        if not self.exists():
            self.append(changes_df, batch)
        elif not self.has_batch(batch):
            # Checkpointed changes have a known size, so Spark broadcasts them if they are small.
            checkpoint = RollingCheckpoint(self.spark)
            changes_df, partitions = checkpoint.save_and_list(changes_df, self._part_of)
            updated_df = self._updated(self.read(partitions), changes_df, update_fn)
            self._change(updated_df, self._folders(partitions), batch)
            checkpoint.discard()

    def put(self, df: DataFrame) -> None:
        """Insert ``df``, replacing all existing rows with a matching key."""
        self.update(df, lambda _, new_df: new_df)

    def merge(
        self,
        df: DataFrame,
        resolve_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``df``: reduce it with ``resolve_fn``, then again along with the existing rows."""

        def combine(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return resolve_fn(existing_df.unionByName(new_df, allowMissingColumns=True))

        self.update(resolve_fn(df), combine, batch)

    def compact(self) -> None:
        """Rewrite the table into well-sized files after many small appends."""
        self._change(self.gathered(self.read().hint("rebalance")), self._folders())

    def next_batch(self, feed: str) -> Batch:
        """Return the batch that follows the last committed batch of ``feed``."""
        return Batch(feed, self._manifest().last_batches.get(feed, -1) + 1)

    def has_batch(self, batch: Batch | None) -> bool:
        return batch is not None and batch < self.next_batch(batch.feed)

    def superseded(self) -> list[str]:
        """Return the paths of data directories that the current manifest does not reference."""
        active = set(self._folders())
        listed = [
            f
            for name in self._folder.names("*-*")
            for f in self._parts_in(name) or [name]
        ]
        return [self._folder.path(folder) for folder in listed if folder not in active]

    def release(self) -> None:
        """Delete the superseded directories written by this instance.

        Directories from earlier runs may still have readers and are never deleted here.
        """
        active = self._folders()
        unreferenced = self._written - {
            *active,
            *(folder.split("/")[0] for folder in active),
        }
        for folder in unreferenced:
            self._folder.discard(folder)
        self._written -= unreferenced

    def expire(self) -> None:
        """Call ``release`` and list the remaining superseded paths in ``_expired/<version>.txt``.

        The file has one path per line, for the storage cleanup job to delete after a grace period.
        """
        self.release()
        name = f"_expired/{self._manifest().version:012d}.txt"
        paths = self.superseded()
        if paths and not self._folder.has(name):
            self._folder.write_new(name, "".join(f"{path}\n" for path in paths))

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            f
            for f in self._manifest().folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        paths = map(self._folder.path, folders)
        schema = StructType.fromJson(self._known.schema)
        return read_files(self.spark, list(paths), self._format, schema)

    def _touched(self, df: DataFrame) -> set[str] | None:
        """Return the distinct partition values of ``df`` without computing its other columns."""
        if self._part_of is None:
            return None
        return {
            partition for (partition,) in df.select(self._part_of).distinct().collect()
        }

    def _updated(
        self,
        existing_df: DataFrame,
        changes_df: DataFrame,
        update_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply the changes to ``existing_df``. Unchanged rows are copied without a shuffle."""
        if not self._key:
            return self.gathered(update_fn(existing_df, changes_df))

        def update_matched(df: DataFrame) -> DataFrame:
            return update_fn(
                _matching(df, changes_df, self._key, "left_semi"), changes_df
            )

        def filter_unmatched(df: DataFrame) -> DataFrame:
            return _matching(df, changes_df, self._key, "left_anti")

        if changes_df.count() < _LARGE_CHANGE_THRESHOLD:
            return self.gathered(update_matched(existing_df)).unionByName(
                filter_unmatched(existing_df)
            )
        candidates_df, unmatched_df = split_by_bloom_filter(
            existing_df, changes_df, self._key
        )
        shuffled_df = update_matched(candidates_df).unionByName(
            filter_unmatched(candidates_df)
        )
        return with_concurrent_writers(
            self.gathered(shuffled_df).unionByName(unmatched_df)
        )

    def _fold(self, label: str = "data", generation: int = 1) -> None:
        """Run size-tiered compaction so the directory count grows logarithmically with appends."""
        tier = [folder for folder in self._folders() if folder.startswith(f"{label}-")]
        folder_counts = Counter(map(_parse_partition_value, tier))
        if to_compact := [
            folder
            for folder in tier
            if folder_counts[_parse_partition_value(folder)] >= _COMPACTION_FAN_IN
        ]:
            self.release()
            compacted_df = self.gathered(
                self._read_folders(to_compact).hint("rebalance")
            )
            self._change(compacted_df, to_compact, label=f"folded{generation}")
            self._fold(f"folded{generation}", generation + 1)

    def _change(
        self,
        df: DataFrame,
        dropped_folders: Collection[str],
        batch: Batch | None = None,
        label: str | None = None,
        compression: str | None = None,
    ) -> None:
        """Commit a new table version that adds ``df`` and removes ``dropped_folders``."""
        base = self._manifest()
        is_unpartitioned = self._part_of is None
        if any(
            is_unpartitioned != (_parse_partition_value(folder) == "")
            for folder in base.folders
        ):
            raise ValueError(
                f"{self._folder.root} was not created with this part_of or key"
            )
        retained_folders = sorted(set(base.folders) - set(dropped_folders))
        self._commit(
            base,
            schema=df.schema.jsonValue(),
            folders=retained_folders + self._write(df, label, compression),
            last_batches=base.last_batches | dict([batch] if batch else []),
        )

    def _write(
        self, df: DataFrame, label: str | None = None, compression: str | None = None
    ) -> list[str]:
        name = self._folder.new_name(label or "data")
        partition_cols = (
            {} if self._part_of is None else {_PARTITION_COLUMN: self._part_of}
        )
        path = self._folder.path(name)
        compression = compression or self._compression
        write_files(
            df.withColumns(partition_cols),
            path,
            self._format,
            list(partition_cols),
            compression,
        )
        folders = self._parts_in(name) if partition_cols else [name]
        self._written.update([name, *folders])
        return folders

    def _parts_in(self, name: str) -> list[str]:
        return [
            f"{name}/{partition}"
            for partition in self._folder.names(f"{name}/{_PARTITION_COLUMN}=*")
        ]

    def _commit(self, base: _Manifest, **manifest_fields) -> None:
        """Write the manifest version after ``base``, failing if another writer committed first."""
        manifest = _Manifest(
            base.version + 1, hash_parts=self._hash_parts, **manifest_fields
        )
        self._folder.write_new(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )

    def _manifest(self) -> _Manifest:
        """Return the latest manifest.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, stride = self._known.version, 1
        while stride:
            if self._folder.has(_manifest_name(version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        if version > self._known.version:
            self._known = _Manifest(
                **json.loads(self._folder.read_text(_manifest_name(version)))
            )
        return self._known


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _matching(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.select(*(col(key).alias(f"other_{key}") for key in keys))
    return left_df.join(
        right_keys_df, [col(key).eqNullSafe(col(f"other_{key}")) for key in keys], how
    )


class Warehouse:
    """Tables under a target directory, or under a scratch directory deleted on process exit."""

    def __init__(self, spark: SparkSession, target_dir: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            target_dir or f"{scratch_folder(spark)}/warehouse-{uuid4().hex}"
        )

    def table(
        self,
        name: str,
        file_format: str = "parquet",
        part_of: Column | None = None,
        key: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", file_format, part_of, key)

    def daily_table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return a table partitioned by the date of its ``ts`` column."""
        path = f"{self.root}/{name}"
        date_col = col("ts").cast("date")
        return Table(
            self.spark, path, part_of=date_col, key=key, compression=LOG_COMPRESSION
        )

    def save_report(
        self, df: DataFrame, name: str, replace_where: Column | None = None
    ) -> DataFrame:
        """Write one JSON document per row to ``reports/<name>`` and read them back.

        Overwrites all existing documents, or only those matching ``replace_where``.
        """
        table = self.table(report_table_path(name), "json")
        if replace_where is None or not table.exists():
            return table.replace(df)
        return table.replace(
            df.unionByName(table.read().filter(~replace_where))
        ).filter(replace_where)

    def report(self, name: str) -> DataFrame:
        """Read the documents written by ``save_report``."""
        return self.table(report_table_path(name), "json").read()


def report_table_path(name: str) -> str:
    """Return the path of the JSON table for report ``name``, relative to the warehouse root."""
    return f"reports/{name}"
