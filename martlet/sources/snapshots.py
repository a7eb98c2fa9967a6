"""CSV snapshots of each monitoring run, with a JSON manifest per symbol."""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martlet.functions.times import run_stamp
from martlet.sources.warehouse import Warehouse

_ARCHIVE_CODEC = "gzip"


def build_snapshot_manifest(snapshots_df: DataFrame, data_type: str) -> DataFrame:
    """Return the bar count and date range for each run and symbol."""
    return snapshots_df.groupBy("symbol", "run_stamp").agg(
        lit(data_type).alias("data_type"),
        count("*").alias("records_count"),
        F.min("bar_date").alias("start_date"),
        F.max("bar_date").alias("end_date"),
    )


class SnapshotStore:
    """Snapshot storage partitioned by run.

    A symbol's bars are colocated in one of the run's files. Writing one file per symbol would
    produce millions of small files per run, each with only a few dozen rows.
    """

    def __init__(self, warehouse: Warehouse, data_type: str = "stock_data") -> None:
        partition_col = col("run_stamp")
        self._data_type = data_type
        self.bars = warehouse.table(f"snapshots/{data_type}/bars", "csv", partition_col)
        self.manifests = warehouse.table(
            f"snapshots/{data_type}/manifests", "json", partition_col
        )

    def save(
        self,
        df: DataFrame,
        runs: Sequence[datetime],
        symbols: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given runs and symbols with ``df``, which must include ``run_stamp``."""
        run_stamps = [run_stamp(run) for run in runs]
        if symbols is not None and self.bars.exists():
            retained_df = self.bars.read(run_stamps).filter(
                ~col("symbol").isin(list(symbols))
            )
            df = df.unionByName(retained_df)
        self.bars.replace_parts(run_stamps, df)
        manifests_df = build_snapshot_manifest(
            self.bars.read(run_stamps), self._data_type
        )
        self.manifests.replace_parts(run_stamps, manifests_df)

    def read(
        self,
        runs: Sequence[datetime] | None = None,
        symbols: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the saved bars, optionally filtered by run and symbol."""
        df = self.bars.read(None if runs is None else [run_stamp(run) for run in runs])
        return df if symbols is None else df.filter(col("symbol").isin(list(symbols)))

    def archived_runs(self) -> list[str]:
        return sorted(self.bars.parts(_ARCHIVE_CODEC))

    def archive_aged(self, as_of: datetime, days: int = 30) -> None:
        """Rewrite runs that are more than ``days`` full days old with gzip compression.

        Uncompressed files from earlier runs are listed for expiry rather than deleted; see
        ``Table.expire``.
        """
        cutoff = run_stamp(as_of - timedelta(days=days + 1))
        for table in (self.bars, self.manifests):
            old_runs = [
                run
                for run in table.parts() - table.parts(_ARCHIVE_CODEC)
                if run <= cutoff
            ]
            if old_runs:
                table.replace_parts(old_runs, table.read(old_runs), _ARCHIVE_CODEC)
                table.expire()
