"""Timestamped table exports for consumers outside the warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from martlet.functions.times import run_stamp
from martlet.session import run_concurrently
from martlet.sources.formats import require_format
from martlet.sources.warehouse import Warehouse

EXPORT_FORMATS = ("json", "csv")


def export_tables(
    warehouse: Warehouse,
    export_name: str,
    tables: Mapping[str, DataFrame],
    formats: Sequence[str],
    as_of: datetime,
) -> dict[tuple[str, str], DataFrame]:
    """Write each table to ``exports/<export_name>_<timestamp>/<format>/<table>``.

    Returns the DataFrames read back from those files, keyed by table name and format.
    """
    for file_format in formats:
        require_format(file_format, EXPORT_FORMATS)
    export_dir = f"exports/{export_name}_{run_stamp(as_of)}"
    writes = {
        (table_name, file_format): partial(
            warehouse.table(
                f"{export_dir}/{file_format}/{table_name}", file_format
            ).replace,
            df,
        )
        for table_name, df in tables.items()
        for file_format in formats
    }
    return dict(
        zip(writes, run_concurrently(warehouse.spark, *writes.values()), strict=True)
    )
