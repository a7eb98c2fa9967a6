"""Parquet, JSON and CSV readers and writers, configured for lossless round trips."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from martlet.session import bind_to_session, clone_session

# Spark's default timestamp format only has millisecond precision.
_ISO_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_OPTIONS = {
    "parquet": {},
    "json": {**_ISO_TIMES, "ignoreNullFields": False},
    "csv": {
        **_ISO_TIMES,
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Gzip and multiline CSV files are not splittable, so each is read by a single task.
_MAX_TEXT_FILE_ROWS = 1_000_000

# With Spark's default split size and file open cost, a task reads at most this many files.
_MAX_OPEN_FILES = 32


def require_format(file_format: str, allowed: Sequence[str] = tuple(_OPTIONS)) -> None:
    if file_format not in allowed:
        raise ValueError(
            f"unsupported format {file_format!r}; choose from {', '.join(allowed)}"
        )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write ``df`` to ``path``, which must not exist. For CSV, nested columns are JSON-encoded."""
    require_format(file_format)
    if file_format == "csv":
        nested_columns = _nested_columns(df.schema)
        df = df.withColumns(
            {name: to_json(name, _ISO_TIMES) for name in nested_columns}
        )
    options = dict(_OPTIONS[file_format])
    if file_format != "parquet":
        options["maxRecordsPerFile"] = _MAX_TEXT_FILE_ROWS
    if compression:
        options["compression"] = compression
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        path
    )


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``df``, keeping one file open per output partition.

    Use this when each task writes to only a few partitions. By default, Spark first sorts rows by
    partition, which can spill to disk. It still falls back to sorting in tasks with too many
    partitions. The caller's session is not modified.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    return bind_to_session(clone_session(df.sparkSession, settings), df)


def read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_files``. Malformed records raise instead of becoming null rows."""
    require_format(file_format)
    reader = spark.read.format(file_format).options(
        **_OPTIONS[file_format], mode="FAILFAST"
    )
    if file_format != "csv":
        return reader.schema(schema).load(list(paths))

    nested_columns = _nested_columns(schema)
    csv_fields = [
        StructField(f.name, StringType() if f.name in nested_columns else f.dataType)
        for f in schema
    ]
    # An unquoted empty field is always null. Setting nullValue to a sentinel that never occurs in
    # the data stops the reader from also parsing quoted empty strings as null.
    df = (
        reader.option("nullValue", uuid4().hex)
        .schema(StructType(csv_fields))
        .load(list(paths))
    )
    return df.withColumns(
        {
            name: from_json(name, data_type, _ISO_TIMES)
            for name, data_type in nested_columns.items()
        }
    )


def _nested_columns(schema: StructType) -> dict[str, DataType]:
    complex_types = (ArrayType, MapType, StructType)
    return {f.name: f.dataType for f in schema if isinstance(f.dataType, complex_types)}
