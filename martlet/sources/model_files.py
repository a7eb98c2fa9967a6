"""Distributed reader for a directory of SQL model files.

Spark's built-in readers collect all paths on the driver and skip names that start with a dot or an
underscore, as many model names do. The directory is therefore traversed breadth-first on the
executors.
"""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martlet.operators.keyed import repartition_by_keys, union_all
from martlet.sources.files import Folder
from martlet.sources.scratch import RollingCheckpoint

_FILES_PER_BATCH = 100


def read_model_folder(spark: SparkSession, models_dir: str) -> DataFrame:
    """Recursively read all ``.sql`` files under ``models_dir`` as ``(file_path, sql_text)``.

    Paths are relative to ``models_dir``, which must be on a file system that PyArrow can open from
    the executors. An unreadable directory or file raises an error.
    """
    uri = Folder(spark, models_dir).uri().replace("s3a://", "s3://", 1)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            if entries := filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, folder))
            ):
                paths = [posixpath.join(folder, entry.base_name) for entry in entries]
                is_folder = [entry.type == fs.FileType.Directory for entry in entries]
                yield pa.record_batch({"file_path": paths, "is_folder": is_folder})

    def read_sql_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def read_text(path: str) -> str:
            with filesystem.open_input_stream(posixpath.join(root, path)) as stream:
                return stream.read().decode(errors="replace")

        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["file_path"][
                    offset : offset + _FILES_PER_BATCH
                ].to_pylist()
                yield pa.record_batch(
                    {"file_path": paths, "sql_text": list(map(read_text, paths))}
                )

    folders_df = spark.range(1).select(lit("").alias("file_path"))
    pending_count = 1
    level_dfs = []
    while pending_count:
        entries_df = repartition_by_keys(folders_df, "file_path").mapInArrow(
            list_directories, "file_path string, is_folder boolean"
        )
        level_df, pending_count = RollingCheckpoint(spark).save_and_count(
            entries_df, "is_folder"
        )
        level_dfs.append(level_df)
        folders_df = level_df.filter("is_folder")
    files_df = union_all(level_dfs).filter(
        "NOT is_folder AND endswith(file_path, '.sql')"
    )
    return repartition_by_keys(files_df, "file_path").mapInArrow(
        read_sql_files, "file_path string, sql_text string"
    )
