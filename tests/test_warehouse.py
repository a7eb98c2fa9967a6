import math
import subprocess
import sys
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martlet.sources.files import Folder
from martlet.sources.landed import source_scan
from martlet.sources.scratch import RollingCheckpoint, scratch_root
from martlet.sources.warehouse import Batch, Table, _matching
from tests.awkward_tables import DST_TRANSITION, TEXTS
from tests.helpers import (
    assert_same_rows,
    make_df,
    physical_plan,
    settings,
    stop_at_commit,
    tuples,
)


def amounts(spark, *rows):
    return make_df(spark, "part string, amount long", rows)


def total(rows):
    return rows.groupBy("part").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_file_formats_round_trip_losslessly(spark, warehouse, file_format):
    # Synthetic edge-case strings.
    texts = [*TEXTS, '""', '"', "\\N", "\\", "\r", "ends\n", "\t", "\x00", "\ufeffmark"]
    numbers = [0.1 + 0.2, 5e-324, math.nan, math.inf, None]
    data = [
        (
            text,
            n,
            numbers[n % 5],
            date(1500, 3, 1),
            DST_TRANSITION,
            [None, [], texts][n % 3],
            text,
        )
        for n, text in enumerate(texts)
    ]
    schema = "a string, n int, x double, day date, ts timestamp_ntz, list array<string>, z string"
    stored_df = warehouse.table("t", file_format).replace(make_df(spark, schema, data))
    assert_same_rows(stored_df.collect(), data)


def test_failed_write_preserves_previous_table_version(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter("assert_true(id < 90) IS NULL"))
    with stop_at_commit("t"):
        table.replace(spark.range(5))
    assert warehouse.table("t").read().count() == 3


def test_batch_merge_is_idempotent_until_table_is_replaced(spark, warehouse):
    df = amounts(spark, ("a", 1))
    first_batch = Batch("feed", 0)
    for batch in (first_batch, Batch("feed", 1), first_batch, Batch("other feed", 0)):
        warehouse.table("t").merge(df, total, batch)
    table = warehouse.table("t")
    assert tuples(table.read()) == [("a", 3)]
    table.compact()
    assert table.has_batch(first_batch)
    table.replace(df)
    assert not table.has_batch(first_batch)


def test_manifest_size_is_bounded_and_lookup_avoids_directory_listing(spark, warehouse):
    table = warehouse.table("t")
    for batch_id in range(200):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch("feed", batch_id),
        )
    manifests = sorted(Path(warehouse.root, "t", "_manifests").glob("*.json"))
    sizes = [manifest.stat().st_size for manifest in manifests]
    assert max(sizes[100:]) < 2 * max(sizes[:20])
    with mock.patch.object(Folder, "names", side_effect=AssertionError):
        assert tuples(warehouse.table("t").read()) == [
            (batch_id,) for batch_id in range(200)
        ]


def test_single_key_upsert_rewrites_one_partition_and_shuffles_only_matched_rows(
    spark, warehouse
):
    initial_df = amounts(spark, *((str(n), 1) for n in range(99)))
    warehouse.table("t", key=["part"]).merge(initial_df, total)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        table = warehouse.table("t", key=["part"])
        files_before = {
            partition: set(table.read([partition]).inputFiles())
            for partition in table.parts()
        }
        with mock.patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy:
            table.merge(amounts(spark, ("7", 1), ("7", 1)), total)

    assert tuples(table.read()) == sorted(
        (str(n), 3 if n == 7 else 1) for n in range(99)
    )
    rewritten = [
        partition
        for partition in files_before
        if set(table.read([partition]).inputFiles()) != files_before[partition]
    ]
    assert (len(files_before), len(rewritten)) == (8, 1)
    anti_join_plan = physical_plan(write_spy.call_args.args[1]).partition("LeftAnti")[2]
    assert "FileScan" in anti_join_plan and "hashpartitioning" not in anti_join_plan


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("t", part_of=col("part"))
    table.replace(amounts(spark, ("a", 1), ("b", 1)))
    unaffected_files = table.read(["a"]).inputFiles()
    table.merge(amounts(spark, ("b", 2), ("c", 5)), total)
    assert tuples(table.read()) == [("a", 1), ("b", 3), ("c", 5)]
    assert table.read(["a"]).inputFiles() == unaffected_files


def test_partitioned_table_opened_without_part_of_allows_reads_but_rejects_merge(
    spark, warehouse
):
    warehouse.table("t", part_of=col("part")).replace(amounts(spark, ("a", 1)))
    reopened_table = warehouse.table("t")
    assert (reopened_table.read().count(), reopened_table.superseded()) == (1, [])
    with pytest.raises(ValueError, match="part_of"):
        reopened_table.merge(amounts(spark, ("a", 1)), total)


def test_append_new_skips_existing_keys_including_nulls(spark, warehouse):
    table = warehouse.table("t")
    table.append_new(amounts(spark, ("a", 1), (None, 1)), ["part"])
    table.append_new(amounts(spark, ("a", 2), (None, 2), ("b", 2)), ["part"])
    assert tuples(table.read()) == [(None, 1), ("a", 1), ("b", 2)]


def test_release_deletes_only_superseded_files_from_current_run(spark, warehouse):
    previous_run_df = warehouse.table("t").replace(spark.range(1))
    table = warehouse.table("t")
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    assert len(table.superseded()) == 2
    table.release()
    assert len(table.superseded()) == 1
    assert (previous_run_df.count(), table.read().count()) == (1, 3)


def test_folder_rejects_deleting_or_overwriting_unowned_paths(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    folder = Folder(spark, str(tmp_path))
    for name in ("theirs", "", f"{folder.new_name('own')}/../theirs"):
        with pytest.raises(PermissionError):
            folder.discard(name)
    with pytest.raises(FileExistsError):
        folder.write_new("theirs", "lost")
    assert (tmp_path / "theirs").read_text() == "keep"


def test_rolling_checkpoint_retains_only_latest_copy_in_checkpoint_dir(spark):
    checkpoint = RollingCheckpoint(spark)
    df = spark.range(4)
    files = []
    for _ in range(3):
        df, match_count = checkpoint.save_and_count(
            df.selectExpr("id + 1 AS id"), "id > 4"
        )
        files.append(Path(urlparse(df.inputFiles()[0]).path))
    assert (match_count, df.count()) == (2, 4)
    assert [file.exists() for file in files] == [False, False, True]
    assert files[-1].is_relative_to(urlparse(scratch_root(spark)).path)


def test_process_cleans_up_only_its_own_scratch_tables(tmp_path):
    (tmp_path / "theirs").mkdir()
    script = f"""
from martlet.session import build_session
from martlet.sources.scratch import checkpoint_table
spark = build_session("exit", "local[1]", {{"spark.checkpoint.dir": "{tmp_path}"}})
print(*checkpoint_table(spark.range(3)).inputFiles())
spark.stop()
"""
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, capture_output=True, text=True
    )
    assert str(tmp_path) in result.stdout
    assert not list(tmp_path.rglob("*.parquet")) and (tmp_path / "theirs").exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(cluster_session)


def test_unknown_source_format_or_table_raises(spark, warehouse):
    with pytest.raises(ValueError, match="unknown source"):
        source_scan(spark, "anywhere", "invoices")
    with pytest.raises(ValueError, match="unsupported format"):
        warehouse.table("t", "xml")
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_large_upsert_prunes_unmatched_rows_before_joining(spark, warehouse):
    def make_amounts_df(step, amount):
        ids_df = spark.range(0, 100_000, step)
        return ids_df.selectExpr(
            "nullif(id, 0) AS id", "id % 3 AS part", f"{amount} AS amount"
        )

    def matching_spy(stored_df, *args):
        join_input_counts.append(stored_df.count())
        return _matching(stored_df, *args)

    table = warehouse.table("amounts", part_of=col("part"), key=["id"])
    join_input_counts = []
    table.append(make_amounts_df(1, 0))
    with mock.patch("martlet.sources.warehouse._matching", matching_spy):
        table.put(make_amounts_df(10, 1))
    expected = [(n or None, n % 3, int(n % 10 == 0)) for n in range(100_000)]
    assert tuples(table.read()) == expected
    assert max(join_input_counts) < 11_000
