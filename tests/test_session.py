import pytest

from martlet.session import (
    ADVISORY_PARTITION_BYTES,
    MAX_PARTITION_BYTES,
    TASK_BYTES,
    bind_to_session,
    get_shuffle_partitions,
    create_sized_session,
)
from martlet.sources.files import Folder
from tests.helpers import settings, tuples


@pytest.mark.parametrize(("cuts", "tasks"), [(0, 8), (50, 50), (5_000, 5_000)])
def test_shuffle_partitions_scale_with_input_without_changing_caller_config(
    spark, cuts, tasks
):
    original_conf = spark.conf.getAll
    assert (
        get_shuffle_partitions(create_sized_session(spark, cuts * TASK_BYTES)) == tasks
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("key", [MAX_PARTITION_BYTES, ADVISORY_PARTITION_BYTES])
@pytest.mark.parametrize(("own", "used"), [("4g", TASK_BYTES), ("1m", 1 << 20)])
def test_partition_size_is_capped_at_task_bytes(spark, key, own, used):
    with settings(spark, {key: own}):
        assert int(create_sized_session(spark, 0).conf.get(key)) == used


def test_sized_session_inherits_caller_state_and_results_bind_to_caller(spark):
    caller_session = spark.newSession()
    caller_session.conf.set("fs.store.region", "north")
    caller_session.sql(
        "CREATE TEMPORARY FUNCTION twice(n bigint) RETURNS bigint RETURN 2 * n"
    )
    caller_session.range(2).createTempView("numbers")

    sized_session = create_sized_session(caller_session, 0)
    assert sized_session.conf.get("fs.store.region") == "north"
    bind_to_session(
        caller_session, sized_session.sql("SELECT twice(id) AS n FROM numbers")
    ).createTempView("doubled")
    assert tuples(caller_session.table("doubled")) == [(0,), (2,)]


def test_folder_size_handles_files_directories_and_missing_paths(spark, tmp_path):
    (tmp_path / "folder" / "day=1").mkdir(parents=True)
    for name, size in {"file": 3, "folder/a": 5, "folder/day=1/b": 7}.items():
        (tmp_path / name).write_bytes(bytes(size))
    assert list(map(Folder(spark, tmp_path).size, ["file", "folder", "missing"])) == [
        3,
        12,
        0,
    ]
