import pytest
from pyspark.errors import AnalysisException

from martlet.llm import command_line
from martlet.llm.jobs import JOBS, line_dedup
from martlet.sources.warehouse import Warehouse
from tests.helpers import tuples
from tests.llm.corpus_helpers import write_corpus_tables


@pytest.fixture
def target_dir(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    return str(tmp_path / "warehouse")


def read_result_texts(spark, target_dir, job_name):
    return tuples(
        Warehouse(spark, target_dir).table(f"results/{job_name}").read(),
        "doc_id",
        "text",
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit) as exc_info:
        command_line.run_selected_job(JOBS, ["--help"])
    assert exc_info.value.code == 0
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "argv", [[], ["no_such_job"], ["line_dedup", "--source", "landed"]]
)
def test_invalid_arguments_exit_with_usage(argv, capsys):
    with pytest.raises(SystemExit) as exc_info:
        command_line.run_selected_job(JOBS, argv)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


def test_selected_job_writes_result_and_prints_only_row_count(
    spark, tmp_path, target_dir, capsys
):
    source_dir = write_corpus_tables(
        tmp_path / "landed", documents=[(1, "a\nb\nc"), (2, "a\nb\nc\nd")]
    )
    command_line.run_selected_job(
        JOBS, ["line_dedup", "--source", source_dir, "--target", target_dir]
    )
    assert read_result_texts(spark, target_dir, "line_dedup") == [
        (1, "a\nb\nc"),
        (2, "d"),
    ]
    assert capsys.readouterr().out == "results/line_dedup: 2 rows\n"


def test_rerun_overwrites_result_only_on_success(spark, tmp_path, target_dir):
    def run_job(source_dir):
        command_line.run_single_job(
            "cut", line_dedup, ["--source", source_dir, "--target", target_dir]
        )

    run_job(write_corpus_tables(tmp_path / "first", documents=[(1, "old")]))
    run_job(write_corpus_tables(tmp_path / "second", documents=[(2, "new")]))
    with pytest.raises(AnalysisException):
        run_job(str(tmp_path / "missing"))
    assert read_result_texts(spark, target_dir, "cut") == [(2, "new")]
