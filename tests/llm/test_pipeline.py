from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from martlet.llm import jobs
from martlet.sources.scratch import checkpoint_table
from tests.helpers import physical_plan
from tests.llm.corpus_helpers import (
    CORPUS_SCHEMAS,
    assert_conflicting_columns_preserved,
    documents,
    write_corpus_tables,
    prose,
    with_conflicting_columns,
)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    footer = "\n".join(prose(n, 20) for n in (901, 902, 903))
    question = prose(904, 14)
    rows = [(n, prose(n), "en", "abc"[n % 3]) for n in range(90)]
    rows += [
        (100, None, None, None),
        (101, prose(101).upper()),
        (102, f"{prose(102)}\n{footer}"),
        (103, f"{prose(103)}\n{footer}"),
        (104, footer),
        (105, prose(105, 5000)),
        (106, f"{prose(105, 5000)} Fin."),
        (107, f"{prose(107)} {question}"),
        (None, prose(108), None, None),
        rows[0],
    ]
    source_dir = write_corpus_tables(tmp_path, benchmark=[(1, question)])
    docs, dropped_ids = with_conflicting_columns(documents(spark, rows)), {}
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = checkpoint_table(stage(spark, docs, source_dir))
        assert filtered_df.dtypes == docs.dtypes
        id_counts = [
            Counter(row.doc_id for row in df.collect()) for df in (docs, filtered_df)
        ]
        dropped_ids[name], docs = sorted(id_counts[0] - id_counts[1]), filtered_df

    assert dropped_ids == {
        "quality_rules": [100, 101],
        "line_dedup": [104],
        "simhash_dedup": [0, 106],
        "benchmark_decontamination": [107],
    }
    assert docs.where("doc_id = 103").first()[1::3][:2] == (prose(103), len(prose(103)))
    mixed_df = mixing_stage(spark, docs, source_dir)
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert source_counts["a"] < source_counts["b"] < source_counts["c"]
    assert_conflicting_columns_preserved(mixed_df)


def test_end_to_end_output_is_deduplicated_and_decontaminated(spark, sample_dir):
    mixed_df = corpus_pipeline.run(spark, sample_dir)
    assert mixed_df.columns == [*CORPUS_SCHEMAS["documents"], "copy"]
    first_copies = mixed_df.where("copy = 1").collect()
    assert len({row.text for row in first_copies}) == len(first_copies) > 500
    contaminated_df = jobs.benchmark_decontamination(spark, sample_dir).where(
        "contaminated"
    )
    assert mixed_df.join(contaminated_df, "doc_id").isEmpty()


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_returns_one_result_per_all_null_row(spark, tmp_path, job):
    source_dir = write_corpus_tables(
        tmp_path,
        documents=[(None, None, None, None)] * 2,
        pages=[(None, None, None)] * 2,
        labels=[(None, None)],
        benchmark=[(None, None)],
    )
    first_row, second_row = job(spark, source_dir).collect()
    assert first_row == second_row


@pytest.mark.parametrize(
    "job", [jobs.source_mixing, jobs.line_dedup, jobs.benchmark_decontamination]
)
def test_native_jobs_avoid_python_workers_and_cross_joins(spark, sample_dir, job):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        plans.append(physical_plan(job(spark, sample_dir)))
    for forbidden_node in (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert forbidden_node not in "".join(plans)
