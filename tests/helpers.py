"""Test helpers for building small source tables and comparing results."""

import itertools
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martlet.sources.files import Folder
from martlet.sources.landed import SCHEMAS


def make_df(spark: SparkSession, schema: str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or a source name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), _resolve_schema(schema))


def write_source_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def index_by_key(rows: DataFrame, key: str) -> dict:
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected), f"{key} is not unique"
    return rows_by_key


def run_sql(source_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` on the source tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    pairs = zip(
        sorted(actual, key=_exact_sort_key),
        sorted(expected, key=_exact_sort_key),
        strict=True,
    )
    for actual_row, expected_row in pairs:
        mismatches = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _is_close(a, b)
        ]
        assert not mismatches, f"{mismatches} in row {tuple(actual_row)}"


def physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan, which is the final AQE plan after an action on ``rows``."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every published or scratch table written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(self: DataFrameWriter, rows: DataFrame) -> None:
        explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(rows._jdf.queryExecution(), "formatted"))
        original_init(self, rows)

    with mock.patch.object(DataFrameWriter, "__init__", recording_init):
        yield plans


def count_shuffles_with_column(column: str, plans: Sequence[str]) -> int:
    """Count the shuffles that include ``column`` in plans captured by ``written_plans``."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "\n".join(plans)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def assert_matches_sql(result_df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that ``result_df`` matches the result of ``query`` on the columns the query selects."""
    columns, expected = run_sql(source_dir, query)
    assert_same_rows(result_df.select(*columns).collect(), expected)


class SimulatedCrash(RuntimeError):
    """Simulates a crash of the process running a job."""


@contextmanager
def stop_at_commit(
    table: str, number: int = 1, committed: bool = False
) -> Iterator[None]:
    """Inject and expect a crash before a table's ``number``-th commit, or after if ``committed``."""
    original_commit = Folder.write_new
    commit_counter = itertools.count(1)

    def commit_with_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = (
            folder.root.endswith(f"/{table}") and next(commit_counter) == number
        )
        if committed or not should_crash:
            original_commit(folder, name, text)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(Folder, "write_new", commit_with_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def _resolve_schema(schema: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(schema, schema))


def _to_arrow_table(schema: str, rows: Sequence) -> pa.Table:
    arrow_schema = to_arrow_schema(_resolve_schema(schema))
    records = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    assert all(set(row) <= set(arrow_schema.names) for row in records), "unknown column"
    return pa.Table.from_pylist(records, arrow_schema)


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def _exact_sort_key(row: tuple) -> list:
    exact_values = tuple(None if isinstance(value, float) else value for value in row)
    return _sort_key(exact_values)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
