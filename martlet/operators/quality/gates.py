"""Table-level quality gates: freshness, row count and rule suite checks, with an overall status."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from martlet.functions.labels import first_matching_label
from martlet.functions.times import epoch_micros, hour_boundaries, timestamp_literal
from martlet.operators.keyed import union_all
from martlet.operators.quality.rules import Rule
from martlet.operators.quality.suites import run_tests
from martlet.sources.scratch import checkpoint_table

# Exceptions raised by a missing table, a missing column or a failed Spark job.
_CHECK_EXECUTION_ERRORS = (KeyError, FileNotFoundError, PySparkException, Py4JJavaError)


def with_freshness(df: DataFrame, as_of: datetime, max_delay_hours: int) -> DataFrame:
    """Add ``hours_old``, ``is_fresh`` and ``status`` (PASS, FAIL or ERROR) from ``latest_date``."""
    hours_old = hour_boundaries(
        col("latest_date").cast("timestamp_ntz"), timestamp_literal(as_of)
    )
    is_fresh = hours_old <= max_delay_hours
    return df.withColumns(
        {
            "hours_old": hours_old,
            "is_fresh": is_fresh,
            "status": _status_column(is_fresh),
        }
    )


@dataclass(frozen=True)
class FreshnessCheck:
    """Check that the latest date or timestamp in a column is at most ``max_delay_hours`` old."""

    table: str
    column: str
    max_delay_hours: int = 24
    category: ClassVar[str] = "freshness"

    def measure(self, df: DataFrame, as_of: datetime) -> DataFrame:
        latest_df = df.agg(F.max(self.column).alias("latest_date"))
        return with_freshness(latest_df, as_of, self.max_delay_hours).select(
            "status",
            col("hours_old").alias("observed"),
            lit(self.max_delay_hours).alias("max_allowed"),
            to_json(struct("latest_date", "is_fresh")).alias("details"),
            when(isnull("latest_date"), f"no value in {self.column}").alias("error"),
        )


@dataclass(frozen=True)
class VolumeCheck:
    """Check that the row count is within inclusive bounds."""

    table: str
    min_rows: int = 1_000
    max_rows: int = 1_000_000
    category: ClassVar[str] = "volume"

    def measure(self, df: DataFrame, as_of: datetime) -> DataFrame:
        return df.agg(
            _status_column(count("*").between(self.min_rows, self.max_rows)).alias(
                "status"
            ),
            count("*").alias("observed"),
            lit(self.min_rows).alias("min_allowed"),
            lit(self.max_rows).alias("max_allowed"),
        )


@dataclass(frozen=True)
class SuiteCheck:
    """Run a suite as one check that passes if no rule fails. ``observed`` counts passing rules."""

    table: str
    rules: Sequence[Rule]
    category: ClassVar[str] = "quality"

    def measure(self, df: DataFrame, as_of: datetime) -> DataFrame:
        success = bool_and(col("status") != "fail")
        rule_results = collect_list(
            struct("column_name", "test", "failing_rows", "status")
        )
        return run_tests(df, self.rules).agg(
            to_json(sort_array(rule_results)).alias("details"),
            count_if(col("status") == "pass").alias("observed"),
            success.alias("success"),
            _status_column(success).alias("status"),
        )


Check = FreshnessCheck | VolumeCheck | SuiteCheck

_RESULT_TYPES = {
    "status": "string",
    "success": "boolean",
    "observed": "double",
    "min_allowed": "double",
    "max_allowed": "double",
    "details": "string",
    "error": "string",
}


def run_all_checks(
    spark: SparkSession,
    load_table: Callable[[str], DataFrame],
    checks: Sequence[Check],
    as_of: datetime,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run ``checks`` eagerly and return the ``check_results`` columns plus ``overall_status``.

    All checks run in a single Spark job to share computation. If that job fails, they are retried
    individually, and any that raise are recorded with status ERROR and the error message. An
    ERROR fails the overall run only if ``fail_on_error`` is set.
    """

    def evaluate_check(check: Check) -> DataFrame:
        return _build_check_result(check, check.measure(load_table(check.table), as_of))

    def run_isolated_check(check: Check) -> DataFrame:
        try:
            return checkpoint_table(evaluate_check(check))
        except _CHECK_EXECUTION_ERRORS as error:
            error_col = lit(f"{type(error).__name__}: {error}").alias("error")
            return _build_check_result(
                check, spark.range(1).select(lit("ERROR").alias("status"), error_col)
            )

    try:
        results_df = checkpoint_table(union_all(map(evaluate_check, checks)))
    except _CHECK_EXECUTION_ERRORS:
        results_df = union_all(map(run_isolated_check, checks))

    is_failure = col("status").isin(["FAIL", "ERROR"] if fail_on_error else ["FAIL"])
    return results_df.select(
        epoch_micros(timestamp_literal(as_of)).alias("run_id"),
        timestamp_literal(as_of).alias("run_ts"),
        "*",
    ).withColumn(
        "overall_status",
        _status_column(~bool_or(is_failure).over(Window.partitionBy("run_id"))),
    )


def _build_check_result(check: Check, metrics_df: DataFrame) -> DataFrame:
    result_cols = [
        (col(name) if name in metrics_df.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _RESULT_TYPES.items()
    ]
    return metrics_df.select(
        lit(check.category).alias("category"),
        lit(check.table).alias("check_name"),
        *result_cols,
    )


def _status_column(passed: Column) -> Column:
    return first_matching_label({"PASS": passed, "FAIL": ~passed}, "ERROR")
