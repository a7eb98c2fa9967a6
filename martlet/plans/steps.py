"""Pipeline steps shared by multiple jobs."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martlet.operators.quality.suites import Suite, run_suites, find_suite_violations
from martlet.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """Raised when tests or checks fail in strict mode, after tables and results are stored."""


def store_test_results(
    warehouse: Warehouse,
    table_prefix: str,
    suites: Mapping[str, Suite],
    strict: bool,
    keep_violations: bool = False,
) -> DataFrame:
    """Run data tests, write the results to ``<table_prefix>_results`` and log non-passing tests.

    If ``keep_violations`` is set, violations are written to ``<table_prefix>_violations``. If
    ``strict`` is set, failures (but not warnings) raise ``QualityError`` after the writes.
    """
    results_df = warehouse.table(f"{table_prefix}_results").replace(run_suites(suites))
    non_passing = results_df.filter(col("status") != "pass").collect()
    if keep_violations:
        is_non_passing = col("test").isin([row.test for row in non_passing])
        warehouse.table(f"{table_prefix}_violations").replace(
            find_suite_violations(suites).filter(is_non_passing)
        )

    status_by_test = {
        f"{row.table_name}.{row.column_name} {row.test} ({row.failures})": row.status
        for row in non_passing
    }
    if status_by_test:
        logger.warning(
            "data tests that did not pass: %s", ", ".join(sorted(status_by_test))
        )
    failed_tests = sorted(
        test for test, status in status_by_test.items() if status == "fail"
    )
    if strict and failed_tests:
        raise QualityError(f"failed data tests: {', '.join(failed_tests)}")
    return results_df
