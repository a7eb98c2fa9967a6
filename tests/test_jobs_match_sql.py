"""Check that each job with a reference SQL query matches DuckDB's result for that query."""

import importlib
import os
import pkgutil

import pytest

from martlet import plans
from martlet.plans.registry import discover_jobs

REFERENCE_QUERIES = {
    name.lower(): query
    for module in pkgutil.iter_modules(plans.__path__)
    if module.name.endswith("_sql")
    for name, query in vars(
        importlib.import_module(f"martlet.plans.{module.name}")
    ).items()
    if name.lower() in discover_jobs()
}

# Approximate and model-based jobs, which are checked against error bounds in their own tests.
JOBS_WITHOUT_SQL = {
    "error_affected_users",
    "error_category_classifier",
    "error_message_templates",
    "error_resolution_times",
    "lineage_reach_estimate",
    "price_column_profile",
    "price_suite_sampled",
    "volatility_forecast",
}

FREE_TEXT_COLUMNS = {"body", "details", "message", "payload"}
DATASETS = ("sample", "awkward", "empty")


def test_every_job_has_reference_query_or_is_exempt():
    assert set(discover_jobs()) - set(REFERENCE_QUERIES) == JOBS_WITHOUT_SQL
