"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martlet.plans import (
    catalog,
    daily_build,
    errors,
    lineage,
    market,
    orders,
    prices,
    quality,
    streams,
)

_JOB_MODULES = (
    daily_build,
    orders,
    prices,
    market,
    errors,
    quality,
    catalog,
    lineage,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions with signature ``(spark, source_dir, ...) -> DataFrame``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(inspect.signature(function))
    }


def _is_job(signature: inspect.Signature) -> bool:
    has_job_params = list(signature.parameters)[:2] == ["spark", "source_dir"]
    return has_job_params and signature.return_annotation is DataFrame
