"""Run a corpus job from a shell or scheduler and write its result to the warehouse."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martlet.session import build_session
from martlet.sources.warehouse import Warehouse

Job = Callable[[SparkSession, str], DataFrame]


def run_selected_job(jobs: Sequence[Job], argv: Sequence[str] | None = None) -> None:
    """Run the job from ``jobs`` named by the first command-line argument."""
    parser = argparse.ArgumentParser(
        prog="martlet.llm", description="Run a training-data job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        summary = inspect.getdoc(job).splitlines()[0]
        _configure_job_parser(
            subparsers.add_parser(job.__name__, help=summary), job.__name__, job
        )
    _run_and_write(**vars(parser.parse_args(argv)))


def run_single_job(name: str, job: Job, argv: Sequence[str] | None = None) -> None:
    """Run ``job`` as a standalone program called ``name``."""
    parser = argparse.ArgumentParser(prog=name)
    _configure_job_parser(parser, name, job)
    _run_and_write(**vars(parser.parse_args(argv)))


def _configure_job_parser(parser: argparse.ArgumentParser, name: str, job: Job) -> None:
    parser.description = inspect.getdoc(job)
    parser.epilog = f"The result is stored as table results/{name}."
    parser.add_argument(
        "--source", dest="source_dir", required=True, help="the landed tables"
    )
    parser.add_argument(
        "--target", dest="target_dir", required=True, help="the warehouse"
    )
    parser.set_defaults(name=name, job=job)


def _run_and_write(name: str, job: Job, source_dir: str, target_dir: str) -> None:
    """Run the job and write its result. Log only the row count, since texts may contain PII."""
    spark = build_session(f"martlet {name}")
    result = (
        Warehouse(spark, target_dir)
        .table(f"results/{name}")
        .replace(job(spark, source_dir))
    )
    print(f"results/{name}: {result.count()} rows")
