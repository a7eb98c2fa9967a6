"""Run one job from the command line: ``python -m martlet JOB --source DIR --target DIR``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from martlet.plans.registry import discover_jobs
from martlet.plans.steps import QualityError
from martlet.session import build_session
from martlet.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and write its result to ``results/<job>``. Exit with 1 if data tests fail."""
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="martlet", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(job_parser, inspect.signature(job))
    options = vars(parser.parse_args(argv))

    name = options["job"]
    job_params = inspect.signature(jobs[name]).parameters
    spark = build_session(f"martlet {name}")
    try:
        result = jobs[name](
            spark, **{key: options[key] for key in options if key in job_params}
        )
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    Warehouse(spark, options["target_dir"]).table(f"results/{name}").replace(
        result
    ).show()
    return 0


def _add_options(
    parser: argparse.ArgumentParser, job_signature: inspect.Signature
) -> None:
    parser.add_argument(
        "--source", dest="source_dir", required=True, help="the landed tables"
    )
    parser.add_argument(
        "--target", dest="target_dir", required=True, help="the warehouse"
    )
    optional_args = {
        "as_of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC).replace(microsecond=0),
            "help": "the time of the run, in ISO form (default: now)",
        },
        "strict": {
            "action": argparse.BooleanOptionalAction,
            "default": True,
            "help": "exit with status 1 if a data test or check fails",
        },
        "fail_on_error": {
            "action": "store_true",
            "help": "a check that cannot run fails the run",
        },
        "period": {"help": "the trailing period, such as 3mo"},
        "requests": {
            "nargs": 2,
            "action": "append",
            "metavar": ("PERIOD", "INTERVAL"),
            "help": "a period and a bar interval, such as 5d 15m; may be repeated",
        },
        "snapshot": {"action": "store_true", "help": "also save the bars as CSV"},
        "max_paths": {
            "type": int,
            "help": "how many paths the cycle search may follow",
        },
        "symbols": {"nargs": "+", "help": "only these symbols"},
        "nodes": {"nargs": "+", "help": "only these nodes"},
        "models_dir": {
            "help": "a folder of SQL models to read instead of the landed table"
        },
    }
    for name, spec in optional_args.items():
        if name in job_signature.parameters:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(flag, **{"default": argparse.SUPPRESS, **spec})


if __name__ == "__main__":
    sys.exit(main())
