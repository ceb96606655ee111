"""Command-line interface: ``python -m hopfare <job> <source> [options]``.

Every job in :mod:`hopfare.plans` is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from hopfare.plans import (
    cache,
    master_data,
    models,
    orders,
    quoting,
    reports,
    roads,
    routing,
    settlement,
    streams,
)
from hopfare.session import build_session

_MODULES = [
    master_data,
    cache,
    roads,
    routing,
    orders,
    quoting,
    settlement,
    reports,
    models,
    streams,
]

_OPTION_HELP = {
    "output": "the folder for the tables that the job stores; without it they last for this run only",
    "inbox": "follow the Parquet files that arrive in INBOX/<table> instead of playing back the source",
    "interval": 'keep running with a micro-batch this often, such as "30 seconds"',
    "inbox_format": "parquet, or lines for JSON messages in INBOX/queue_messages/<task>",
    "stored": "an output folder whose app_users, stores, products, graph and hops replace the source's",
    "last_day": "as yyyy-mm-dd; without it, every day up to the latest decision",
}


def find_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hopfare", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder of input tables")
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            param_type = (get_args(param.annotation) or [param.annotation])[0]
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=date.fromisoformat if param_type is date else param_type,
                default=param.default,
                help=_OPTION_HELP.get(
                    param.name, param.default and f"default: {param.default}"
                ),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the selected job from ``modules``, then save its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(build_session(f"hopfare {job.__name__}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
