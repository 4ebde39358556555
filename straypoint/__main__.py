"""Run a job from the command line: ``python -m straypoint <job> --<argument> <value> ...``."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from straypoint import jobs, streaming
from straypoint.session import get_session

_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "datetime.date": datetime.date.fromisoformat,
}


def find_jobs() -> dict[str, Callable]:
    """Return all public job functions that take a ``spark`` parameter, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                is_public = job.__module__ == module_info.name and not name.startswith(
                    "_"
                )
                if is_public and "spark" in inspect.signature(job).parameters:
                    jobs_by_name[name] = job
    return jobs_by_name


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "straypoint", description="Find local outliers with Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(find_jobs().items()):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS[parameter.annotation.removesuffix(" | None")],
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default}",
            )
        subparser.add_argument(
            "--result", help="new Parquet folder for the result; default: show it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result")
    result = job(get_session(), **args)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()


if __name__ == "__main__":
    main()
