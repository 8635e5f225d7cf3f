"""Run a job from the command line: ``python -m salesprep JOB SOURCE [--output FOLDER]``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from salesprep import plans
from salesprep.session import build_session
from salesprep.storage.runs import open_run

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all ``salesprep.plans`` modules, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return collect_jobs(*[importlib.import_module(module.name) for module in modules])


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions that require only ``spark`` and ``source``."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    source = options.pop("source")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session(f"salesprep {job.__name__}")
    if "output" in inspect.signature(job).parameters:
        result = job(spark, source, output, **options)
    elif output:
        out = open_run(spark, output, job.__name__, source, **options)
        result = out.table(job.__name__, lambda: job(spark, source, **options))
    else:
        result = job(spark, source, **options)
    result.show()


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesprep", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source", help="folder of input tables or CSV files")
        subparser.add_argument(
            "--output", help="folder for the results; reuse it to resume"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, str | None):
        parser.add_argument(flag, default=default, help=f"default: {default}")
    else:
        help_text = f"JSON, default: {json.dumps(default)}"
        parser.add_argument(flag, type=json.loads, default=default, help=help_text)
