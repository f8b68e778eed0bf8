"""Command-line interface: ``python -m civicstats JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from civicstats import plans, streaming
from civicstats.session import build_session
from civicstats.sources.http import HttpFetcher
from civicstats.sources.pdf import text_layer

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs by name, discovered from ``__all__`` in the ``plans`` and ``streaming`` modules."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            registry.update(
                {name: getattr(module, name) for name in getattr(module, "__all__", ())}
            )
    return registry


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run a job from ``available`` (default: all jobs) and write its result as Parquet or show the first rows."""
    available = available or jobs()
    options = vars(_parser(available).parse_args(argv))
    job = available[options.pop("job")]
    master = options.pop("master")
    output = options.pop("output")
    result = job(build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "civicstats", description="Spark jobs for a municipal open-data portal."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in available.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_job_option(subparser, parameter.name, parameter.default)
    return parser


def _add_job_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    """Expose a job parameter as a CLI option, unless it takes a Python callable."""
    flag = "--" + name.replace("_", "-")
    if name == "store_dir":
        parser.add_argument(flag, help="the folder of the tables that the job keeps")
    elif name == "fetcher":
        parser.add_argument(
            "--download-from",
            dest=name,
            type=lambda hosts: HttpFetcher(hosts.split(",")),
            metavar="HOST[,HOST]",
            help="download from these hosts instead of replaying the recorded responses",
        )
    elif name == "pdf_readers":
        parser.add_argument(
            "--read-pdfs",
            dest=name,
            action="store_const",
            const=[text_layer],
            default=default,
            help="extract PDF text",
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, (int, float, str)):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help="default: " + " ".join(default)
        )
