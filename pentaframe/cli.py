"""Command-line interface: ``pentaframe JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pentaframe import plans, streaming
from pentaframe.sources.output import OutputFolder

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Discover the jobs listed in ``JOBS`` by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _add_job_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a job's keyword parameter as a CLI option with the same name, type and default."""
    is_required = parameter.default is inspect.Parameter.empty
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=value_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=None if is_required else parameter.default,
        help=None if is_required else "default: %(default)s",
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pentaframe", description="Run one job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required=True,
            help="folder of input tables, or several with commas",
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print rows of the result",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is inspect.Parameter.KEYWORD_ONLY:
                _add_job_argument(subparser, parameter)
    return parser


def run_job(
    spark: SparkSession, job: Job, input_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a job. If it takes no ``output_dir``, write its result to a table named after the job."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    return OutputFolder(spark, output_dir).write_table(
        job(spark, input_dir, **options), job.__name__
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line and run the job in a session configured by ``spark-submit`` or Spark's defaults."""
    options = vars(_build_parser(jobs or all_jobs()).parse_args(argv))
    job, input_dir, output_dir, rows_to_show = (
        options.pop(name) for name in ("job", "input", "output", "show")
    )
    builder = SparkSession.builder.appName(f"pentaframe {job.__name__}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    result = run_job(spark, job, input_dir, output_dir, **options)
    if rows_to_show:
        result.show(rows_to_show)
