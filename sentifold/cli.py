"""Command-line interface: ``python -m sentifold <job> <data_dir> [options]``.

Each job in :mod:`sentifold.plans` is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import importlib
import inspect
import os
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sentifold import plans
from sentifold.sources.outputs import Output

Job = Callable[..., DataFrame]

MAX_DISPLAY_ROWS = 30
LOCAL_SPARK_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": os.cpu_count(),
    "spark.ui.enabled": False,
    # Capturing the call site of every column expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def get_jobs() -> dict[str, Job]:
    """Return all jobs in :mod:`sentifold.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name != "inputs":
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, job in inspect.getmembers(module, inspect.isfunction):
                if job.__module__ == module.__name__ and not name.startswith("_"):
                    jobs[name] = job
    return jobs


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=(typing.get_args(annotation) or [annotation])[0],
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, which defaults to :func:`get_jobs`."""
    parser = argparse.ArgumentParser(
        prog="sentifold", description="Review sentiment jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--save",
            help="new folder for the returned rows as Parquet; else some are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.set_defaults(job=job)
    return parser


def _get_spark_session(job_name: str) -> SparkSession:
    """Get or create a session, using :data:`LOCAL_SPARK_CONF` unless launched by ``spark-submit``."""
    builder = SparkSession.builder.appName(f"sentifold {job_name}")
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config(map=LOCAL_SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and save or display its result."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    spark = _get_spark_session(job.__name__)
    if "out" in options:
        options["out"] = Output.of_job(spark, options["out"]).folder
        print(f"Results go to {options['out']}")
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS)
