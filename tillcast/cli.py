"""The command line: ``python -m tillcast JOB INPUT_DIR [--output-dir DIR] [--setting VALUE ...]``.

A job's keyword parameters become its options. Values other than text are given as JSON.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tillcast.errors import InputError
from tillcast.jobs import Job, discover_jobs
from tillcast.models.scoring import Scorer
from tillcast.sources.outputs import publish

# Applied unless already set by the cluster or the user.
DEFAULT_SPARK_CONF = {
    # The JVM never JIT-compiles larger methods, so very wide tables run faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] | None = None,
    program: str = "tillcast",
) -> None:
    """Run one job. The master and cluster settings come from ``spark-submit`` or Spark's defaults."""
    parser = _build_parser(jobs or discover_jobs(), program)
    options = vars(parser.parse_args(argv))
    job, input_dir, rows_to_show, ui_enabled = (
        options.pop(name) for name in ("job", "input_dir", "show", "ui")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tillcast {job.__name__}")
        .config("spark.ui.enabled", ui_enabled)
        .getOrCreate()
    )
    for name, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    try:
        if (
            "output_dir" in inspect.signature(job).parameters
            or "output_dir" not in options
        ):
            result_df = job(spark, input_dir, **options)
        else:
            with publish(spark, options.pop("output_dir")) as output:
                result_df = output.write_table(
                    job.__name__, job(spark, input_dir, **options)
                )
    except InputError as error:
        parser.exit(1, f"error: {error}\n")
    if rows_to_show:
        result_df.show(rows_to_show)


def _build_parser(jobs: dict[str, Job], program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        command.add_argument("input_dir", help="the folder with the job's input")
        command.add_argument(
            "--output-dir", help="the folder in which to store the result"
        )
        command.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="result rows to print (default: 10)",
        )
        command.add_argument(
            "--ui",
            action="store_true",
            default=False,
            help="serve Spark's web UI during the job",
        )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation is not Scorer
            ):
                required = parameter.default is parameter.empty
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=_get_argument_converter(parameter),
                    required=required,
                    help="required" if required else f"default: {parameter.default}",
                )
    return parser


def _get_argument_converter(parameter: inspect.Parameter) -> Callable[[str], Any]:
    if parameter.annotation in (str, str | None):
        return str

    def json_setting(text: str) -> Any:
        value = json.loads(text)
        return (
            dataclasses.replace(parameter.default, **value)
            if dataclasses.is_dataclass(parameter.default)
            else value
        )

    return json_setting
