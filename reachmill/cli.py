"""Command-line interface. Each job is a subcommand, with its scalar parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from reachmill import analytics, audits, jobs, models, streaming
from reachmill.config_file import Configuration, load_configuration
from reachmill.errors import ReachmillError
from reachmill.jobs.monthly import STAGES
from reachmill.period import Month
from reachmill.sources.csv_files import write_csv
from reachmill.sources.tables import Sources

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (jobs, audits, analytics, streaming, models)
    for name in package.__all__
    if inspect.isfunction(getattr(package, name))
}

_OPTION_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reachmill").setLevel(logging.INFO)
    try:
        _run_job(JOBS[options.pop("job")], options)
    except ReachmillError as error:
        print(f"reachmill: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reachmill", description="Campaign and content analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--config", help="a TOML file with settings and database sources"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result; else its top is shown"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    flag = f"--{parameter.name.replace('_', '-')}"
    param_types = get_args(parameter.annotation) or (parameter.annotation,)
    if name == "source":
        parser.add_argument(
            "--sources", dest=name, help="the folder of the source tables"
        )
    elif name == "origin":
        parser.add_argument(
            flag, required=True, help="a folder, or a database of the --config"
        )
    elif name == "month":
        parser.add_argument(flag, help="YYYY-MM; by default the month before today")
    elif name == "out":
        parser.add_argument(
            flag, required=True, help="the folder for what the job saves"
        )
    elif name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one batch"
        )
        parser.add_argument(
            "--every", help="keep running at this interval, as in '5 minutes'"
        )
    elif name.endswith("_stage"):
        parser.add_argument(
            flag, choices=[stage.name for stage in STAGES], metavar="STAGE"
        )
    elif param_types[0] in _OPTION_TYPES and parameter.default is parameter.empty:
        parser.add_argument(flag, type=_OPTION_TYPES[param_types[0]], required=True)
    elif param_types[0] in _OPTION_TYPES:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(flag, type=_OPTION_TYPES[param_types[0]], **default_kwargs)


def _run_job(job: Job, options: dict) -> None:
    config_path, save_path, save_format = (
        options.pop(key) for key in ("config", "save", "format")
    )
    configuration = (
        Configuration() if config_path is None else load_configuration(config_path)
    )
    parameters = inspect.signature(job).parameters
    if "month" in parameters:
        options["month"] = Month.parse(options["month"])
    if "settings" in parameters:
        options["settings"] = configuration.settings
    if "origin" in parameters:
        options["origin"] = configuration.databases.get(
            options["origin"], options["origin"]
        )
    if "pace" in parameters:
        options["pace"] = streaming.Pace(
            options.pop("files_per_batch"), options.pop("every")
        )

    builder = SparkSession.builder.appName(f"reachmill {job.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    if "source" in parameters:
        options["source"] = Sources(spark, options["source"], configuration.tables)

    result = job(spark, **options)
    if save_path is None:
        result.show(truncate=40)
    elif save_format == "csv":
        write_csv(result, save_path, mode="errorifexists")
    else:
        result.write.parquet(save_path)
