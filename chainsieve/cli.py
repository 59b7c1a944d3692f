"""Command-line interface: ``python -m chainsieve <job> --option value ...``.

Each job's options are generated from its function signature, and its help text from the docstring.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import NoneType, UnionType

from chainsieve.plans import (
    detection,
    end_to_end,
    estimates,
    extraction,
    features,
    graph,
    incremental,
    ingestion,
    saved_detectors,
    screening,
    watchlists,
)
from chainsieve.session import build_session
from chainsieve.sources.csv_files import sink_single_csv
from chainsieve.sources.origins import Source
from chainsieve.streaming import behaviour
from chainsieve.streaming import ingestion as streaming_ingestion
from chainsieve.streaming import screening as streaming_screening
from chainsieve.streaming.runner import Pace, RunningJob

JOB_MODULES = (
    extraction,
    ingestion,
    features,
    detection,
    saved_detectors,
    screening,
    watchlists,
    graph,
    estimates,
    end_to_end,
    incremental,
    streaming_ingestion,
    streaming_screening,
    behaviour,
)
JOBS: dict[str, Callable] = {
    job.__name__: job for module in JOB_MODULES for job in module.JOBS
}

# Required on the command line; otherwise jobs would write to temporary directories that are deleted on exit.
PERSISTENT_DIR_OPTIONS = ("output_dir", "model_dir")

OPTION_HELP = {
    "data_dir": "folder with the source tables",
    "output_dir": "folder for everything that the job writes",
    "lists_dir": "folder with one watchlist_<chain>.csv per chain",
    "model_dir": "folder of the stored detector",
    "csv_dir": "folder with raw transaction files in one chain=<name> folder per chain",
    "requests_dir": "folder in which Parquet files of screening requests land",
    "transactions_dir": "folder in which Parquet files of transactions land",
    "name": "name of this delivery; one that has been merged before is skipped",
    "contamination": "share of the addresses to flag",
    "chain_ids": "hexadecimal ids of the chains to keep",
    "since": "first epoch second to keep",
    "until": "first epoch second to leave out",
    "split_at": "first epoch second of the later period",
    "source": "the format, path and options of a source to read instead of the data folder",
    "sources": "the format, path and options of each table's source",
    "limit": "most rows to export, for a trial run",
}


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _source_file(path: str) -> Source:
    return Source(**_json_file(path))


def _sources_file(path: str) -> dict[str, Source]:
    return {table: Source(**config) for table, config in _json_file(path).items()}


# Options of these types are read from files to keep passwords off the command line.
FILE_LOADERS = {
    Mapping[str, str]: _json_file,
    Source: _source_file,
    Mapping[str, Source]: _sources_file,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(typing.get_args(param_type)) - {NoneType}
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = OPTION_HELP.get(parameter.name, "")
    if parameter.name in PERSISTENT_DIR_OPTIONS:
        kwargs = {"required": True, "help": help_text}
    elif parameter.default is inspect.Parameter.empty:
        kwargs = {"required": param_type == parameter.annotation, "help": help_text}
    else:
        kwargs = {
            "default": parameter.default,
            "help": f"{help_text} (default: %(default)s)",
        }
    if param_type is Pace:
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=Pace.files_per_batch,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--interval",
            help="such as '1 minute'; without it the job stops once it has caught up",
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(param_type) is Sequence:
        parser.add_argument(
            flag, type=typing.get_args(param_type)[0], nargs="+", **kwargs
        )
    elif param_type in FILE_LOADERS:
        parser.add_argument(
            flag, type=FILE_LOADERS[param_type], metavar="JSON_FILE", **kwargs
        )
    elif param_type in (str, int, float):
        parser.add_argument(flag, type=param_type, **kwargs)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "chainsieve"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="save the job's rows to this .csv file or new Parquet folder",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "chainsieve",
) -> None:
    """Run a job, then write its result or show the first rows."""
    options = vars(build_parser(jobs, program).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chainsieve").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    job_output = job(build_session(), **options)
    result_df = (
        job_output.result() if isinstance(job_output, RunningJob) else job_output
    )
    if result_path is None:
        result_df.show(truncate=45)
    elif result_path.endswith(".csv"):
        sink_single_csv(result_df, result_path)
    else:
        result_df.write.parquet(result_path)
