"""Command-line interface. See ``python -m halfstar --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    analysis,
    audits,
    challengers,
    chart_data,
    comparison,
    effects,
    exploration,
    factorization,
    ingestion,
    maintenance,
    preparation,
    report,
    selection,
    splits,
    training_profile,
    validation,
)
from halfstar.plans.settings import Settings
from halfstar.session import build_session
from halfstar.sources.scratch import discarded_afterwards
from halfstar.sources.versions import publish_table
from halfstar.streaming import launch, replay
from halfstar.streaming.inbox import Inbox

JobRegistry = Mapping[str, Callable[..., DataFrame]]
_AddCommand = Callable[..., argparse.ArgumentParser]

_JOB_MODULES = (
    analysis,
    report,
    ingestion,
    preparation,
    audits,
    splits,
    exploration,
    training_profile,
    chart_data,
    effects,
    validation,
    factorization,
    challengers,
    comparison,
    selection,
    maintenance,
    replay,
)

_ARCHIVE_COMMANDS = {
    "ingest": "load the archive into typed tables and set invalid lines aside",
    "analyse": "split the archive, then fit and rank nine predictors; resumes after a stop",
    "report": "analyse, and store the numbers behind every table and chart of a report",
}


def discover_jobs(modules: Iterable[ModuleType] = _JOB_MODULES) -> JobRegistry:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def _build_job_parser(
    prog: str, jobs: JobRegistry
) -> tuple[argparse.ArgumentParser, _AddCommand]:
    """Return a parser with the 'list' and 'run' subcommands, and a function for adding more."""
    parser = argparse.ArgumentParser(prog=prog)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' accepts")

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=list(jobs), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output", help="where to publish the result and what the job stores"
    )
    return parser, subparsers.add_parser


def _add_rating_commands(add_command: _AddCommand) -> None:
    stream_parser = add_command(
        "stream", help="start or resume a stream on a landing folder"
    )
    stream_parser.add_argument("stream", choices=list(launch.STREAMS))
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which files land"
    )
    stream_parser.add_argument(
        "--requests", help="for request_outcomes, the folder in which those land"
    )
    stream_parser.add_argument(
        "--data", required=True, help="the folder of the stored tables"
    )
    stream_parser.add_argument(
        "--output", required=True, help="where to keep output and checkpoint"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that have landed"
    )

    for name, help_text in _ARCHIVE_COMMANDS.items():
        subparser = add_command(name, help=help_text)
        subparser.add_argument(
            "--input", required=True, help="holds ratings.dat and movies.dat"
        )
        subparser.add_argument(
            "--output", required=True, help="where to publish the tables"
        )
        for setting in fields(Settings) if name != "ingest" else ():
            is_multi_valued = isinstance(setting.default, tuple)
            subparser.add_argument(
                "--" + setting.name.replace("_", "-"),
                type=float if is_multi_valued else type(setting.default),
                nargs="+" if is_multi_valued else None,
                default=setting.default,
                help="by default %(default)s",
            )


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    if output_dir is None:
        return job(spark, data_dir)
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    return publish_table(result_df, f"{output_dir}/results", job.__name__)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if (args.stream == "request_outcomes") != bool(args.requests):
        raise SystemExit("The stream request_outcomes, and no other, needs --requests.")
    input_dirs = filter(None, (args.inbox, args.requests))
    landing_zones = (
        Inbox(path, args.files_per_batch, args.interval) for path in input_dirs
    )
    launch.prepare_stream(spark, args.stream, args.data, args.output)(
        *landing_zones
    ).awaitTermination()
    return launch.STREAMS[args.stream].read(spark, f"{args.output}/{args.stream}")


def _execute_command(
    spark: SparkSession, args: argparse.Namespace, jobs: JobRegistry
) -> DataFrame:
    if args.command == "run":
        return _run_job(spark, jobs[args.job], args.data, args.output)
    if args.command == "stream":
        return _run_stream(spark, args)
    if args.command == "ingest":
        return ingestion.ingest(spark, args.input, args.output)
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    if args.command == "report":
        return report.report(spark, args.input, args.output, settings).sort("table_no")
    ranking = analysis.analyse(spark, args.input, args.output, settings).ranking
    return ranking.read("ranking").frame.sort("place")


def _parse_and_run(
    parser: argparse.ArgumentParser, jobs: JobRegistry, argv: Sequence[str] | None
) -> None:
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return
    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with discarded_afterwards(spark):
        _execute_command(spark, args, jobs).show(truncate=70)


def run_jobs(prog: str, jobs: JobRegistry, argv: Sequence[str] | None = None) -> None:
    """Run a CLI with the 'list' and 'run' subcommands for the given jobs."""
    _parse_and_run(_build_job_parser(prog, jobs)[0], jobs, argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show the first rows of its result."""
    parser, add_command = _build_job_parser("halfstar", discover_jobs())
    _add_rating_commands(add_command)
    _parse_and_run(parser, discover_jobs(), argv)
