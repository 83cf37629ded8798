"""Command-line interface for the batch jobs, streaming jobs and queries.

Each command's arguments are derived from its function's signature, which keeps the two in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from startally import schemas
from startally.jobs import (
    directory_table,
    exports,
    ingest,
    reach_table,
    reports,
    review_table,
    totals_table,
)
from startally.jobs import queries as job_queries
from startally.models import queries as model_queries
from startally.plans import queries as plan_queries
from startally.session import build_session
from startally.sources.sinks import Output, UnsafeOutputError
from startally.sources.tables import load_table, table_path
from startally.streaming import queries as stream_queries
from startally.streaming import routing, tables, windows
from startally.streaming.runtime import StreamJob

JOBS = {
    "unique-categories": reports.unique_categories_job,
    "top-rated": reports.top_rated_job,
    "top-rated-details": reports.top_rated_details_job,
    "location-reviewers": reports.location_reviewers_job,
    "all-reports": reports.all_reports_job,
    "ingest-business": ingest.ingest_business_job,
    "ingest-reviews": ingest.ingest_reviews_job,
    "quarantine": ingest.quarantine_job,
    "save-ratings": exports.save_ratings_job,
    "export-by-place": exports.export_by_place_job,
    "dump-text": exports.dump_text_job,
    "upsert-reviews": review_table.upsert_reviews_job,
    "update-totals": totals_table.update_totals_job,
    "merge-changes": directory_table.merge_changes_job,
    "listing-history": directory_table.history_job,
    "update-reach": reach_table.update_reach_job,
}

WINDOWED_STREAMS = {
    "daily-ratings": windows.daily_ratings,
    "low-rating-bursts": windows.low_rating_bursts,
    "reviewer-sessions": windows.reviewer_sessions,
}

STREAMS = {
    "ingest-reviews": routing.ingest_reviews,
    "location-reviewers": routing.location_reviewers,
    "reviews-after-closure": routing.reviews_after_closure,
    "current-reviews": tables.current_reviews,
    "top-rated": tables.top_rated,
    "new-categories": tables.new_categories,
    **WINDOWED_STREAMS,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries over a data directory, keyed by name."""
    return {
        name: function
        for module in (plan_queries, job_queries, stream_queries, model_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parameters(function: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the session or the streaming job."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_group(subparsers, name: str, summary: str):
    return subparsers.add_parser(name, help=summary).add_subparsers(
        required=True, metavar=name.upper()
    )


def _add_command(
    subparsers, name: str, function: Callable, runner: Callable
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        name, help=_get_doc_summary(function), description=inspect.getdoc(function)
    )
    command.set_defaults(run=partial(runner, function))
    if any(parameter.annotation is DataFrame for parameter in _parameters(function)):
        command.add_argument("data_dir")
    for parameter in _parameters(function):
        if isinstance(parameter.default, str | int):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=type(parameter.default),
                default=parameter.default,
                choices=get_args(parameter.annotation) or None,
                help="default: %(default)s",
            )
        elif parameter.annotation is str:
            command.add_argument(parameter.name)
    return command


def _resolve_arguments(
    function: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> dict:
    """Build a function's kwargs from CLI arguments. A DataFrame parameter loads the table of the same name."""
    kwargs = {}
    for parameter in _parameters(function):
        if parameter.annotation is DataFrame:
            kwargs[parameter.name] = load_table(
                spark, arguments.data_dir, parameter.name
            )
        elif parameter.name in arguments:
            kwargs[parameter.name] = getattr(arguments, parameter.name)
    return kwargs


def _run_job(job: Callable, spark: SparkSession, arguments: argparse.Namespace) -> None:
    job(spark, **_resolve_arguments(job, spark, arguments))


def _run_stream(
    declare: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    job = StreamJob(
        spark,
        arguments.output_path,
        arguments.max_files_per_batch,
        arguments.state_partitions,
    )
    declare(job, **_resolve_arguments(declare, spark, arguments))
    job.run(arguments.interval)
    if getattr(arguments, "end_of_feed", False):
        windows.mark_end_of_feed(job, arguments.feed_folder)
        job.run()


def _run_query(
    query: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    if arguments.output is None:
        query(spark, arguments.data_dir).show(truncate=60)
        return
    output = Output(
        spark,
        arguments.output,
        [table_path(arguments.data_dir, name) for name in schemas.TABLES],
    )
    output.write_table(query(spark, arguments.data_dir))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="startally", description=__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(commands, name, job, _run_job)

    streams = _add_group(commands, "stream", "Run a streaming job.")
    for name, declare in STREAMS.items():
        command = _add_command(streams, name, declare, _run_stream)
        command.add_argument(
            "output_path",
            help="folder for the results and checkpoints; reuse it to resume",
        )
        command.add_argument("--max-files-per-batch", type=int)
        command.add_argument("--state-partitions", type=int)
        run_mode = command.add_mutually_exclusive_group()
        run_mode.add_argument(
            "--interval",
            help="keep watching, as in '1 minute'; by default, stop once caught up",
        )
        if name in WINDOWED_STREAMS:
            run_mode.add_argument(
                "--end-of-feed",
                action="store_true",
                help="nothing more will land: close all windows",
            )

    queries = _add_group(
        commands, "query", "Run a ready-made query over a data folder."
    )
    for name, query in get_named_queries().items():
        command = _add_command(queries, name, query, _run_query)
        command.add_argument(
            "--output",
            help="write the result as Parquet; by default, print its first rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on any failure."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if not all("=" in setting for setting in arguments.conf):
        parser.error("--conf takes KEY=VALUE")
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in arguments.conf)
    )
    try:
        arguments.run(spark, arguments)
    except (UnsafeOutputError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
