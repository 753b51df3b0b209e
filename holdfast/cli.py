"""Command-line interface for listing jobs, running a job and querying the customer store with SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.catalog import JOB_CATEGORIES, JOBS, Job, discover_jobs
from holdfast.errors import MissingInputError, InvalidDataError
from holdfast.operators.questions import QUESTIONS
from holdfast.plans.rebuild import STAGES
from holdfast.session import build_session
from holdfast.sources.store import read_store
from holdfast.streaming.runner import TriggerSettings

# Maps each optional job parameter to its CLI flag and argparse settings.
OPTIONS = {
    "out_dir": (
        "--out",
        {"help": "where to publish; by default a new folder in spark.checkpoint.dir"},
    ),
    "model_dir": (
        "--models",
        {"help": "where the saved models are; by default the data folder"},
    ),
    "model_name": (
        "--model",
        {"help": "which saved model answers; by default the only one, or the logistic"},
    ),
    "reason_count": (
        "--reasons",
        {"type": int, "help": "how many reasons to give for each score"},
    ),
    "max_forest_rows": (
        "--max-forest-rows",
        {"type": int, "help": "the most rows that a forest learns from"},
    ),
    "buckets": (
        "--buckets",
        {
            "type": int,
            "help": "keep the store in so many buckets, to join it without shuffles",
        },
    ),
    "names": (
        "--question",
        {"action": "append", "choices": [question.name for question in QUESTIONS]},
    ),
    "stage": ("--stage", {"choices": list(STAGES), "help": "run only this stage"}),
}


def _get_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, description: str
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(name, description=description)
    subparser.add_argument("data_dir", help="the folder with the input tables")
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new Parquet folder instead",
    )
    return subparser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Customer churn and retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(
        dest="command", required=True, metavar="{list, sql, JOB}"
    )
    subparsers.add_parser("list", description="List the jobs.")
    _add_command(
        subparsers, "sql", "Run Spark SQL over the four store tables."
    ).add_argument("query")
    for name, job in JOBS.items():
        subparser = _add_command(subparsers, name, inspect.getdoc(job))
        job_params = inspect.signature(job).parameters
        for param, (option, settings) in OPTIONS.items():
            if param in job_params:
                subparser.add_argument(option, dest=param, **settings)
        if "pace" in job_params:
            subparser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '1 minute'",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files that one batch takes",
            )
    return parser


def _run_command(args: argparse.Namespace) -> DataFrame | None:
    spark = build_session()
    if args.command == "sql":
        read_store(spark, args.data_dir).create_views()
        return spark.sql(args.query)
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in OPTIONS and value is not None
    }
    if "every" in args:
        job_kwargs["pace"] = TriggerSettings(args.every, args.files_per_batch)
    return JOBS[args.command](spark, args.data_dir, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for category, module in JOB_CATEGORIES.items():
            print(
                category,
                *(
                    f"  {name:36}{_get_summary(job)}"
                    for name, job in discover_jobs(module).items()
                ),
                sep="\n",
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        result_df = _run_command(args)
    except (MissingInputError, InvalidDataError) as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None and args.show:
        result_df.show(args.show, truncate=120)
    return 0
