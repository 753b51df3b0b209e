"""Command-line interface for the text jobs: ``python -m holdfast.llm JOB DATA_DIR OUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from holdfast.catalog import discover_jobs
from holdfast.errors import MissingInputError, InvalidDataError
from holdfast.llm import jobs
from holdfast.session import build_session, releases_scratch


@releases_scratch
def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        "holdfast.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(jobs).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("out_dir", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    try:
        args.job(build_session(), args.data_dir).write.parquet(args.out_dir)
    except (MissingInputError, InvalidDataError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


if __name__ == "__main__":
    main()
