"""The ``staypower`` CLI, with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from staypower.cli import batch, streams
from staypower.cli.options import add_command, build_kwargs
from staypower.reporting import log
from staypower.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and their options."""
    parser = argparse.ArgumentParser(
        "staypower", description="Customer-retention analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*batch.JOBS, *streams.JOBS):
        add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = build_kwargs(args.job, args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    return args.job(build_session(args.master, dict(args.conf)), **job_kwargs) or 0


def setting(text: str) -> tuple[str, str]:
    """Parse a KEY=VALUE string into a (key, value) pair."""
    key, value = text.split("=", 1)
    return key, value
