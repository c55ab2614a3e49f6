"""CLI for the jobs. Locations are paths or URIs on any file system Spark can access."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.cli import jobs, queries, streams
from tallyhouse.cli.command import Command
from tallyhouse.session import get_session
from tallyhouse.sinks.marts import publish_marts
from tallyhouse.workspace import clear_workspace

log = logging.getLogger(__name__)


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (jobs, streams, queries):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.configure(
                    subparsers.add_parser(member.name, help=member.summary)
                )
    return parser
