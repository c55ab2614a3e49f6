"""The `command` decorator and shared CLI options."""

import inspect
import json
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.replication import SERVING_TABLE, serving_table
from tallyhouse.sinks.database import DatabaseTable
from tallyhouse.sinks.snapshots import SnapshotTable

# A command's output DataFrames to show or save, keyed by name.
Results = Mapping[str, DataFrame]
Handler = Callable[[SparkSession, Namespace], Results]
Option = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler's name and docstring."""

    run: Handler
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The one-line help text shown in the command list."""
        return inspect.getdoc(self.run).splitlines()[0]

    def configure(self, parser: ArgumentParser) -> None:
        """Register this command's description, handler and options on `parser`."""
        parser.description = inspect.getdoc(self.run)
        parser.formatter_class = RawDescriptionHelpFormatter
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)
        parser.add_argument(
            "--show", type=int, default=30, help="rows of each result to print"
        )
        parser.add_argument(
            "--save-to", help="folder to write each result to instead, as Parquet"
        )


def command(*options: Option) -> Callable[[Handler], Command]:
    """Declare the decorated function as a command with the given options."""
    return lambda handler: Command(handler, options)


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define a CLI argument, forwarding `kwargs` to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def required_option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required named option."""
    return option(name, help_text, required=True, **kwargs)


DATA_OPTION = required_option("--data", "folder of Parquet tables")
OUTPUT_OPTION = required_option("--output", "folder to write to")


def serving_options(parser: ArgumentParser) -> None:
    """Add the options that select a Parquet or JDBC serving table."""
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--serving", help="folder of the Parquet serving table")
    target_group.add_argument("--jdbc-url", help="address of the serving database")
    parser.add_argument(
        "--jdbc-properties", help="local JSON file with user, password and options"
    )
    parser.add_argument(
        "--jdbc-replaces-by-key",
        action="store_true",
        help="only insert, because the database table keeps the newest row of each date itself",
    )


def get_serving_target(
    spark: SparkSession, args: Namespace
) -> SnapshotTable | DatabaseTable:
    """Return the serving table selected by the `serving_options` arguments."""
    if args.serving:
        return serving_table(spark, args.serving)
    raw_properties = (
        json.loads(Path(args.jdbc_properties).read_text())
        if args.jdbc_properties
        else {}
    )
    properties = {key: str(value) for key, value in raw_properties.items()}
    return DatabaseTable(
        spark,
        args.jdbc_url,
        SERVING_TABLE,
        properties,
        replaces_by_key=args.jdbc_replaces_by_key,
    )
