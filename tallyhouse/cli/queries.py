"""Commands that run a single query against a directory of Parquet tables."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.analytics import queries as analytics
from tallyhouse.cli.command import DATA_OPTION, Results, command, option
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tallyhouse.sources.dataset import Dataset, register_views

# Registry of the public functions in the `queries` modules, keyed by name.
QUERIES = {
    name: query_fn
    for module in (reports, plans, quality, analytics, models)
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}

_MODEL_DATES = {
    "cutoff": "models learn from the rows before this date, and users must be active since",
    "first_day": "the forecast's history starts on this date",
    "last_day": "the forecast's history ends on this date",
}


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    for name, help_text in _MODEL_DATES.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=date.fromisoformat, help=help_text
        )
    parser.epilog = "\n".join(
        f"{name:<31}{query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )


@command(DATA_OPTION, _query_options)
def query(spark: SparkSession, args: Namespace) -> Results:
    """Run one report, check, analysis or model."""
    query_fn = QUERIES[args.name]
    date_params = _MODEL_DATES.keys() & inspect.signature(query_fn).parameters
    date_kwargs = {
        name: getattr(args, name) for name in date_params if getattr(args, name)
    }
    return {args.name: query_fn(spark, args.data, **date_kwargs)}


@command(DATA_OPTION, option("statement", "one Spark SQL statement"))
def sql(spark: SparkSession, args: Namespace) -> Results:
    """Run ad hoc SQL, with each stored table registered as a view of the same name."""
    register_views(**Dataset(spark, args.data).stored_tables())
    return {"result": spark.sql(args.statement)}
