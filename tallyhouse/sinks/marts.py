"""Publish reports as Parquet data marts, one directory per report."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse import storage
from tallyhouse.session import run_concurrently


def publish_mart(report: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Overwrite `path` with the report and return a DataFrame that reads it back.

    By default one task writes a single file, preserving the report's sort order. Pass
    `single_file=False` for a report that grows with its input.
    """
    (report.coalesce(1) if single_file else report).write.parquet(
        path, mode="overwrite"
    )
    return report.sparkSession.read.schema(report.schema).parquet(path)


def publish_marts(
    reports: Mapping[str, DataFrame], base_path: str, single_file: bool = True
) -> dict[str, DataFrame]:
    """Publish the reports concurrently to `<base_path>/<name>` and return the marts by name."""
    if not reports:
        return {}
    spark = next(iter(reports.values())).sparkSession
    writes = [
        partial(publish_mart, report, storage.join(base_path, name), single_file)
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *writes)))
