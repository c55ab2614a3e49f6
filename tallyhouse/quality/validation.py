"""Validate uploaded files against their feed schemas and detect duplicate uploads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import digest
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sinks.marts import publish_mart
from tallyhouse.sources.delimited import (
    ERROR_COLUMN,
    FEEDS,
    Feed,
    validate_lines,
    drop_blank_lines,
)


def find_invalid_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines that violate the feed schema, with file name, line number and `reason`.

    The reason is `field_count` or the name of the first column that fails to parse. Blank lines
    and a header on line 1 are never reported.
    """
    return (
        validate_lines(_skip_header(lines, feed), feed)
        .filter(f"{ERROR_COLUMN} IS NOT NULL")
        .selectExpr("file_name", "line_no", f"{ERROR_COLUMN} AS reason", "line_text")
    )


def quarantine_invalid_lines(
    uploads: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Overwrite `quarantine_path` with each feed's invalid lines and return the written table."""
    invalid_lines = {
        name: find_invalid_lines(lines, FEEDS[name]) for name, lines in uploads.items()
    }
    return publish_mart(
        union_with_label("feed", invalid_lines), quarantine_path, single_file=False
    )


def find_duplicate_uploads(uploads: Mapping[str, DataFrame]) -> DataFrame:
    """Count previously uploaded lines per feed and file, omitting files with no data lines.

    Loading does not deduplicate, so re-uploading all or part of a file duplicates its rows.
    `repeated_lines` counts the lines that also appear in a file of the same feed whose name sorts
    earlier, and `earliest_source` is the first such file.
    """
    duplicate_counts = {
        name: _count_duplicate_lines(lines, FEEDS[name])
        for name, lines in uploads.items()
    }
    return union_with_label("feed", duplicate_counts)


def _count_duplicate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    line_hash = digest("line_text").alias("content")
    data_lines = drop_blank_lines(_skip_header(lines, feed)).select(
        "file_name", line_hash
    )
    cross_file_duplicates = (
        data_lines.groupBy("content")
        .agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .filter("first_file != last_file")
    )
    original_file = F.nullif("first_file", "file_name")
    return (
        lookup_join(data_lines, cross_file_duplicates, "content", "left")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count(original_file).alias("repeated_lines"),
            F.min(original_file).alias("earliest_source"),
        )
    )


def _skip_header(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.filter("line_no > 1") if feed.header else lines
