"""Handle uploads that Spark's file readers skip because their names start with `_` or `.`."""

import logging
import re

from pyspark.sql import SparkSession

from tallyhouse import storage

log = logging.getLogger(__name__)

# Prefix that makes a hidden file visible to Spark. It is stripped from reported file names.
VISIBLE_PREFIX = "upload="

# Checksums, markers and temporary files that Spark and Hadoop write alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"\..*\.crc|_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*"
)


def to_visible_name(name: str) -> str:
    """Return the file name to store an upload under so that Spark reads it."""
    return (
        VISIBLE_PREFIX + name
        if _is_hidden(name) or name.startswith(VISIBLE_PREFIX)
        else name
    )


def list_upload_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the files in `directory` that Spark reads, without `VISIBLE_PREFIX`."""
    files = (
        path for path, is_dir in storage.list_entries(spark, directory) if not is_dir
    )
    names = (name for name in map(storage.name_of, files) if not _is_hidden(name))
    return sorted(name.removeprefix(VISIBLE_PREFIX) for name in names)


def report_hidden_uploads(spark: SparkSession, directory: str) -> list[str]:
    """Warn about each uploaded file or subdirectory that Spark skips, and return their paths."""
    hidden_paths = []
    for path, is_dir in storage.list_entries(spark, directory):
        name = storage.name_of(path)
        if not _is_hidden(name):
            hidden_paths += report_hidden_uploads(spark, path) if is_dir else []
        elif not _METADATA_FILE_PATTERN.fullmatch(name):
            log.warning(
                "%s is not read. Rename it to %s to load it.",
                path,
                to_visible_name(name),
            )
            hidden_paths.append(path)
    return hidden_paths


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name
