"""Atomic commits of versioned Parquet directories.

Each attempt writes to its own directory and then creates a marker in `_commits`. Readers resolve
versions from the markers, so they never see a partial write. Nothing is renamed or deleted,
which makes the protocol safe on object stores. It assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import storage

_MARKER_DIR = "_commits"
_ATTEMPT_PATTERN = re.compile(r"(?P<number>[0-9]{10})-[0-9a-f]{32}")


@dataclass(frozen=True)
class CommitLog:
    """A log of the versioned directories committed under `path`."""

    spark: SparkSession
    path: str

    def folders(self) -> dict[int, str]:
        """Map each committed version to its directory, in ascending version order."""
        names = storage.list_names(self.spark, storage.join(self.path, _MARKER_DIR))
        matches = filter(None, map(_ATTEMPT_PATTERN.fullmatch, names))
        return {
            int(match["number"]): storage.join(self.path, match[0]) for match in matches
        }

    def newest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return next(reversed(self.folders().values()), None)

    def next_number(self) -> int:
        """Return the latest committed version number plus one."""
        return max(self.folders(), default=0) + 1

    def publish(self, version: int, df: DataFrame) -> None:
        """Write `df` and commit it as `version`."""
        self.commit(self.write(version, df))

    def new_attempt(self, version: int) -> str:
        """Generate a unique directory name for an attempt to write `version`."""
        return f"{version:010d}-{uuid.uuid4().hex}"

    def write(self, version: int, df: DataFrame) -> str:
        """Write `df` as an uncommitted attempt for `version` and return the attempt name."""
        attempt_name = self.new_attempt(version)
        df.write.parquet(storage.join(self.path, attempt_name))
        return attempt_name

    def commit(self, attempt_name: str) -> None:
        """Create the commit marker that makes a completed attempt visible to readers."""
        storage.create_marker(
            self.spark, storage.join(self.path, _MARKER_DIR, attempt_name)
        )

    def all_except(self, retained_paths: Iterable[str]) -> list[str]:
        """List the markers, then the directories, of all attempts not in `retained_paths`."""
        retained_names = set(map(storage.name_of, retained_paths))
        return [
            storage.join(parent, name)
            for parent in (storage.join(self.path, _MARKER_DIR), self.path)
            for name in storage.list_names(self.spark, parent)
            if _ATTEMPT_PATTERN.fullmatch(name) and name not in retained_names
        ]
