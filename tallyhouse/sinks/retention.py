"""Find obsolete paths in versioned tables. Deleting them is left to the operator."""

from pyspark.sql import SparkSession

from tallyhouse import storage
from tallyhouse.sinks.changelog import BatchFolders
from tallyhouse.sinks.commits import CommitLog


def obsolete_paths(spark: SparkSession, root: str) -> list[str]:
    """List old versions and uncommitted writes of the snapshot tables and change logs in `root`.

    Commit markers are listed before their data directories, so cleanup is safe to interrupt.
    """
    batches = BatchFolders(spark, root)
    commit_log = CommitLog(spark, root)
    if batches.changes.folders() or batches.compacted.folders():
        return batches.obsolete_paths()
    if latest := commit_log.newest():
        stale_files = (
            name for name in storage.list_names(spark, root) if name.startswith("part-")
        )
        return commit_log.all_except([latest]) + [
            storage.join(root, name) for name in stale_files
        ]
    return [
        path
        for name in storage.list_names(spark, root)
        for path in obsolete_paths(spark, storage.join(root, name))
    ]
