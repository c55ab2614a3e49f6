"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A result that several steps read, or that a loop builds on, is written there as Parquet rather
than cached. It then outlives any executor, and Spark knows its true size when it chooses a join.
Each process works in a subfolder of its own and never removes anything outside it.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse import storage
from tallyhouse.session import is_local_mode

# A materialized DataFrame and the metrics observed while it was written.
DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]

_PROCESS_DIR_NAME = f"tallyhouse-{uuid.uuid4().hex}"

# Disabling dictionary encoding speeds up writes and makes the size on disk a safer estimate for
# broadcast decisions. Nothing reads the _SUCCESS marker here.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def get_workspace_root(spark: SparkSession) -> str:
    """Return the directory for intermediate data. Only local mode falls back to a temporary one."""
    if not _get_checkpoint_dir(spark):
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return _get_checkpoint_dir(spark)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's workspace subdirectory, without creating it."""
    return storage.join(
        get_workspace_root(spark), _PROCESS_DIR_NAME, f"{prefix}-{uuid.uuid4().hex}"
    )


def clear_workspace(spark: SparkSession) -> None:
    """Delete this process's intermediate data. Call only after all results are written or read."""
    if root := _get_checkpoint_dir(spark):
        _delete_dir(spark, storage.join(root, _PROCESS_DIR_NAME))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating the lineage."""
    return materialize_measured(rows)[0]


def materialize_measured(rows: DataFrame, **metrics: Column) -> DataFrameWithMetrics:
    """Materialize `rows` and evaluate the aggregates in `metrics` in the same pass."""
    return _store(rows, new_temp_path(rows.sparkSession, "table"), metrics)


class Scratch:
    """Context manager for temporary tables scoped to one `with` block, such as a micro-batch."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _delete_dir(self._spark, self._folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a table that is deleted when the block exits."""
        return self.materialize_measured(rows)[0]

    def materialize_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> DataFrameWithMetrics:
        """Materialize `rows` and evaluate the aggregates in `metrics` in the same pass."""
        return _store(rows, storage.join(self._folder, uuid.uuid4().hex), metrics)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame, **metrics: Column) -> DataFrameWithMetrics:
        """Checkpoint `rows` and evaluate `metrics`. The previous checkpoint becomes unreadable."""
        path = new_temp_path(rows.sparkSession, "step")
        result = _store(rows, path, metrics)
        previous_path, self._folder = self._folder, path
        if previous_path is not None:
            _delete_dir(rows.sparkSession, previous_path)
        return result


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _store(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> DataFrameWithMetrics:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized, observation.get if metrics else {}


def _delete_dir(spark: SparkSession, owned_dir: str) -> None:
    fs, hadoop_path = storage.resolve(spark, owned_dir)
    fs.delete(hadoop_path, True)
