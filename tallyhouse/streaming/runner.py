"""File stream readers and writers, and the settings shared by all streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.session import overriding
from tallyhouse.sources.hidden import report_hidden_uploads

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Keep state on executor disks instead of the heap. Tracking row counts for progress reports would
# cost an extra lookup per inserted row. Join state format 3 uses one state store instead of four.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.join.stateFormatVersion": "3",
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Writes a changelog per batch and leaves full snapshots to a background thread. This suits only
# long-running jobs: a job that exits immediately would replay increasingly long changelogs.
_CHANGELOG_CHECKPOINTING_KEY = (
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and state settings for a streaming job.

    A job restarted with the same `checkpoint` directory resumes where it stopped.
    With a trigger `interval` such as "1 minute" it runs until stopped; without one it processes
    the available data and exits. `state_partitions` is fixed on the first run and defaults to the
    session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        """Start the query. Set `large_state` to use RocksDB when state grows with the row count."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        overrides = {}
        if large_state:
            overrides = {
                **_LARGE_STATE_CONF,
                _CHANGELOG_CHECKPOINTING_KEY: "true" if self.interval else "false",
            }
        if self.state_partitions is not None:
            overrides["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config on start, so the overrides can be reverted immediately.
        with overriding(spark, overrides):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


def create_file_stream_reader(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataStreamReader:
    """Create a stream reader for files of any age in `input_dir` and its subdirectories.

    Files must appear atomically. Files that Spark would skip because of their names are logged.
    """
    report_hidden_uploads(spark, input_dir)
    options = {
        "path": input_dir,
        "recursiveFileLookup": True,
        "maxFileAge": _MAX_FILE_AGE,
    }
    reader = spark.readStream.schema(schema).options(**options)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in `input_dir` as a streaming DataFrame."""
    return create_file_stream_reader(spark, input_dir, schema, files_per_batch).load(
        format="parquet"
    )


def create_parquet_stream_writer(df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Create a stream writer that appends each row to a Parquet directory exactly once.

    Spark records the files of committed batches in the directory's `_spark_metadata`, and readers
    of the directory see only those files.
    """
    return df.writeStream.format("parquet").option("path", output_dir)
