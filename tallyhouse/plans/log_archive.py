"""A log archive partitioned by month. Months past retention are rolled up into daily counts.

    loads/<n>/logs/month=<m>   logs added by load n, with their source names in `loads/<n>/names`
    merged/<m>/<n>             the month's compacted logs up to load n
    counts/<m>/<n>             daily counts that replace the month's logs up to load n

Each step writes one new directory and then commits it, so a failure never loses or duplicates data.
`obsolete_paths` lists superseded directories; deleting them is left to the operator.
"""

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas, storage
from tallyhouse.operators.frames import empty_dataframe, union_with_label, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.commits import CommitLog
from tallyhouse.sources.delimited import LOG_FEED, read_delimited
from tallyhouse.sources.hidden import list_upload_names
from tallyhouse.sources.lines import source_file_name

# Partition value for logs with a null event time. It sorts after every month, so it never expires.
UNDATED = "undated"

_COUNTS_SCHEMA = "log_date date, category string, event_count bigint"


class LogArchive:
    """A single-writer log archive stored in `folder`. Months are formatted as yyyy-MM."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._loads = CommitLog(spark, storage.join(folder, "loads"))

    def add_table(self, logs: DataFrame, name: str) -> None:
        """Ingest `logs` unless a table with this name has already been ingested."""
        if new_names := self._not_added([f"table/{name}"]):
            self._load(logs, new_names)

    def add_uploads(self, uploads_dir: str) -> None:
        """Ingest the log files in `uploads_dir`, skipping file names that were already ingested."""
        if new_names := self._not_added(list_upload_names(self.spark, uploads_dir)):
            logs = read_delimited(
                self.spark, uploads_dir, LOG_FEED.schema, LOG_FEED.sep
            )
            self._load(logs.filter(source_file_name().isin(new_names)), new_names)

    def merge(self) -> None:
        """Compact each month that spans multiple directories, rebalancing file sizes."""

        def compact_month(month: str, paths: list[str]) -> None:
            df = self._read(schemas.LOGS.toDDL(), paths).hint("rebalance")
            self._versions("merged", month).publish(last_load_no, df)

        last_load_no = self._loads.next_number() - 1
        fragmented_months = (
            entry for entry in self._log_folders().items() if len(entry[1]) > 1
        )
        run_concurrently(
            self.spark, *(partial(compact_month, *entry) for entry in fragmented_months)
        )

    def expire(self, retention_start: date) -> None:
        """Replace logs with daily counts, only for months before the month of `retention_start`."""

        def expire_month(month: str, paths: list[str]) -> None:
            logs = self._read(schemas.LOGS.toDDL(), paths)
            events_df = logs.selectExpr(
                "date(event_time) AS log_date", "category", "1L AS event_count"
            )
            grouped = union_all([self._counts([month]), events_df]).groupBy(
                "log_date", "category"
            )
            counts_df = grouped.agg(F.sum("event_count").alias("event_count"))
            self._versions("counts", month).publish(last_load_no, counts_df)

        last_load_no = self._loads.next_number() - 1
        cutoff_month = retention_start.isoformat()[:7]
        expired_months = (
            entry for entry in self._log_folders().items() if entry[0] < cutoff_month
        )
        run_concurrently(
            self.spark, *(partial(expire_month, *entry) for entry in expired_months)
        )

    def logs(self, month: str | None = None) -> DataFrame:
        """Return the retained logs for `month`, or for all months by default."""
        paths_by_month = self._log_folders()
        path_groups = (
            paths_by_month.values()
            if month is None
            else [paths_by_month.get(month, [])]
        )
        return self._read(
            schemas.LOGS.toDDL(), [path for paths in path_groups for path in paths]
        )

    def overview(self) -> DataFrame:
        """Return `tier`, `event_count` and (for retained logs) `message_bytes` by day and category."""
        grouped_logs = self.logs().groupBy(
            F.expr("date(event_time) AS log_date"), "category"
        )
        tiers = {
            "summary": self._counts(
                storage.list_names(self.spark, f"{self.folder}/counts")
            ),
            "detail": grouped_logs.agg(
                F.count("*").alias("event_count"),
                F.sum(F.zeroifnull(F.octet_length("message"))).alias("message_bytes"),
            ),
        }
        columns = ("log_date", "category", "tier", "event_count", "message_bytes")
        return union_with_label("tier", tiers).select(*columns)

    def obsolete_paths(self) -> list[str]:
        """List the log directories superseded by compaction or expiration."""
        active_paths = {
            path for paths in self._log_folders().values() for path in paths
        }
        return [
            path
            for month, load_paths in self._loaded_months().items()
            for path in [
                *self._versions("merged", month).folders().values(),
                *load_paths.values(),
            ]
            if path not in active_paths and storage.is_folder(self.spark, path)
        ]

    def _not_added(self, source_names: list[str]) -> list[str]:
        manifest_paths = [
            storage.join(load_dir, "names")
            for load_dir in self._loads.folders().values()
        ]
        ingested_rows = (
            self._read("name string", manifest_paths)
            .filter(F.col("name").isin(source_names))
            .collect()
        )
        return sorted(set(source_names) - {row.name for row in ingested_rows})

    def _load(self, logs: DataFrame, source_names: list[str]) -> None:
        attempt = self._loads.new_attempt(self._loads.next_number())
        attempt_dir = storage.join(self._loads.path, attempt)
        month = F.coalesce(
            F.date_format(F.expr("date(event_time)"), "yyyy-MM"), F.lit(UNDATED)
        )
        partitioned_df = logs.withColumn("month", month).hint("rebalance", "month")
        partitioned_df.write.partitionBy("month").parquet(
            storage.join(attempt_dir, "logs")
        )
        manifest_df = self.spark.range(1).select(
            F.explode(F.lit(source_names)).alias("name")
        )
        manifest_df.coalesce(1).write.parquet(storage.join(attempt_dir, "names"))
        self._loads.commit(attempt)

    def _loaded_months(self) -> dict[str, dict[int, str]]:
        """Map each month ever loaded to its remaining partition paths, keyed by load number."""
        paths_by_month = defaultdict(dict)
        for load_no, load_dir in self._loads.folders().items():
            for name in storage.list_names(self.spark, storage.join(load_dir, "logs")):
                if name.startswith("month="):
                    paths_by_month[name.removeprefix("month=")][load_no] = storage.join(
                        load_dir, "logs", name
                    )
        compacted_months = storage.list_names(
            self.spark, storage.join(self.folder, "merged")
        )
        return {
            month: paths_by_month[month]
            for month in sorted({*paths_by_month, *compacted_months})
        }

    def _log_folders(self) -> dict[str, list[str]]:
        """Map each month with retained logs to its active directories."""
        paths_by_month = {}
        for month, load_paths in self._loaded_months().items():
            last_expired_load = max(
                self._versions("counts", month).folders(), default=0
            )
            compacted_paths = self._versions("merged", month).folders()
            high_watermark = max([last_expired_load, *compacted_paths])
            paths = (
                [compacted_paths[high_watermark]]
                if high_watermark > last_expired_load
                else []
            )
            if paths := paths + [
                load_paths[load_no]
                for load_no in load_paths
                if load_no > high_watermark
            ]:
                paths_by_month[month] = paths
        return paths_by_month

    def _counts(self, months: list[str]) -> DataFrame:
        latest_paths = (self._versions("counts", month).newest() for month in months)
        return self._read(_COUNTS_SCHEMA, [path for path in latest_paths if path])

    def _versions(self, kind: str, month: str) -> CommitLog:
        return CommitLog(self.spark, storage.join(self.folder, kind, month))

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else empty_dataframe(self.spark, schema)


def maintain_archive(
    archive: LogArchive, uploads_dir: str, retention_start: date
) -> DataFrame:
    """Ingest new uploads, expire old months, compact the rest, and return the archive overview."""
    archive.add_uploads(uploads_dir)
    archive.expire(retention_start)
    archive.merge()
    return archive.overview()
