"""Read text files with line numbers, so that data quality issues can be traced to their source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.sources.hidden import VISIBLE_PREFIX, report_hidden_uploads
from tallyhouse.workspace import materialize


def source_file_name() -> Column:
    """Return an expression for the base name of each row's source file."""
    # Spark reports the name URI-encoded. Escape literal plus signs so they don't decode to spaces.
    decoded = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(decoded, f"^{VISIBLE_PREFIX}", "")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files at `path` as `file_name`, `line_no` (1-based) and `line_text`.

    A large file is split into blocks that are read in parallel. Each task numbers the lines in its
    own block, and those numbers are then offset by the line counts of the preceding blocks.
    """
    report_hidden_uploads(spark, path)
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            source_file_name().alias("file_name"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file_path", "block").agg(
        F.count("*").alias("line_count"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = block_stats.select(
        "file_path", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return lines.join(offsets, ["file_path", "block"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )
