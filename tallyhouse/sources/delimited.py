"""Parse uploaded CSV and TSV files into typed DataFrames.

Each line is one record. Enclosing double quotes are stripped, and a quoted field may contain the
delimiter; elsewhere quotes and backslashes are literal, and whitespace is not trimmed. Lines of
only spaces and tabs are skipped. With no multiline records, Spark can split a large file across
tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse import schemas
from tallyhouse.functions.fields import parse_field
from tallyhouse.sources.hidden import report_hidden_uploads

# The column holding a line's schema validation error, and its value for a wrong field count.
ERROR_COLUMN = "fault"
WRONG_FIELD_COUNT = "field_count"

_FIELD_COUNT_MISMATCH_COLUMN = "_miscounted"


@dataclass(frozen=True)
class Feed:
    """The schema and format options for one type of uploaded file."""

    name: str
    schema: StructType
    sep: str = ","
    header: bool = True

    @property
    def strict(self) -> bool:
        """Whether malformed lines must be rejected because the schema has non-nullable fields."""
        return not all(field.nullable for field in self.schema)


TRANSACTION_FEED = Feed("transactions", schemas.TRANSACTIONS)
LOG_FEED = Feed("logs", schemas.LOGS, sep="\t")
ORDER_FEED = Feed("orders", schemas.ORDERS, header=False)
ITEM_FEED = Feed("items", schemas.ORDER_ITEMS, header=False)
FEEDS = {
    feed.name: feed for feed in (TRANSACTION_FEED, LOG_FEED, ORDER_FEED, ITEM_FEED)
}


def csv_options(sep: str, header: bool) -> dict[str, str]:
    """Return the Spark CSV reader options for the upload file format."""
    # A quote is escaped by doubling it. The defaults give backslash and NUL a special meaning.
    escape_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    return {
        "sep": sep,
        "header": str(header).lower(),
        "encoding": "UTF-8",
        **escape_options,
    }


def text_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(field.name, StringType()) for field in schema])


def typed_columns(schema: StructType) -> list[Column]:
    """Return expressions that parse the `text_schema` columns into the types in `schema`."""
    return [parse_field(field).alias(field.name) for field in schema]


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read the file, directory or glob at `path` into one typed row per data line.

    Fields map to columns by position. An empty, missing or unparseable field becomes null without
    affecting the others; extra fields are ignored.
    """
    return _read_fields(spark, path, schema, sep, header).select(*typed_columns(schema))


def read_feed(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's typed columns plus `fault`, which is non-null for rejected lines.

    Only a strict feed rejects lines. A header in one of its files is rejected like any other
    line whose dates and numbers cannot be parsed.
    """
    return read_feed_as_text(spark, path, feed).select(
        *typed_columns(feed.schema), ERROR_COLUMN
    )


def read_feed_as_text(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed like `read_feed`, but leave every field as a raw string."""
    if feed.strict:
        report_hidden_uploads(spark, path)
        return _split_lines(spark.read.text(path).toDF("line_text"), feed).drop(
            "line_text"
        )
    raw_df = _read_fields(spark, path, feed.schema, feed.sep, feed.header)
    return raw_df.withColumn(ERROR_COLUMN, F.lit(None).cast("string"))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop rows whose `line_text` is empty or contains only spaces and tabs."""
    return lines.filter(F.col("line_text").rlike(r"[^ \t]"))


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and `fault` to each row whose `line_text` is not blank.

    `fault` is null for a valid line, `field_count` for one with too few or too many fields, and
    otherwise the name of the first column that is unparseable, or empty but non-nullable.
    """
    return _split_lines(lines, feed).select(
        *lines.columns, *typed_columns(feed.schema), ERROR_COLUMN
    )


def _read_fields(
    spark: SparkSession, path: str, schema: StructType, sep: str, header: bool
) -> DataFrame:
    report_hidden_uploads(spark, path)
    return (
        spark.read.schema(text_schema(schema))
        .options(**csv_options(sep, header))
        .csv(path)
    )


def _split_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    options = {
        **csv_options(feed.sep, header=False),
        "columnNameOfCorruptRecord": _FIELD_COUNT_MISMATCH_COLUMN,
    }
    csv_schema = (
        text_schema(feed.schema)
        .add(_FIELD_COUNT_MISMATCH_COLUMN, StringType())
        .simpleString()
    )
    # Expanding through a generator parses each line once. A plain projection would be inlined
    # into downstream filters, reparsing the line for every field they reference.
    raw_df = drop_blank_lines(lines).select(
        "*", F.inline(F.array(F.from_csv("line_text", csv_schema, options)))
    )

    error = F.when(F.col(_FIELD_COUNT_MISMATCH_COLUMN).isNotNull(), WRONG_FIELD_COUNT)
    for field in feed.schema:
        if not isinstance(field.dataType, StringType):
            must_parse = (
                F.col(field.name).isNotNull() if field.nullable else F.lit(True)
            )
            error = error.when(must_parse & parse_field(field).isNull(), field.name)
    return raw_df.withColumn(ERROR_COLUMN, error).drop(_FIELD_COUNT_MISMATCH_COLUMN)
