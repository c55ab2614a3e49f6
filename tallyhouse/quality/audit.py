"""Audit loaded tables: row counts, column profiles and key integrity."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tallyhouse.functions.fingerprints import fingerprint
from tallyhouse.operators.frames import union_with_label, union_all


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, column names and schema."""

    def audit_table(df: DataFrame) -> DataFrame:
        ddl = ", ".join(f"{name} {data_type.upper()}" for name, data_type in df.dtypes)
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.lit(ddl).alias("schema_ddl"),
        )

    return union_with_label(
        "table_name", {name: audit_table(df) for name, df in tables.items()}
    )


def daily_coverage(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Count rows and distinct transactions per feed and day to help detect missing uploads."""
    combined_feeds = union_with_label(
        "feed",
        {
            "transactions": transactions.selectExpr(
                "transaction_date AS row_date", "transaction_id"
            ),
            "logs": logs.selectExpr("date(event_time) AS row_date", "transaction_id"),
        },
    )
    return combined_feeds.groupBy("feed", "row_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("transaction_count"),
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null and distinct counts for every column of each table.

    String columns also get counts of empty and space-padded values, and numeric columns get a
    count of negative values. Metrics that do not apply are null. Each column is scanned
    separately, and columns of the same type share a single aggregation by value.
    """
    columns_by_type = defaultdict(dict)
    for table, df in tables.items():
        for field in df.schema:
            columns_by_type[field.dataType][table, field.name] = df.select(
                f"`{field.name}`"
            )
    return union_all(
        _profile_columns(column_dfs, data_type)
        for data_type, column_dfs in columns_by_type.items()
    )


def check_key_integrity(tables: Mapping[str, DataFrame], join_key: str) -> DataFrame:
    """Count key violations in two tables related by `join_key`, returning one row per table.

    A table's id is its first column. `missing_ids` counts rows with a null or empty id. Among the
    other ids, `repeated_ids` counts duplicated ids and `conflicting_ids` those whose rows differ.
    `unmatched_rows` counts the rows that an inner join with the other table would drop.
    """
    id_violations = union_with_label(
        "table_name", {name: _count_id_violations(df) for name, df in tables.items()}
    )
    counts = union_all([id_violations, _count_unmatched_rows(tables, join_key)])
    return counts.groupBy("table_name").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns[1:])
    )


def _profile_columns(
    column_dfs: Mapping[tuple[str, str], DataFrame], data_type: DataType
) -> DataFrame:
    """Profile single-column DataFrames of the same type, keyed by table and column name."""
    values = union_all(
        column_df.toDF("value").withColumn("column_no", F.lit(index))
        for index, column_df in enumerate(column_dfs.values())
    )
    # Add a placeholder row per column so that columns of empty tables still appear in the output.
    placeholders = values.sparkSession.range(0, len(column_dfs), numPartitions=1).toDF(
        "column_no"
    )
    frequencies = union_all(
        [values.groupBy("column_no", "value").count(), placeholders]
    )

    def count_where(condition: Column, applies_to: type[DataType] = DataType) -> Column:
        if not isinstance(data_type, applies_to):
            return F.lit(None).cast("bigint")
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    value = F.col("value")
    table_name, column_name = (
        F.lit(list(names))[F.col("column_no")] for names in zip(*column_dfs)
    )
    labeled_frequencies = frequencies.withColumns(
        {"table_name": table_name, "column_name": column_name}
    )
    return labeled_frequencies.groupBy("table_name", "column_name").agg(
        count_where(value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        count_where(value == "", StringType).alias("empty_count"),
        count_where(value.startswith(" ") | value.endswith(" "), StringType).alias(
            "padded_count"
        ),
        count_where(value < 0, NumericType).alias("negative_count"),
    )


def _count_id_violations(df: DataFrame) -> DataFrame:
    row_fingerprints = df.select(
        F.coalesce(df.columns[0], F.lit("")).alias("id"),
        fingerprint(*df.columns).alias("row"),
    )
    id_stats = row_fingerprints.groupBy("id").agg(
        F.count("*").alias("copies"),
        (F.min("row") != F.max("row")).alias("rows_differ"),
    )
    return id_stats.selectExpr(
        "sum(copies) AS row_count",
        "sum(copies) FILTER (WHERE id = '') AS missing_ids",
        "count_if(id != '' AND copies > 1) AS repeated_ids",
        "count_if(id != '' AND rows_differ) AS conflicting_ids",
    )


def _count_unmatched_rows(tables: Mapping[str, DataFrame], join_key: str) -> DataFrame:
    (first_name, first_df), (second_name, second_df) = tables.items()
    tagged_keys = union_all(
        [
            first_df.selectExpr(join_key, "true AS in_first"),
            second_df.selectExpr(join_key, "true AS in_second"),
        ]
    )
    key_counts = tagged_keys.groupBy(join_key).agg(
        F.count("in_first").alias("first_rows"),
        F.count("in_second").alias("second_rows"),
    )

    def count_unmatched(count_col: str, other_count_col: str) -> Column:
        return F.expr(
            f"sum({count_col}) FILTER (WHERE {join_key} IS NULL OR {other_count_col} = 0)"
        )

    totals = key_counts.agg(
        count_unmatched("first_rows", "second_rows").alias(first_name),
        count_unmatched("second_rows", "first_rows").alias(second_name),
    )
    return totals.unpivot([], None, "table_name", "unmatched_rows")
