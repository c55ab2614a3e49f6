"""Helpers for building test DataFrames and comparing results with DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Monetary values must match exactly. Only quotients may differ by rounding error.
APPROX_COLUMN_KEYWORDS = ("share", "rate", "lift", "retention", "seconds")


def to_arrow_table(schema: StructType, records: Iterable[tuple]) -> pa.Table:
    """Convert records to an Arrow table with the column types of `schema`."""
    records = list(records)
    return pa.table(
        {
            field.name: pa.array(
                [row[index] for row in records], to_arrow_type(field.dataType)
            )
            for index, field in enumerate(schema)
        }
    )


def table(
    spark: SparkSession, schema: StructType | str, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from records via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, records), schema)


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def sort_rows(records: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, nulls first, for order-insensitive comparisons."""
    records = rows(records) if isinstance(records, DataFrame) else records
    return sorted(records, key=lambda row: [_sort_key(value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    """Write each list of lines as a text file in `output_dir`, and return the directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that Spark and DuckDB return the same columns, types and rows, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    tolerances = [
        1e-12 if name.endswith(APPROX_COLUMN_KEYWORDS) else 0
        for name in actual.column_names
    ]
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in arrow_table.schema]


def _to_sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _values_match(got: object, wanted: object, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=tolerance)
    return got == wanted
