"""Upload parsing rules reimplemented in DuckDB SQL to cross-check the Spark readers."""

from pyspark.sql.types import StructField

from tallyhouse.schemas import VALUE_RANGE
from tallyhouse.sources.dataset import UPLOAD_TABLES
from tallyhouse.sources.delimited import Feed

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

# Maps each Spark type to its DuckDB type and the regex that a valid field must match.
_PARSE_RULES = {
    "int": ("INTEGER", r"-?\d+"),
    "bigint": ("BIGINT", r"-?\d+"),
    "double": ("DOUBLE", r"-?\d+(\.\d+)?"),
    "date": ("DATE", f"{_DATE_PATTERN}({_TIME_PATTERN})?"),
    "timestamp_ntz": ("TIMESTAMP", _DATE_PATTERN + _TIME_PATTERN),
}


def validated_lines_sql(feed: Feed) -> str:
    """Build a query for the feed's data lines, their typed columns and any error `reason`."""
    select_exprs, error_cases = [], []
    for position, field in enumerate(feed.schema, start=1):
        raw_expr = f"nullif(fields[{position}], '')"
        cast_expr = _cast_field_sql(raw_expr, field)
        select_exprs.append(f"{cast_expr} AS {field.name}")
        must_parse = f"{raw_expr} IS NOT NULL" if field.nullable else "true"
        error_cases.append(
            f"WHEN {must_parse} AND {cast_expr} IS NULL THEN '{field.name}'"
        )
    sep = feed.sep
    return rf"""
        SELECT file_name, line_no, line_text, {", ".join(select_exprs)},
               CASE WHEN len(fields) <> {len(feed.schema)} THEN 'field_count'
                    {" ".join(error_cases)} END AS reason
        FROM (
            SELECT *, [regexp_replace(field, '^"([^"]*)"$', '\1') FOR field IN
                       regexp_extract_all(line_text || '{sep}', '("[^"]*"|[^{sep}]*){sep}', 1)
                      ] AS fields
            FROM {UPLOAD_TABLES[feed.name]}
            WHERE line_no > {int(feed.header)} AND regexp_matches(line_text, '[^ \t]')
        )"""


def loaded_rows_sql(feed: Feed) -> str:
    """Build a query for the typed rows produced by loading the feed's files."""
    predicate = "reason IS NULL" if feed.strict else "true"
    return f"SELECT {', '.join(feed.schema.names)} FROM ({validated_lines_sql(feed)}) WHERE {predicate}"


def _cast_field_sql(raw_expr: str, field: StructField) -> str:
    spark_type = field.dataType.simpleString()
    if spark_type == "string":
        return raw_expr if field.nullable else f"coalesce({raw_expr}, '')"
    duckdb_type, pattern = _PARSE_RULES[spark_type]
    cast_expr = f"try_cast({raw_expr} AS {duckdb_type})"
    is_valid = f"regexp_full_match({raw_expr}, '{pattern}')"
    if VALUE_RANGE in field.metadata:
        min_value, max_value = field.metadata[VALUE_RANGE]
        is_valid += f" AND {cast_expr} BETWEEN {min_value} AND {max_value}"
    return f"(CASE WHEN {is_valid} THEN {cast_expr} END)"
