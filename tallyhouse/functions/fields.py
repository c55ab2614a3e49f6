"""Strict parsing of string fields from uploaded files into typed values.

Spark's casts are lenient: they accept `12f` as a number and `2024-01-01 noon` as a date. Only the
formats below are accepted here, so loading and validation agree on every line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.schemas import VALUE_RANGE

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def parse_field(field: StructField) -> Column:
    """Parse the field's string column into its data type, or null if malformed or out of range.

    For a non-nullable string field, nulls are replaced with an empty string.
    """
    return F.expr(parse_field_sql(field))


def parse_field_sql(field: StructField) -> str:
    """Return `parse_field` as a Spark SQL expression, usable in a view definition."""
    raw_col = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        return raw_col if field.nullable else f"coalesce({raw_col}, '')"
    value = f"try_cast({raw_col} AS {field.dataType.simpleString()})"
    is_valid = rf"{raw_col} RLIKE r'\A{_get_type_pattern(field.dataType)}\z'"
    if VALUE_RANGE in field.metadata:
        min_value, max_value = field.metadata[VALUE_RANGE]
        is_valid += f" AND {value} BETWEEN {min_value} AND {max_value}"
    return f"CASE WHEN {is_valid} THEN {value} END"


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return _INTEGER_PATTERN
    if isinstance(data_type, FractionalType):
        return _DECIMAL_PATTERN
    if isinstance(data_type, DateType):
        return f"{_DATE_PATTERN}({_TIME_PATTERN})?"
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return _DATE_PATTERN + _TIME_PATTERN
    return ".+"
