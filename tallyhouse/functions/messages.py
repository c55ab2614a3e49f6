"""Column expressions for parsing free-text log messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEVICE_ID_PATTERN = r"(?<=device=)[0-9a-f]{10}"

# An ASCII alphanumeric token containing a digit. Matching begins only at the start of a token
# and never backtracks, so the cost stays linear in the length of the message.
_CODE_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def extract_device_id(message: str) -> Column:
    """Extract the first device ID (ten hex digits after `device=`), or null if there is none."""
    return F.regexp_substr(message, F.lit(_DEVICE_ID_PATTERN))


def extract_device_ids(message: str) -> Column:
    """Extract all device IDs from the message."""
    return F.regexp_extract_all(message, F.lit(_DEVICE_ID_PATTERN), 0)


def pattern(message: str) -> Column:
    """Mask each number or alphanumeric code in the message with `#`."""
    return F.regexp_replace(message, _CODE_PATTERN, "#")


def extract_distinct_words(message: str) -> Column:
    """Extract the distinct lowercased words from the message, in any Unicode script."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(message), F.lit(r"\p{L}++"), 0)
    )
