"""Case conversion, cleaning and strict type parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, TimestampNTZType

from wickline.functions.columns import ColumnOrName, as_column

# Treat any non-empty pair of angle brackets as an HTML tag.
_HTML_TAG = "<[^>]+>"

# Patterns a string must match before it can be safely cast to each type.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    LongType(): r"[+-]?\d+(?:\.0+)?",
    DoubleType(): r"[0-9.eE+-]+|NaN",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
}


def lower_case(text: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode rules. The collation avoids using the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def upper_case(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode rules, regardless of the JVM locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def strip_tags(text: ColumnOrName) -> Column:
    """Remove HTML tags in one pass. HTML entities and truncated tags are preserved."""
    return F.regexp_replace(text, _HTML_TAG, "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null, since CSV does not distinguish the two."""
    text = as_column(text)
    return F.when(text != "", text)


def read_as(text: ColumnOrName, kind: DataType) -> Column:
    """Parse ``text`` as the data type ``kind``, returning null if it is malformed.

    A plain cast is too lenient: it accepts ``2024`` as a date and ``1d`` as a number.
    """
    text = as_column(text)
    if kind not in _PATTERNS_BY_TYPE:
        return text
    value = F.substring_index(text, ".", 1) if kind == LongType() else text
    return F.when(
        text.rlike(rf"\A(?:{_PATTERNS_BY_TYPE[kind]})\z"), value.try_cast(kind)
    )
