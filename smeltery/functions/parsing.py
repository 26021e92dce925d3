"""Strict conversion of extract fields to typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_PATTERNS_BY_TYPE = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): f"{_DATE_PATTERN}( {_TIME_PATTERN})?",
}


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values.

    A plain cast would also accept padding, a bare year or trailing characters after a date,
    silently converting malformed fields to plausible values.
    """
    if isinstance(data_type, StringType):
        return text
    if data_type not in _PATTERNS_BY_TYPE:
        raise ValueError(
            f"extracts cannot hold values of type {data_type.simpleString()}"
        )
    return when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z"), text.try_cast(data_type)
    )
