"""String column expressions. "Space" means U+0020 only, not tabs or non-breaking spaces."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    ltrim,
    nullif,
    rtrim,
    trim,
    try_element_at,
    upper,
)

UNKNOWN = "n/a"

TrimSide = Literal["both", "leading", "trailing"]
_TRIM_FUNCTIONS = {"both": trim, "leading": ltrim, "trailing": rtrim}


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with the `UNKNOWN` placeholder."""
    return coalesce(text, lit(UNKNOWN))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_padded(text: Column, trim_side: TrimSide = "both") -> Column:
    """Return whether the string is space-padded on `trim_side`, or null for null input."""
    return text != _TRIM_FUNCTIONS[trim_side](text)


def map_to_label(
    text: Column, variants_by_label: Mapping[str, Sequence[str]]
) -> Column:
    """Map a string to its canonical label, ignoring case; return null if no variant matches."""
    entries = [
        lit(item)
        for label, variants in variants_by_label.items()
        for variant in variants
        for item in (variant.upper(), label)
    ]
    return try_element_at(create_map(*entries), upper(text))
