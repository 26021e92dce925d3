"""Row-level cleansing rules. None of them shuffles, and other columns pass through unchanged."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substr,
    substring,
    translate,
    trim,
    upper,
    when,
)

from smeltery.functions.dates import date_from_int
from smeltery.functions.logic import all_of, any_of
from smeltery.functions.numbers import integer_divide
from smeltery.functions.text import UNKNOWN, map_to_label, null_if_empty


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. The filter is pushed down to the scan."""
    return df.filter(all_of(col(key).isNotNull() for key in keys))


def find_null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null in any key column, the complement of `drop_null_keys`."""
    return df.filter(any_of(col(key).isNull() for key in keys))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces."""
    return df.withColumns({column: trim(column) for column in columns})


def decode_codes(
    df: DataFrame, column: str, labels: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Map codes to labels, ignoring case and surrounding spaces. Unmapped values get `default`."""
    codes_by_label: dict[str, list[str]] = {}
    for code, label in labels.items():
        codes_by_label.setdefault(label, []).append(code)
    return df.withColumn(
        column, coalesce(map_to_label(trim(column), codes_by_label), lit(default))
    )


def normalize_synonyms(
    df: DataFrame,
    column: str,
    spellings: Mapping[str, Sequence[str]],
    *,
    keep_unknown: bool,
    default: str = UNKNOWN,
) -> DataFrame:
    """Map synonyms to a canonical label, after removing carriage returns and trimming spaces.

    Blank and null values get `default`, as do unmapped values unless `keep_unknown` is set.
    """
    cleaned = trim(replace(col(column), lit("\r")))
    fallback = [null_if_empty(cleaned)] if keep_unknown else []
    return df.withColumn(
        column, coalesce(map_to_label(cleaned, spellings), *fallback, lit(default))
    )


def split_composite_key(
    df: DataFrame, column: str, prefix_column: str, width: int = 5
) -> DataFrame:
    """Move a key's fixed-width prefix to `prefix_column`, replacing its hyphens with underscores.

    The character after the prefix is a separator and is dropped.
    """
    return df.withColumns(
        {
            prefix_column: replace(substring(column, 1, width), lit("-"), lit("_")),
            column: substr(column, lit(width + 2)),
        }
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with each column's default."""
    return df.withColumns(
        {column: coalesce(column, lit(value)) for column, value in defaults.items()}
    )


def truncate_to_date(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Truncate timestamps to dates."""
    return df.withColumns({column: col(column).cast("date") for column in columns})


def parse_int_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse yyyyMMdd integers as dates. Zero and other invalid values become null."""
    return df.withColumns({column: date_from_int(col(column)) for column in columns})


def null_future_dates(
    df: DataFrame, columns: Sequence[str], as_of: dt.date
) -> DataFrame:
    """Set dates after `as_of` to null."""
    return df.withColumns(
        {column: when(col(column) <= as_of, col(column)) for column in columns}
    )


def reconcile_amount(
    df: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Recompute amount as quantity times price where quantity is non-null and price is positive.

    Otherwise, keep the original amount if it is positive or a price can be derived from it, and
    set it to null if not. Apply this before `derive_unit_price`: a derived price is truncated,
    so recomputing from it would understate the amount.
    """
    original = col(amount).cast("bigint")
    units = col(quantity)
    unit_price = col(price)
    computed = when(unit_price > 0, units.cast("bigint") * unit_price)
    return df.withColumn(
        amount, coalesce(computed, when((units != 0) | (original > 0), original))
    )


def derive_unit_price(
    df: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Replace a null, zero or negative price with amount / quantity, using integer division."""
    derived = integer_divide(col(amount), col(quantity))
    return df.withColumn(price, when(col(price) > 0, col(price)).otherwise(derived))


def strip_key_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading `prefix`, matched case-insensitively."""
    has_prefix = upper(substring(column, 1, len(prefix))) == prefix.upper()
    stripped = substr(column, lit(len(prefix) + 1))
    return df.withColumn(column, when(has_prefix, stripped).otherwise(col(column)))


def strip_key_separators(
    df: DataFrame, column: str, separators: str = "-"
) -> DataFrame:
    """Remove all occurrences of the characters in `separators`."""
    return df.withColumn(column, translate(column, separators, ""))
