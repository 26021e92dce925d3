"""Numeric column expressions that follow the warehouse's conventions for nulls and zeros."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, when


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the 64-bit quotient truncated toward zero, or null if the divisor is 0."""
    return when(divisor != 0, call_function("div", dividend.cast("bigint"), divisor))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def null_fields(columns: Sequence[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(f"int(`{column}` is null)" for column in columns))
