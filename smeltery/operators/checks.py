"""Generic data-quality checks. A check returns its violations and passes if there are none."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    nullifzero,
    try_multiply,
)

from smeltery.functions.logic import all_of, any_of
from smeltery.functions.text import TrimSide, is_padded
from smeltery.session import shared_setting
from smeltery.sources.scratch import materialize

# AQE coalesces partitions by compressed size, and key-only rows take ten times that in memory.
_SMALL_PARTITION_CONF = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")


def has_untrimmed_spaces(columns: Sequence[str], sides: TrimSide = "both") -> Column:
    """Return whether any of the columns has untrimmed spaces on the given `sides`."""
    return any_of(is_padded(col(column), sides) for column in columns)


def is_null_or_negative(column: str) -> Column:
    """Return whether the value is null or negative. The result is never null."""
    return col(column).isNull() | (col(column) < 0)


def is_out_of_order(first_column: str, later_columns: Sequence[str]) -> Column:
    """Return whether `first_column` is after any of `later_columns`. The result is never null."""
    earliest = (
        least(*later_columns) if len(later_columns) > 1 else col(later_columns[0])
    )
    return coalesce(col(first_column) > earliest, lit(False))


def is_out_of_range(column: str, min_value: object, max_value: object) -> Column:
    """Return whether the value is outside the inclusive bounds, or false if it is null."""
    return col(column).isNotNull() & ~col(column).between(min_value, max_value)


def has_invalid_measures(amount: str, quantity: str, price: str) -> Column:
    """Return true unless all three measures are positive and amount equals quantity times price."""
    all_positive = all_of(col(column) > 0 for column in (amount, quantity, price))
    is_consistent = col(amount) == try_multiply(col(quantity).cast("bigint"), price)
    return ~coalesce(all_positive & is_consistent, lit(False))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, each with its `row_count`."""
    has_null_key = any_of(col(key).isNull() for key in keys)
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.filter((col("row_count") > 1) | has_null_key)


def find_orphan_keys(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    step: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return `key` values missing from the dimension, including null, each with its `line_count`.

    Both tables' keys are counted in one aggregation, so each task shuffles a key only once
    regardless of skew, and the dimension may contain duplicate keys. `step` materializes the
    result, which is computed with small shuffle partitions.
    """
    fact_keys = facts.select(key, lit(False).alias("_known"))
    dimension_keys = dimension.filter(col(key).isNotNull()).select(
        key, lit(True).alias("_known")
    )
    orphans = (
        fact_keys.union(dimension_keys)
        .groupBy(key)
        .agg(count("*").alias("line_count"), F.max("_known").alias("_known"))
        .filter(~col("_known"))
        .select(col(key).cast(facts.schema.toNullable()[key].dataType), "line_count")
    )
    with shared_setting(facts.sparkSession, *_SMALL_PARTITION_CONF):
        return step(orphans)


def find_untrimmed_rows(
    df: DataFrame, columns: Sequence[str], sides: TrimSide = "both"
) -> DataFrame:
    """Return rows where any of the columns has untrimmed spaces on the given `sides`."""
    return df.filter(has_untrimmed_spaces(columns, sides))


def find_null_or_negative_rows(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null or negative."""
    return df.filter(is_null_or_negative(column))


def find_out_of_order_rows(
    df: DataFrame, first_column: str, later_columns: Sequence[str]
) -> DataFrame:
    """Return rows where the date in `first_column` is after any of those in `later_columns`."""
    return df.filter(is_out_of_order(first_column, later_columns))


def find_out_of_range_values(
    df: DataFrame, column: str, min_value: object, max_value: object
) -> DataFrame:
    """Return the distinct values outside the inclusive bounds."""
    return get_distinct_values(
        df.filter(is_out_of_range(column, min_value, max_value)), column
    )


def find_invalid_int_dates(
    df: DataFrame, column: str, min_date: int, max_date: int
) -> DataFrame:
    """Return yyyyMMdd integers outside the inclusive bounds, with 0 ("missing") shown as null."""
    invalid = df.filter(is_out_of_range(column, min_date, max_date))
    return invalid.select(nullifzero(column).alias(column))


def find_measure_violations(
    df: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Return the distinct invalid combinations of amount, quantity and price, sorted."""
    measures = (amount, quantity, price)
    return (
        df.filter(has_invalid_measures(*measures))
        .select(*measures)
        .distinct()
        .orderBy(*measures)
    )


def get_distinct_values(df: DataFrame, column: str, sort: bool = False) -> DataFrame:
    """Return the distinct values of a column, compared exactly, for manual review."""
    values = df.select(column).distinct()
    return values.orderBy(column) if sort else values
