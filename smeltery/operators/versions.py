"""Operators for tables with multiple records or versions per business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    desc_nulls_last,
    lead,
    struct,
    when,
)

from smeltery.functions.logic import is_distinct_from
from smeltery.operators.skew import SALT_COLUMN, partition_salt

_SALT_BUCKETS = 256


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit both before and after the shuffle, so even a hot key shuffles only
    `n` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return get_top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], date_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key. Null dates sort last; ties go to the smallest `tiebreakers`."""
    return get_first_per_key(df, keys, _latest_first_order(date_col, tiebreakers))


def get_superseded_rows(
    df: DataFrame, keys: Sequence[str], date_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that `get_latest_per_key` drops, including exact duplicates.

    Each key is split into salt buckets. Rows superseded within a bucket stay there, and only each
    bucket's latest row is ranked across the key, so even exact duplicates stay spread across tasks.
    """
    order_by = _latest_first_order(date_col, tiebreakers)
    superseded_in_bucket = col("_lost_in_slice")
    bucket_window = Window.partitionBy(*keys, SALT_COLUMN).orderBy(*order_by)
    key_window = Window.partitionBy(
        *keys, when(superseded_in_bucket, col(SALT_COLUMN))
    ).orderBy(*order_by)
    return (
        df.withColumn(SALT_COLUMN, partition_salt(_SALT_BUCKETS))
        .withColumn("_lost_in_slice", F.row_number().over(bucket_window) > 1)
        .withColumn(
            "_lost", superseded_in_bucket | (F.row_number().over(key_window) > 1)
        )
        .filter("_lost")
        .select(*df.columns)
    )


def _latest_first_order(date_col: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(date_col), *map(asc_nulls_last, tiebreakers)]


def set_version_end_dates(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Set `end_col` to the day before the key's next version starts, or null for the last version.

    Versions are ordered by `start_col`, nulls first, and then by `tiebreakers`. Null keys are
    treated as a single key.

    To avoid sending all versions of a key to one task, each (key, day) is split into salt buckets.
    A version with a successor in its bucket is known to be superseded on the same day. Only the
    last version in each bucket is compared across the whole key.
    """
    order_by = [asc_nulls_first(start_col), *map(asc_nulls_last, tiebreakers)]
    start_date = col("_day")
    superseded_same_day = col("_replaced_same_day")
    bucket_window = Window.partitionBy(*keys, start_date, SALT_COLUMN).orderBy(
        *order_by
    )
    key_window = Window.partitionBy(
        *keys, when(superseded_same_day, col(SALT_COLUMN))
    ).orderBy(*order_by)
    next_start_date = when(superseded_same_day, start_date).otherwise(
        lead(start_date).over(key_window)
    )
    return (
        df.withColumns(
            {
                "_day": col(start_col).cast("date"),
                SALT_COLUMN: partition_salt(_SALT_BUCKETS),
            }
        )
        .withColumn(
            "_replaced_same_day", lead(SALT_COLUMN).over(bucket_window).isNotNull()
        )
        .withColumn(end_col, date_sub(next_start_date, 1))
        .drop("_day", "_replaced_same_day", SALT_COLUMN)
    )


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Diff two snapshots that each have one row per non-null `key`.

    Returns the key, the rows as structs `old` and `new`, the names of the `changed_columns`
    and a `change_type` of 'added', 'removed', 'changed' or 'unchanged'.
    """
    joined = old_df.select(key, struct("*").alias("old")).join(
        new_df.select(key, struct("*").alias("new")), key, "full"
    )
    before, after = col("old"), col("new")
    changed_names = [
        when(is_distinct_from(before[column], after[column]), column)
        for column in compare_cols
    ]
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(coalesce(*changed_names).isNotNull(), "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("change_type", change_type).withColumn(
        "changed_columns",
        when(col("change_type") == "changed", array_compact(array(*changed_names))),
    )
