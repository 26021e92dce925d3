"""Many-to-one joins that keep partitions balanced when the join key is heavily skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, broadcast, col, last, struct

from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.shaping import union_by_name
from smeltery.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys, salt_hot_keys
from smeltery.operators.versions import get_first_per_key

JoinType = Literal["left", "inner", "left_semi", "left_anti"]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to `df`. Inputs of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the session's broadcast threshold.

    Input size is an upper bound for a dimension, which has at most one row per source row. Spark's
    own estimate multiplies the sizes of joined inputs, so it would never broadcast a derived
    dimension.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(df) <= threshold


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "left",
    probe: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a `dimension` that has one row per `key`.

    The dimension is broadcast if it is small enough. Otherwise both sides are shuffled, with the
    hot keys of `rows` salted. Detecting hot keys evaluates `rows` once; if that is expensive, set
    `probe` to a cheaper DataFrame with the same key values, or to `HotKeys` shared across joins.
    """
    if can_broadcast(dimension):
        return rows.join(broadcast(dimension), key, how)
    if not isinstance(probe, HotKeys):
        probe = HotKeys(rows if probe is None else probe, key)
    if not probe[key]:
        return rows.join(dimension, key, how)
    rows, dimension = salt_hot_keys(rows, dimension, key, probe[key])
    return rows.join(dimension, [key, SALT_COLUMN], how).drop(SALT_COLUMN)


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, probe: HotKeys
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that acts as an inner `join_dimension`, shuffling `rows` once for all calls.

    The shuffled rows are cached with their lineage, so partitions on a lost executor are recomputed.
    """
    cache: list[DataFrame] = []

    def join(dimension: DataFrame) -> DataFrame:
        if can_broadcast(dimension):
            return rows.join(broadcast(dimension), key)
        salted, dimension = salt_hot_keys(rows, dimension, key, probe[key])
        if not cache:
            cache.append(
                salted.repartition(key, SALT_COLUMN)
                .sortWithinPartitions(key, SALT_COLUMN)
                .cache()
            )
        return cache[0].join(dimension, [key, SALT_COLUMN]).drop(SALT_COLUMN)

    try:
        yield join
    finally:
        for cached in cache:
            cached.unpersist()


def semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `keys`, using null-safe equality."""
    return _filter_by_keys(rows, keys, key, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` does not occur in `keys`, using null-safe equality."""
    return _filter_by_keys(rows, keys, key, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, how: JoinType
) -> DataFrame:
    null_safe_key = struct(key).alias("_key")
    distinct_keys = keys.select(key).distinct().select(null_safe_key)
    return join_dimension(
        rows.select("*", null_safe_key), distinct_keys, "_key", how
    ).drop("_key")


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    start: str,
    tiebreakers: Sequence[Column],
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Join each row to the latest version of its key that starts on or before the row's `day`.

    Rows and versions are unioned into one sorted timeline per key, and versions are forward-filled.
    This shuffles `rows` once and, unlike a range join, never pairs a row with all versions of its
    key. Hot keys are salted and their versions replicated. A null key, day or start never
    matches; if versions share a start, the first by `tiebreakers` is used.
    Pass `hot_keys`, if known, to skip hot key detection.
    """
    attributes = [column for column in versions.columns if column != key]
    changes = get_first_per_key(
        drop_null_keys(versions, [key, start]), [key, start], tiebreakers
    ).select(key, col(start).alias(day), struct(*attributes).alias("_change"))
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    timeline = union_by_name(salt_hot_keys(rows, changes, key, hot_keys))
    is_input_row = col("_change").isNull()
    fill_window = (
        Window.partitionBy(key, SALT_COLUMN)
        .orderBy(asc_nulls_first(day), is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_version", last("_change", ignorenulls=True).over(fill_window)
        )
        .filter(is_input_row)
        .select(*rows.columns, "_version.*")
    )
