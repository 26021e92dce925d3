"""Exact running totals, ranks and medians over groups too large for one task.

A window function processes a whole group, or the whole table if there are no groups, in a single
task. These operators range-partition the ordered rows, compute results within each partition, and
adjust them using one summary row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    dense_rank,
    desc,
    lag,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from smeltery.sources.scratch import materialize

_GROUP, _RANGE = "_group", "_range"


def _assign_range_partitions(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a group key and a range partition id that increases with `order_by`.

    Spark picks range bounds by sampling, so the result is materialized to give every reader and
    retried task the same ids. The group key is a struct, which makes joins on it null-safe.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    group_key = struct(*group_by) if group_by else lit(0)
    return materialize(
        partitioned.withColumns({_GROUP: group_key, _RANGE: spark_partition_id()})
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of non-null amounts. `order_by` must have no ties within a group.

    Each name in `amounts` adds two columns: `<name>`, the sum up to and including the current
    row, and `<name>_total`, the sum over the whole group.
    """
    partitioned = _assign_range_partitions(df, group_by, order_by)
    group_window = Window.partitionBy(_GROUP)
    range_window = (
        Window.partitionBy(_GROUP, _RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_exprs, running_totals = [], {}
    for name, amount in amounts.items():
        subtotal = F.sum(amount)
        offset = F.sum(subtotal).over(group_window.orderBy(_RANGE)) - subtotal
        agg_exprs.append(offset.alias(f"_before_{name}"))
        agg_exprs.append(F.sum(subtotal).over(group_window).alias(f"{name}_total"))
        running_totals[name] = col(f"_before_{name}") + F.sum(amount).over(range_window)
    return (
        partitioned.join(
            partitioned.groupBy(_GROUP, _RANGE).agg(*agg_exprs), [_GROUP, _RANGE]
        )
        .withColumns(running_totals)
        .select(*df.columns, *amounts, *(f"{name}_total" for name in amounts))
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers, ordered by `order_by` and starting at `first`."""
    numbered = add_running_totals(df, order_by, {output_col: lit(1)})
    return numbered.select(
        *df.columns, (col(output_col) + (first - 1)).alias(output_col)
    )


def add_dense_ranks(
    df: DataFrame, value_col: str, output_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the descending dense rank of a non-null column; ties share a rank and leave no gap.

    A frequent value may span many range partitions, and is counted only in the first one.
    """
    partitioned = _assign_range_partitions(
        df, group_by, [desc(value_col), xxhash64(*df.columns)]
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
    continues_tie = lag("_lowest").over(group_window).eqNullSafe(col("_highest"))
    offsets = (
        partitioned.groupBy(_GROUP, _RANGE)
        .agg(
            count_distinct(value_col).alias("_values"),
            F.min(value_col).alias("_lowest"),
            F.max(value_col).alias("_highest"),
        )
        .withColumn("_new_values", col("_values") - continues_tie.cast("int"))
        .withColumn("_offset", F.sum("_new_values").over(group_window) - col("_values"))
    )
    local_rank = dense_rank().over(
        Window.partitionBy(_GROUP, _RANGE).orderBy(desc(value_col))
    )
    return partitioned.join(offsets, [_GROUP, _RANGE]).select(
        *df.columns, (col("_offset") + local_rank).alias(output_col)
    )


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group's non-null values without holding them all in memory."""
    counts = df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    cumulative = add_running_totals(
        counts, [col(value_col)], {"_last": col("count")}, group_by
    )
    last_pos = col("_last")
    group_size = col("_last_total")
    median_rows = cumulative.filter(
        (2 * last_pos >= group_size) & (2 * (last_pos - col("count")) <= group_size)
    )
    return median_rows.groupBy(*group_by).agg(avg(value_col).alias(output_col))
