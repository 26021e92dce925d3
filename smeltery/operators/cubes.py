"""Cube aggregation with exact distinct counts, at a fraction of a plain cube's shuffle cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from smeltery.functions.logic import is_distinct_from
from smeltery.functions.numbers import total
from smeltery.operators.joins import join_dimension
from smeltery.operators.shaping import collect_sorted_sets, union_by_name
from smeltery.sources.scratch import materialize


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, str],
    level: str,
) -> DataFrame:
    """Compute `sums` and exact `distinct` counts for every subset of the dimensions.

    The `level` column is equivalent to `grouping_id`. A plain `cube` replicates each row once per
    grouping set before the shuffle. Here each distinct value is first reduced to the set of
    finest-grain cells it occurs in, which is bounded by the cube's size regardless of skew.
    Values with the same cell set are counted together, and only these counts are rolled up.
    Until the rollup, cells are encoded as integer ids to avoid shuffling long labels.
    """
    measures = [value.alias(name) for name, value in sums.items()]
    rows = materialize(df.select(*dimensions, *distinct.values(), *measures))
    cell = struct(*dimensions)
    cell_sums = materialize(
        rows.groupBy(*dimensions).agg(*(F.sum(name).alias(name) for name in sums))
    )
    cells = cell_sums.agg(sort_array(collect_list(cell)).alias("_all"))
    cell_ids = cells.select(posexplode("_all").alias("_number", "_cell"))
    encoded = join_dimension(rows.withColumn("_cell", cell), cell_ids, "_cell", "inner")
    labels = transform("_numbers", lambda cell_id: get("_all", cell_id)).alias("_cells")
    partial_aggregates = [cell_sums.select(array(cell).alias("_cells"), *sums)]
    for name, column in distinct.items():
        cell_sets = collect_sorted_sets(encoded, [column], col("_number"), "_numbers")
        counts = cell_sets.groupBy("_numbers").agg(count(column).alias(name))
        partial_aggregates.append(
            counts.withColumn("_all", cells.scalar()).select(labels, name)
        )

    def roll_up_cell(base_cell: Column) -> Column:
        mask = (
            bit_get(level, lit(bit)) == 0 for bit in reversed(range(len(dimensions)))
        )
        return struct(
            *(when(keep, base_cell[d]).alias(d) for keep, d in zip(mask, dimensions))
        )

    return (
        union_by_name(partial_aggregates)
        .withColumn(level, explode(lit(list(range(2 ** len(dimensions))))))
        .withColumn("_cells", sort_array(transform("_cells", roll_up_cell)))
        .select("*", posexplode("_cells").alias("_index", "_cell"))
        .filter(is_distinct_from(col("_cell"), get("_cells", col("_index") - 1)))
        .groupBy(level, *(col("_cell")[name].alias(name) for name in dimensions))
        .agg(*(total(name).alias(name) for name in (*distinct, *sums)))
    )
