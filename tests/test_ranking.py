"""Tests that distributed running totals, ranks, medians and cubes match Spark's built-ins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    dense_rank,
    desc,
    expr,
    grouping_id,
    median,
    xxhash64,
)

from smeltery.operators.cubes import cube_with_distinct_counts
from smeltery.operators.ranking import (
    add_dense_ranks,
    compute_exact_medians,
    add_row_numbers,
    add_running_totals,
)
from tests.support import collect_multiset, largest_partition_fraction, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where most rows have a null group and half the values are 0."""
    return spark.range(3001).selectExpr(
        "id",
        "if(id % 3 = 0, id % 40, null) as group",
        "if(id % 2 = 0, 0, hash(id) % 200) as value",
    )


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_running_totals_match_window_sums(rows, groups):
    order_by = [desc("value"), asc("id")]
    group_window = Window.partitionBy(*groups)
    expected_df = rows.select(
        "*",
        F.sum("value").over(group_window.orderBy(*order_by)),
        F.sum("value").over(group_window),
    )
    actual_df = add_running_totals(rows, order_by, {"sum": col("value")}, groups)
    assert collect_multiset(actual_df) == collect_multiset(expected_df)
    assert largest_partition_fraction(actual_df) < 0.5


def test_row_numbers_are_consecutive_and_ordered(spark):
    sparse_ids_df = spark.range(2000).select(xxhash64("id").alias("id"))
    numbered_rows = sorted(
        collect_rows(add_row_numbers(sparse_ids_df, [col("id")], "number", first=11))
    )
    assert [row_number for _, row_number in numbered_rows] == list(range(11, 2011))


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_dense_ranks_handle_ties_across_range_partitions(rows, groups):
    expected_rank = dense_rank().over(
        Window.partitionBy(*groups).orderBy(desc("value"))
    )
    assert collect_multiset(
        add_dense_ranks(rows, "value", "rank", groups)
    ) == collect_multiset(rows.select("*", expected_rank))


@pytest.mark.parametrize("value", ["value", "id", "nullif(id % 7, 0)"])
def test_exact_medians_match_builtin_median(rows, value):
    df = rows.withColumn("value", expr(value))
    expected_df = df.groupBy("group").agg(median("value"))
    assert collect_multiset(
        compute_exact_medians(df, ["group"], "value", "median")
    ) == collect_multiset(expected_df)


def test_cube_matches_builtin_cube(rows):
    df = rows.selectExpr("*", "hex(id % 5) as shop", "nullif(id % 97, 0) as buyer")
    expected_df = df.cube("group", "shop").agg(
        grouping_id().alias("level"),
        F.sum("id").alias("ids"),
        count_distinct("value").alias("values"),
        count_distinct("buyer").alias("buyers"),
    )
    actual_df = cube_with_distinct_counts(
        df,
        ["group", "shop"],
        {"ids": col("id")},
        {"values": "value", "buyers": "buyer"},
        "level",
    )
    assert collect_multiset(actual_df, *expected_df.columns) == collect_multiset(
        expected_df
    )
