"""Approximate aggregations that trade a small, documented error for much less shuffling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    substring,
    transform,
    year,
)

from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.skew import partition_salt
from smeltery.reports.common import line_count, order_month, revenue, add_category

# 2^14 HyperLogLog registers: about 8 KB per sketch and a standard error below 1%.
_SKETCH_PRECISION = 14
# The quantile rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000
# A sketch that tracks n frequent items has a count error of at most (this factor / n) * row count.
_FREQUENT_ITEMS_ERROR_FACTOR = 2.625
# Merge sketches in this many groups first, so no single task receives one from every partition.
_MERGE_FAN_IN = 512


def build_monthly_buyer_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the buyers in each category and month.

    Unlike distinct counts, sketches can be merged.
    """
    return (
        add_category(drop_null_keys(lines, ["customer_id", "order_date"]), products)
        .groupBy("category", order_month())
        .agg(
            line_count(),
            hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per category for each month, each year and 'all'."""
    month = col("order_month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles by the year of each order's earliest order date."""
    order_values = (
        drop_null_keys(lines, ["order_number"])
        .groupBy("order_number")
        .agg(revenue(), year(F.min("order_date")).alias("order_year"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    yearly_quantiles = order_values.groupBy("order_year").agg(
        count("*").alias("orders"),
        percentile_approx("revenue", probabilities, _QUANTILE_ACCURACY).alias("values"),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return yearly_quantiles.select(
        "*", by_percentile.alias("percentile", "order_value")
    ).select("order_year", "percentile", "orders", "order_value")


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """For each column, find the non-null values that occur in more than `min_share` of the rows.

    The count error is at most `tolerance` times the row count, and values less than `tolerance`
    below `min_share` may also be returned. Frequent-item sketches are built in one pass, so raw
    values are not shuffled.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / (tolerance / 2))
    top_k = min(math.ceil(1 / (min_share - tolerance)) + 1, max_items_tracked)
    sketches = df.groupBy(partition_salt(_MERGE_FAN_IN)).agg(
        count("*").alias("lines"),
        *(
            call_function("approx_top_k_accumulate", c, lit(max_items_tracked)).alias(c)
            for c in columns
        ),
    )

    def estimate_top_values(column: str) -> Column:
        combined = call_function("approx_top_k_combine", column, lit(max_items_tracked))
        return transform(
            call_function("approx_top_k_estimate", combined, lit(top_k)),
            lambda entry: struct(
                lit(column).alias("column_name"),
                entry["item"].cast("string").alias("key_value"),
                entry["count"].alias("line_count"),
            ),
        )

    # Combining zero sketches fails, so group by a constant to get no rows for an empty input.
    merged = sketches.groupBy(lit(True)).agg(
        concat(*map(estimate_top_values, columns)).alias("values"),
        F.sum("lines").alias("total_lines"),
    )
    return (
        merged.select(inline("values"), "total_lines")
        .filter(col("key_value").isNotNull())
        .filter(col("line_count") > col("total_lines") * (min_share - tolerance / 2))
    )
