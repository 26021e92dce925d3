"""Cross-row data quality checks for silver sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    xxhash64,
)

from smeltery.functions.logic import any_of
from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.joins import join_dimension
from smeltery.operators.ranking import compute_exact_medians
from smeltery.schemas import LOAD_TIME_COLUMN
from smeltery.sources.scratch import materialize


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Find orders with duplicate lines, multiple customers or multiple order dates."""
    lines = drop_null_keys(sales, ["sls_ord_num"]).drop(LOAD_TIME_COLUMN)
    headers = (
        join_dimension(
            lines,
            materialize(_find_candidate_orders(lines)),
            "sls_ord_num",
            "left_semi",
        )
        .groupBy(*lines.columns)
        .count()
        .groupBy("sls_ord_num", "sls_cust_id", "sls_order_dt")
        .agg(F.sum("count").alias("lines"), F.sum(col("count") - 1).alias("repeats"))
    )
    orders = headers.groupBy("sls_ord_num").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("sls_cust_id").alias("customers"),
        count_distinct("sls_order_dt").alias("order_dates"),
        F.sum("repeats").alias("repeated_lines"),
    )
    return orders.filter("customers > 1 or order_dates > 1 or repeated_lines > 0")


def _find_candidate_orders(lines: DataFrame) -> DataFrame:
    """Find possibly inconsistent orders, using one cheap aggregation to rule out nearly all others.

    Each line hashes to one bit of a bitmask. Duplicate lines set the same bit, so an order with as
    many set bits as lines has no duplicates. A second bitmask removes most false positives caused
    by hash collisions.
    """
    masks = [
        expr(f"bit_or(shiftleft(1L, hash({seed}, _line) & 63))") for seed in (1, 2)
    ]
    may_have_duplicates = greatest(*map(bit_count, masks)) < count("*")
    has_conflict = any_of(
        F.min(column) < F.max(column) for column in ("sls_cust_id", "sls_order_dt")
    )
    return (
        lines.withColumn("_line", xxhash64(*lines.columns))
        .groupBy("sls_ord_num")
        .agg((may_have_duplicates | has_conflict).alias("suspect"))
        .filter("suspect")
        .select("sls_ord_num")
    )


def find_price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Find lines priced more than `factor` times above or below their product's exact median."""
    price = col("sls_price")
    median = col("median_price")
    priced_lines = drop_null_keys(sales, ["sls_prd_key"]).filter(price > 0)
    medians = materialize(
        compute_exact_medians(
            priced_lines, ["sls_prd_key"], "sls_price", "median_price"
        )
    )
    return (
        join_dimension(priced_lines, medians, "sls_prd_key", "inner")
        .filter((price > factor * median) | (factor * price < median))
        .select(
            "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price", "median_price"
        )
    )
