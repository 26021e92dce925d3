"""Market basket analysis. A basket is the set of products in one order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from smeltery.operators.baskets import (
    find_frequent_itemsets,
    find_frequent_pairs,
    build_baskets,
)


def compute_pair_affinity(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs that appear in at least `min_baskets` orders."""
    baskets = build_baskets(lines, "order_number", "product_key")
    pair_support = col("support")
    support_a = col("support_a")
    support_b = col("support_b")
    return find_frequent_pairs(baskets, min_baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_support.alias("baskets"),
        (pair_support / support_a).alias("confidence_a_to_b"),
        (pair_support / support_b).alias("confidence_b_to_a"),
        (pair_support.cast("double") * baskets.count / support_a / support_b).alias(
            "lift"
        ),
    )


def find_bundle_candidates(
    lines: DataFrame, min_baskets: int = 10, min_share: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset must appear in at least `min_baskets` orders and at least `min_share` of all orders.
    """
    baskets = build_baskets(lines, "order_number", "product_key")
    min_support = max(min_baskets, math.ceil(baskets.count * min_share))
    return find_frequent_itemsets(baskets, min_support).select(
        col("itemset").alias("product_keys"),
        size("itemset").alias("set_size"),
        col("support").alias("baskets"),
        (col("support") / baskets.count).alias("support"),
    )
