"""Shared measures and attributes that must be consistent across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, year

from smeltery.functions.dates import month_start
from smeltery.functions.numbers import total
from smeltery.functions.text import fill_unknown
from smeltery.operators.joins import join_dimension
from smeltery.warehouse.gold import join_star_dimensions


def line_count() -> Column:
    """Return an aggregate that counts lines, including duplicates."""
    return count("*").alias("line_count")


def orders() -> Column:
    """Return an aggregate for the exact count of distinct order numbers."""
    return count_distinct("order_number").alias("orders")


def units() -> Column:
    """Return an aggregate that sums the quantity sold, net of negative lines."""
    return total("quantity").alias("units")


def revenue() -> Column:
    """Return an aggregate that sums the sales amount, net of negative lines."""
    return total("sales_amount").alias("revenue")


def order_month() -> Column:
    """Return the order date truncated to the first day of the month."""
    return month_start("order_date").alias("order_month")


def order_year() -> Column:
    """Return the year of the order date."""
    return year("order_date").alias("order_year")


def add_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's country, or 'n/a' for an unknown customer."""
    joined = join_dimension(
        lines, customers.select("customer_id", "country"), "customer_id"
    )
    return joined.withColumn("country", fill_unknown("country"))


def add_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's category, or 'n/a' for an unknown product."""
    joined = join_dimension(
        lines, products.select("product_key", "category"), "product_key"
    )
    return joined.withColumn("category", fill_unknown("category"))


def add_category_to_aggregates(aggregates: DataFrame, products: DataFrame) -> DataFrame:
    """Like `add_category`, for inputs with too few rows per product to cause join skew."""
    joined = aggregates.join(
        products.select("product_key", "category"), "product_key", "left"
    )
    return joined.withColumn("category", fill_unknown("category"))


def sum_by_category(
    lines: DataFrame, products: DataFrame, period: Column, measure: Column
) -> DataFrame:
    """Sum `measure` by `category` and period, pre-aggregating by product to avoid join skew."""
    sums = lines.groupBy("product_key", period).agg(measure)
    _, period_name, name = sums.columns
    return (
        add_category_to_aggregates(sums, products)
        .groupBy("category", period_name)
        .agg(F.sum(name).alias(name))
    )


def described_facts(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return fact rows with `country` and `category` added and unmatched keys set to null."""
    joined = join_star_dimensions(
        lines,
        customers.select("customer_id", "country"),
        products.select("product_key", "category"),
    )
    return joined.select(
        *lines.columns,
        *(fill_unknown(name).alias(name) for name in ("country", "category"))
    )
