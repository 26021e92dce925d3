"""Product reports: sales rankings, ABC classification, margins and rolling revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    unix_date,
    when,
)

from smeltery.functions.logic import all_of
from smeltery.functions.numbers import safe_ratio, total
from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.joins import join_dimension
from smeltery.operators.ranking import add_dense_ranks, add_running_totals
from smeltery.operators.versions import get_top_n_per_key
from smeltery.reports.common import order_year, revenue, units, add_country
from smeltery.warehouse.gold import join_product_versions


def rank_products(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank products by revenue within each category, including products with no sales.

    Also returns units sold and the number of distinct buyers found in the customer dimension.
    """
    buyers = customers.select("customer_id", col("customer_id").alias("buyer"))
    product_sales = (
        join_dimension(sales, buyers, "customer_id")
        .groupBy("product_key")
        .agg(units(), revenue(), count_distinct("buyer").alias("buyers"))
    )
    product_metrics = (
        products.select("product_key", "product_name", "category")
        .join(product_sales, "product_key", "left")
        .fillna(0, ["units", "revenue", "buyers"])
    )
    ranked = add_dense_ranks(product_metrics, "revenue", "revenue_rank", ["category"])
    return ranked.withColumn("revenue_rank", col("revenue_rank").cast("int"))


def find_best_sellers(
    sales: DataFrame, customers: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by revenue per country and year, excluding unknown products."""
    yearly_sales = (
        add_country(drop_null_keys(sales, ["order_date"]), customers)
        .groupBy("country", order_year(), "product_key")
        .agg(units(), revenue())
        .join(products.select("product_key", "product_name"), "product_key")
    )
    order_by = [desc("revenue"), asc("product_key")]
    return get_top_n_per_key(
        yearly_sales, ["country", "order_year"], order_by, top_n, "position"
    ).select(
        "country",
        "order_year",
        "position",
        "product_key",
        "product_name",
        "units",
        "revenue",
    )


def assign_abc_classes(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each product with positive revenue.

    Products are ranked by descending revenue and classified by the cumulative revenue share of
    the products ranked above them.
    """
    product_revenue = (
        sales.groupBy("product_key")
        .agg(revenue())
        .filter(col("revenue") > 0)
        .join(products, "product_key", "left_semi")
    )
    ranked = add_running_totals(
        product_revenue,
        [desc("revenue"), asc("product_key")],
        {"position": lit(1), "earned": col("revenue")},
    )
    # Use decimals for an exact comparison: doubles lose precision and longs can overflow.
    preceding_revenue = (col("earned") - col("revenue")).cast("decimal(20)")
    total_revenue = col("earned_total").cast("decimal(20)")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_key",
        "revenue",
        "position",
        (col("earned") / col("earned_total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_yearly_margin(sales: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Compute gross margin per product and year from the silver sales and product tables.

    Order lines with a null cost, amount or quantity are counted but excluded from both revenue
    and cost. Sales are aggregated by product and day before the cost lookup.
    """
    amount = col("sls_sales")
    quantity = col("sls_quantity")
    is_complete = all_of([amount.isNotNull(), quantity.isNotNull()])
    keys = ["sls_prd_key", "sls_order_dt"]
    year = F.year("sls_order_dt").alias("order_year")
    daily_sales = (
        drop_null_keys(sales, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("lines"),
            count_if(is_complete).alias("complete_lines"),
            total(when(is_complete, amount)).alias("amount"),
            total(when(is_complete, quantity)).alias("units"),
        )
    )

    def sum_if_has_cost(value: Column) -> Column:
        return total(when(col("prd_cost").isNotNull(), value))

    return (
        join_product_versions(daily_sales, product_versions, hot_keys=[])
        .groupBy(col("sls_prd_key").alias("product_key"), year)
        .agg(
            sum_if_has_cost(col("complete_lines")).alias("costed_lines"),
            (F.sum("lines") - sum_if_has_cost(col("complete_lines"))).alias(
                "uncosted_lines"
            ),
            sum_if_has_cost(col("amount")).alias("revenue"),
            sum_if_has_cost(col("units") * col("prd_cost")).alias("total_cost"),
        )
        .withColumn("margin", col("revenue") - col("total_cost"))
        .withColumn("margin_rate", safe_ratio(col("margin"), col("revenue")))
    )


def compute_rolling_revenue(
    sales: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each product's daily revenue and rolling sums over trailing calendar-day windows.

    Only days with sales produce a row.
    """
    dated_sales = drop_null_keys(sales, ["product_key", "order_date"])
    product_window = Window.partitionBy("product_key").orderBy("day_no")
    rolling_sums = {
        f"revenue_{days}d": F.sum("revenue").over(
            product_window.rangeBetween(1 - days, 0)
        )
        for days in window_days
    }
    return (
        dated_sales.groupBy("product_key", "order_date")
        .agg(revenue())
        .withColumn("day_no", unix_date("order_date"))
        .withColumns(rolling_sums)
        .drop("day_no")
    )
