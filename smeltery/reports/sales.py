"""Sales reports: trends, breakdowns by country and category, and shipping times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, expr, lag, lit, when

from smeltery.functions.dates import month_index
from smeltery.functions.numbers import safe_ratio, total
from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.cubes import cube_with_distinct_counts
from smeltery.reports.common import (
    add_category_to_aggregates,
    described_facts,
    line_count,
    order_month,
    order_year,
    orders,
    revenue,
    sum_by_category,
    units,
    add_country,
)
from smeltery.sources.scratch import materialize, short_lived_steps


def compute_monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly orders, units, revenue, running revenue and month-over-month change."""
    dated_sales = drop_null_keys(sales, ["order_date"])
    monthly_sales = dated_sales.groupBy(order_month()).agg(orders(), units(), revenue())
    # There is only one row per calendar month, so an unpartitioned window is safe at any scale.
    month_window = Window.orderBy("order_month")
    return monthly_sales.withColumns(
        {
            "running_revenue": F.sum("revenue").over(month_window),
            "revenue_change": col("revenue") - lag("revenue").over(month_window),
        }
    )


def compute_monthly_breakdown(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate line count, orders, units and revenue by month, country and category.

    No order lines are dropped.
    """
    return (
        described_facts(sales, customers, products)
        .groupBy(order_month(), "country", "category")
        .agg(line_count(), orders(), units(), revenue())
    )


def compute_year_over_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth per category."""
    dated_sales = drop_null_keys(sales, ["order_date"])
    monthly_sales = sum_by_category(dated_sales, products, order_month(), revenue())
    ytd_window = Window.partitionBy("category", F.year("order_month")).orderBy(
        "order_month"
    )
    month_window = Window.partitionBy("category").orderBy(month_index("order_month"))
    prior_revenue = col("prior_year_revenue")
    return monthly_sales.withColumns(
        {
            "year_to_date_revenue": F.sum("revenue").over(ytd_window),
            "prior_year_revenue": F.sum("revenue").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    ).withColumn("growth", safe_ratio(col("revenue") - prior_revenue, prior_revenue))


def compute_revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Break down each category's year-over-year revenue change into a price-volume bridge.

    Products sold in only one of the two years count as gained or lost. For products with positive
    units in both, current-year units at the prior-year average price form the baseline that splits
    the change into volume and price effects. The change for all other products goes to
    `other_effect`, so the components reconcile exactly. Consecutive years are compared only when
    both have sales.
    """
    dated_sales = drop_null_keys(sales, ["order_date"])
    yearly_sales = materialize(
        dated_sales.groupBy("product_key", order_year()).agg(units(), revenue())
    )
    # Safe to collect: one value per calendar year, regardless of sales volume.
    years = {year for (year,) in yearly_sales.select("order_year").distinct().collect()}
    year = col("order_year")
    is_prior = col("is_prior")
    year_pairs = (
        yearly_sales.withColumn("is_prior", explode(lit([False, True])))
        .withColumn("order_year", year + is_prior.cast("int"))
        .filter(year.isin([y for y in years if y - 1 in years]))
        .groupBy("product_key", "order_year")
        .agg(
            *(F.max(when(~is_prior, col(c))).alias(c) for c in ("units", "revenue")),
            *(
                F.max(when(is_prior, col(c))).alias(f"prior_{c}")
                for c in ("units", "revenue")
            ),
        )
    )
    prior_revenue = col("prior_revenue")
    current_revenue = col("revenue")
    revenue_at_prior_price = expr(
        "units::decimal(19) * prior_revenue::decimal(19) div prior_units"
    )
    baseline = when(
        (col("units") > 0) & (col("prior_units") > 0), revenue_at_prior_price
    )
    components = {
        "prior_revenue": prior_revenue,
        "gained_revenue": when(prior_revenue.isNull(), current_revenue),
        "lost_revenue": when(current_revenue.isNull(), prior_revenue),
        "volume_effect": baseline - prior_revenue,
        "price_effect": current_revenue - baseline,
        "other_effect": when(baseline.isNull(), current_revenue - prior_revenue),
        "revenue": current_revenue,
    }
    return (
        add_category_to_aggregates(year_pairs, products)
        .groupBy("category", "order_year")
        .agg(*(total(component).alias(name) for name, component in components.items()))
    )


def build_dashboard_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of sales metrics by year, country and category, including all totals.

    `total_level` is a bitmask of the rolled-up dimensions: year (4), country (2) and category (1).
    """
    measures = {
        "line_count": lit(1),
        "units": col("quantity"),
        "revenue": col("sales_amount"),
    }
    with short_lived_steps() as materialize_temp:
        # Materialize the two-column lookups so broadcast decisions use their actual size rather
        # than the size of their source tables.
        countries = materialize_temp(customers.select("customer_id", "country"))
        categories = materialize_temp(products.select("product_key", "category"))
        cube = cube_with_distinct_counts(
            described_facts(sales, countries, categories).select("*", order_year()),
            dimensions=["order_year", "country", "category"],
            sums=measures,
            distinct={"orders": "order_number", "buyers": "customer_id"},
            level="total_level",
        )
    return cube.select(
        *("total_level", "order_year", "country", "category"),
        *("line_count", "orders", "buyers", "units", "revenue"),
        safe_ratio(col("revenue"), col("orders")).alias("revenue_per_order"),
    )


def compute_shipping_times(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute mean and exact p90 days to ship, and late order lines, per country and month."""
    shipped = sales.filter(col("ship_date") >= col("order_date"))
    histogram = (
        add_country(shipped, customers)
        .groupBy(
            "country", order_month(), datediff("ship_date", "order_date").alias("days")
        )
        .agg(line_count(), count_if(col("ship_date") > col("due_date")).alias("late"))
    )
    window = Window.partitionBy("country", "order_month")
    total_lines = F.sum("line_count")
    reaches_p90 = (
        total_lines.over(window.orderBy("days")) * 10 >= total_lines.over(window) * 9
    )
    return (
        histogram.withColumn("covers_most", reaches_p90)
        .groupBy("country", "order_month")
        .agg(
            total_lines.alias("shipped_lines"),
            (F.sum(col("days") * col("line_count")) / total_lines).alias("mean_days"),
            F.min(when(col("covers_most"), col("days"))).alias("p90_days"),
            F.sum("late").alias("late_lines"),
            (F.sum("late") / total_lines).alias("late_share"),
        )
    )
