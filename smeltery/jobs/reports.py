"""Report jobs on customers, sales and products."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.jobs.settings import AS_OF
from smeltery.jobs.workspace import create_empty_warehouse, get_layers
from smeltery.reports import bundles, customers, estimates, products, sales
from smeltery.warehouse.gold import dim_dates, join_product_versions


def customer_behavior(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Summarize orders, units, revenue and recency per customer."""
    layers = get_layers(spark, location)
    return customers.summarize_purchases(
        layers.sales_lines(), layers.customer_ids(), as_of
    )


def customer_rfm_scores(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        get_layers(spark, location).sales_lines(), as_of
    )


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute retention and revenue over time for each monthly cohort of first-time buyers."""
    return customers.compute_cohort_retention(get_layers(spark, location).sales_lines())


def customer_monthly_flow(spark: SparkSession, location: str) -> DataFrame:
    """Count new, retained, returning and lapsing buyers per month."""
    return customers.compute_monthly_buyer_lifecycle(
        get_layers(spark, location).sales_lines()
    )


def customer_order_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Summarize order intervals and inactive periods for each repeat customer."""
    return customers.compute_order_gaps(get_layers(spark, location).sales_lines())


def sales_by_demographics(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Aggregate customers and revenue by country, gender, marital status and age band."""
    layers = get_layers(spark, location, as_of)
    return customers.compute_demographic_breakdown(
        layers.sales_lines(), layers.dim_customers(), as_of
    )


def sales_trends(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly orders, units and revenue, with running total and month-over-month change."""
    return sales.compute_monthly_trend(get_layers(spark, location).sales_lines())


def sales_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Compare each category's monthly revenue with the same month a year earlier."""
    layers = get_layers(spark, location)
    return sales.compute_year_over_year(layers.sales_lines(), layers.dim_products())


def sales_revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Break down each category's yearly revenue change by price, volume, new and lost products."""
    layers = get_layers(spark, location)
    return sales.compute_revenue_bridge(layers.sales_lines(), layers.dim_products())


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate key sales metrics by year, country and category, with all subtotals."""
    layers = get_layers(spark, location)
    return sales.build_dashboard_cube(
        layers.sales_lines(), layers.dim_customers(), layers.dim_products()
    )


def shipping_performance(spark: SparkSession, location: str) -> DataFrame:
    """Summarize shipping times and late sales lines per country and month."""
    layers = get_layers(spark, location)
    return sales.compute_shipping_times(layers.sales_lines(), layers.dim_customers())


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each product's units, revenue and buyers, and rank it within its category."""
    layers = get_layers(spark, location)
    return products.rank_products(
        layers.sales_lines(), layers.customer_ids(), layers.dim_products()
    )


def top_products_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five products by revenue for each country and year."""
    layers = get_layers(spark, location)
    return products.find_best_sellers(
        layers.sales_lines(), layers.dim_customers(), layers.dim_products()
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    layers = get_layers(spark, location)
    return products.assign_abc_classes(layers.sales_lines(), layers.product_keys())


def gold_dim_dates(spark: SparkSession, location: str) -> DataFrame:
    """Build the date dimension for the years that the sales lines refer to."""
    return dim_dates(get_layers(spark, location).sales_lines())


def gold_sales_product_version(spark: SparkSession, location: str) -> DataFrame:
    """Join each sales line to the product version and cost valid on its order date."""
    layers = get_layers(spark, location)
    columns = (
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
    )
    sales_df = layers.silver(schemas.SALES).select(*columns)
    return join_product_versions(sales_df, layers.silver(schemas.PRODUCTS))


def product_margin(spark: SparkSession, location: str) -> DataFrame:
    """Compute yearly gross margin per product, using the cost valid on each order date."""
    layers = get_layers(spark, location)
    return products.compute_yearly_margin(
        layers.silver(schemas.SALES), layers.silver(schemas.PRODUCTS)
    )


def product_rolling_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily revenue per product, with trailing 7-day and 28-day totals."""
    return products.compute_rolling_revenue(get_layers(spark, location).sales_lines())


def product_pair_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Compute confidence and lift for pairs of products that are bought together."""
    return bundles.compute_pair_affinity(get_layers(spark, location).sales_lines())


def frequent_product_sets(spark: SparkSession, location: str) -> DataFrame:
    """Find frequent itemsets, of any size, among products that are ordered together."""
    return bundles.find_bundle_candidates(get_layers(spark, location).sales_lines())


def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct buyers per category and period from stored monthly sketches."""
    layers = get_layers(spark, location)
    sketches = estimates.build_monthly_buyer_sketches(
        layers.sales_lines(), layers.dim_products()
    )
    sketch_table = create_empty_warehouse(spark).table(
        "reports", "monthly_buyer_sketches", sketches.schema
    )
    sketch_table.overwrite(sketches)
    return estimates.estimate_buyers_per_period(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate order value percentiles for each year."""
    return estimates.estimate_order_value_quantiles(
        get_layers(spark, location).sales_lines()
    )


def approx_heavy_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy-hitter customers and products in raw sales lines, such as catch-all accounts."""
    raw_df = get_layers(spark, location).bronze(schemas.SALES)
    return estimates.find_frequent_values(raw_df, ["sls_cust_id", "sls_prd_key"])
