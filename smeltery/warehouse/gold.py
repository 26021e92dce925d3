"""Gold layer star schema: the customer, product and date dimensions and the sales fact table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    dayofmonth,
    explode,
    expr,
    extract,
    lit,
    month,
    nullif,
    quarter,
    struct,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)

from smeltery.functions.dates import month_start
from smeltery.functions.text import UNKNOWN, fill_unknown
from smeltery.operators.checks import find_orphan_keys
from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.joins import can_broadcast, join_dimension, join_as_of
from smeltery.operators.shaping import union_by_name
from smeltery.operators.skew import HotKeys
from smeltery.operators.versions import get_first_per_key, get_latest_per_key
from smeltery.sources.scratch import materialize

_BUSINESS_NAMES = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_key",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "ship_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}


def combine_erp_records(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Union the two silver ERP tables into `cid`, `bdate`, `gen` and `cntry`, dropping null keys."""
    records = union_by_name(
        [demographics.select("cid", "bdate", "gen"), locations.select("cid", "cntry")]
    )
    return drop_null_keys(records, ["cid"])


def erp_profiles(records: DataFrame) -> DataFrame:
    """Aggregate the output of `combine_erp_records` into one profile per `cid`.

    A profile can be re-aggregated in place of its source records. On conflict, the record with
    the latest birth date supplies the birth date and gender, and the country is the first known
    value in alphabetical order.
    """
    latest_birth_first = struct(col("bdate").isNull(), -unix_date("bdate"), "gen")
    return records.groupBy("cid").agg(
        F.max("bdate").alias("bdate"),
        F.min(when(col("gen").isNotNull(), latest_birth_first))["gen"].alias("gen"),
        F.min(nullif("cntry", lit(UNKNOWN))).alias("cntry"),
    )


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Build the customer dimension: one row per silver customer, enriched from both silver ERP tables."""
    return enrich_customers(
        customers, combine_erp_records(demographics, locations), probe
    )


def enrich_customers(
    customers: DataFrame, erp_df: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Build dimension rows by joining silver customers to their ERP profiles on customer number.

    `erp_df` has the columns returned by `combine_erp_records`. The CRM is the system of record
    for gender. `probe` is a cheaper source of the join keys; see `join_dimension`.
    """
    profiles = erp_profiles(erp_df).withColumnRenamed("cid", "cst_key")
    return join_dimension(customers, profiles, "cst_key", probe=probe).select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("customer_number"),
        col("cst_firstname").alias("first_name"),
        col("cst_lastname").alias("last_name"),
        col("cst_marital_status").alias("marital_status"),
        fill_unknown(coalesce(nullif("cst_gndr", lit(UNKNOWN)), "gen")).alias("gender"),
        col("bdate").alias("birth_date"),
        fill_unknown("cntry").alias("country"),
        col("cst_create_date").alias("create_date"),
    )


def get_current_products(products: DataFrame) -> DataFrame:
    """Return the open version of each `prd_key`, or the latest if several category prefixes have one."""
    open_versions = drop_null_keys(products, ["prd_key"]).filter(
        col("prd_end_dt").isNull()
    )
    tiebreakers = ["prd_id", "cat_id", "prd_nm", "prd_cost", "prd_line"]
    return get_latest_per_key(open_versions, ["prd_key"], "prd_start_dt", tiebreakers)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, from its current version and ERP category."""
    order_by = [asc_nulls_last(column) for column in ("cat", "subcat", "maintenance")]
    category_lookup = get_first_per_key(categories, ["id"], order_by).withColumnRenamed(
        "id", "cat_id"
    )
    return join_dimension(
        get_current_products(products), category_lookup, "cat_id", probe=products
    ).select(
        col("prd_key").alias("product_key"),
        col("prd_id").alias("product_id"),
        col("prd_nm").alias("product_name"),
        col("cat_id").alias("category_id"),
        fill_unknown("cat").alias("category"),
        fill_unknown("subcat").alias("subcategory"),
        fill_unknown("maintenance").alias("maintenance"),
        col("prd_cost").alias("cost"),
        col("prd_line").alias("product_line"),
        col("prd_start_dt").alias("start_date"),
    )


def dim_dates(lines: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day of each year with an order, ship or due date.

    Full years let reports include days without sales, and a mistyped year adds only that year.
    """
    years = array(*map(year, ("order_date", "ship_date", "due_date")))
    distinct_years = lines.select(explode(years).alias("year")).distinct()
    days = explode(expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))"))
    day = col("calendar_date")
    return distinct_years.select(days.alias("calendar_date"), "year").withColumns(
        {
            "quarter": quarter(day),
            "month": month(day),
            "day_of_month": dayofmonth(day),
            "iso_year": extract(lit("yearofweek"), day),
            "iso_week": weekofyear(day),
            "iso_weekday": weekday(day) + 1,
            "is_weekend": weekday(day) >= 5,
        }
    )


def sales_lines(sales: DataFrame) -> DataFrame:
    """Rename silver sales columns to their fact table names, without validating foreign keys."""
    return sales.withColumnsRenamed(_BUSINESS_NAMES)


def join_star_dimensions(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join sales lines to the product and customer dimensions, setting unmatched keys to null.

    Customers are joined last, so a shuffle leaves rows co-located by customer and mostly by order.
    Counts of either then benefit from partial aggregation before their own shuffle.
    """
    result_df = lines
    hot_keys = HotKeys(lines, "customer_id", "product_key")
    for key, dimension in (("product_key", products), ("customer_id", customers)):
        joined_df = join_dimension(
            result_df, dimension.withColumn("_matched", lit(True)), key, probe=hot_keys
        )
        result_df = joined_df.withColumn(key, when(col("_matched"), col(key))).drop(
            "_matched"
        )
    return result_df


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    step: Callable[[DataFrame], DataFrame] = materialize,
    keep_months: bool = False,
) -> DataFrame:
    """Build one fact row per silver sales line, keeping unmatched lines so no revenue is lost.

    If a dimension is too large to broadcast, the orphan keys are materialized by `step` and joined
    instead, so sales are shuffled only if those are also too large. With `keep_months`, input
    clustered by order month stays clustered in either case.
    """
    lines = sales_lines(sales)
    fact_df = lines
    hot_keys = HotKeys(lines, "customer_id", "product_key")
    is_shuffled = False
    for key, dimension in (("customer_id", customers), ("product_key", products)):
        lookup_df = dimension.select(key)
        is_matched = col("_listed").isNotNull()
        if not can_broadcast(lookup_df):
            lookup_df = find_orphan_keys(lines, lookup_df, key, step).select(key)
            is_matched = ~is_matched
            is_shuffled |= not can_broadcast(lookup_df)
        joined_df = join_dimension(
            fact_df, lookup_df.withColumn("_listed", lit(True)), key, probe=hot_keys
        )
        fact_df = joined_df.withColumn(key, when(is_matched, col(key))).drop("_listed")
    if keep_months and is_shuffled:
        fact_df = fact_df.withColumn("_month", month_start("order_date")).hint(
            "rebalance", "_month"
        )
    return fact_df.select(*_BUSINESS_NAMES.values())


def join_product_versions(
    sales: DataFrame, products: DataFrame, hot_keys: Sequence[int] | None = None
) -> DataFrame:
    """Join sales on `sls_prd_key` to the product version and cost valid as of `sls_order_dt`.

    Versions are contiguous and the last is open-ended, so among those valid for at least one day,
    the one that started most recently is in effect.
    """
    has_valid_range = col("prd_end_dt").isNull() | (
        col("prd_end_dt") >= col("prd_start_dt")
    )
    versions = products.filter(has_valid_range).select(
        col("prd_key").alias("sls_prd_key"),
        "prd_id",
        "cat_id",
        "prd_cost",
        "prd_start_dt",
    )
    tiebreakers = [
        asc_nulls_last(column) for column in ("prd_id", "cat_id", "prd_cost")
    ]
    return join_as_of(
        sales,
        versions,
        "sls_prd_key",
        "sls_order_dt",
        "prd_start_dt",
        tiebreakers,
        hot_keys,
    )
