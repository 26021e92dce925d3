"""Reconciliation across source systems, warehouse layers and extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from smeltery.functions.dates import month_start
from smeltery.functions.logic import is_distinct_from
from smeltery.functions.numbers import total
from smeltery.operators.checks import find_orphan_keys
from smeltery.operators.shaping import add_label_columns, union_by_name
from smeltery.operators.versions import compare_snapshots
from smeltery.warehouse import gold, silver


def find_mismatched_customer_numbers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find customer numbers missing or duplicated in any silver input, or with conflicting genders."""
    sources = {
        "crm_rows": customers.select("cst_key", "cst_gndr").toDF(
            "customer_number", "gender"
        ),
        "demographics_rows": demographics.select("cid", "gen").toDF(
            "customer_number", "gender"
        ),
        "location_rows": locations.select("cid").toDF("customer_number"),
    }
    has_female, has_male = (
        count_if(col("gender") == label) > 0 for label in ("Female", "Male")
    )
    counts = (
        union_by_name(
            add_label_columns(df, source=name) for name, df in sources.items()
        )
        .filter(col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(
            *(count_if(col("source") == name).alias(name) for name in sources),
            (has_female & has_male).alias("gender_conflict"),
        )
    )
    has_one_row_per_source = (least(*sources) == 1) & (greatest(*sources) == 1)
    return counts.filter(~has_one_row_per_source | col("gender_conflict"))


def find_unmatched_sales_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find orphan foreign keys in sales for each dimension, with their line counts."""
    dimensions = (
        ("customer", customers, "customer_id"),
        ("product", products, "product_key"),
    )
    return union_by_name(
        find_orphan_keys(lines, dimension, key).select(
            lit(name).alias("dimension"),
            col(key).cast("string").alias("key_value"),
            "line_count",
        )
        for name, dimension, key in dimensions
    )


def reconcile_monthly_totals(
    bronze: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sales totals by order month for bronze, silver and lines matching both dimensions.

    Lines have no join key across layers, so the raw amount is carried through the cleansing rules.
    """
    cleaned = silver.clean_sales(bronze.withColumn("raw_amount", col("sls_sales")))
    lines = gold.join_star_dimensions(gold.sales_lines(cleaned), customers, products)
    is_matched = col("customer_id").isNotNull() & col("product_key").isNotNull()
    return lines.groupBy(month_start("order_date").alias("order_month")).agg(
        count("*").alias("line_count"),
        total("raw_amount").alias("bronze_amount"),
        total("sales_amount").alias("silver_amount"),
        count_if(is_distinct_from(col("sales_amount"), col("raw_amount"))).alias(
            "repaired_lines"
        ),
        count_if(is_matched).alias("matched_lines"),
        total(when(is_matched, col("sales_amount"))).alias("matched_amount"),
    )


def diff_customer_extracts(old_extract: DataFrame, new_extract: DataFrame) -> DataFrame:
    """Clean two raw extracts and return the customers that differ between them."""
    old = silver.clean_customers(old_extract)
    new = silver.clean_customers(new_extract)
    diff = compare_snapshots(old, new, "cst_id", silver.CUSTOMER_ATTRIBUTE_COLUMNS)
    return diff.filter(col("change_type") != "unchanged").select(
        "cst_id",
        "change_type",
        array_join("changed_columns", ",").alias("changed_columns"),
    )
