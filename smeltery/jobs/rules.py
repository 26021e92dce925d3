"""One job per cleansing rule, showing that rule's effect on the bronze data in isolation.

`cleansing_rule_counts` reports how many rows a rule affects; these jobs report which values, so
that a data steward can follow up in the source system. Unless noted otherwise, a job returns the
distinct `raw_value` and `clean_value` pairs that differ, as strings, each with its `row_count`.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.jobs.settings import AS_OF
from smeltery.jobs.workspace import get_layers
from smeltery.operators import cleansing
from smeltery.operators.versions import get_superseded_rows
from smeltery.quality.rule_effects import find_changed_values, get_value_mappings
from smeltery.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from smeltery.warehouse import silver


def rule_drop_null_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the full customer records that are dropped because their id is null."""
    customers_df = get_layers(spark, location).bronze(CUSTOMERS)
    return cleansing.find_null_key_rows(customers_df, ["cst_id"])


def rule_latest_per_key(spark: SparkSession, location: str) -> DataFrame:
    """Return the full customer records that are superseded by another record with the same id."""
    customers_df = cleansing.drop_null_keys(
        get_layers(spark, location).bronze(CUSTOMERS), ["cst_id"]
    )
    return get_superseded_rows(
        customers_df, ["cst_id"], "cst_create_date", silver.CUSTOMER_TIEBREAK_COLUMNS
    )


def rule_trim_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return customer names that have leading or trailing spaces trimmed."""
    raw_df = get_layers(spark, location).bronze(CUSTOMERS)
    columns = silver.CUSTOMER_NAME_COLUMNS
    return find_changed_values(
        raw_df, columns, lambda df: cleansing.trim_columns(df, columns)
    )


def rule_decode_codes(spark: SparkSession, location: str) -> DataFrame:
    """Return the label that each product line code maps to."""
    raw_df = get_layers(spark, location).bronze(PRODUCTS)
    code_labels = silver.PRODUCT_LINE_BY_CODE
    return find_changed_values(
        raw_df,
        ["prd_line"],
        lambda df: cleansing.decode_codes(df, "prd_line", code_labels),
    )


def rule_normalize_synonyms(spark: SparkSession, location: str) -> DataFrame:
    """Map each country spelling to its normalized name; unchanged values may still need a rule."""
    raw_df = get_layers(spark, location).bronze(LOCATIONS)
    return get_value_mappings(raw_df, ["cntry"], silver.clean_locations)


def rule_split_composite_key(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct composite product key with its category id and short key."""
    keys_df = get_layers(spark, location).bronze(PRODUCTS).select("prd_key").distinct()
    split_df = silver.split_product_key(keys_df.withColumn("full_key", col("prd_key")))
    return split_df.select("full_key", "cat_id", "prd_key")


def rule_fill_defaults(spark: SparkSession, location: str) -> DataFrame:
    """Return missing product costs and the default that fills them."""
    raw_df = get_layers(spark, location).bronze(PRODUCTS)
    return find_changed_values(raw_df, ["prd_cost"], silver.standardize_products)


def rule_truncate_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Return product version start timestamps that change when truncated to a date."""
    raw_df = get_layers(spark, location).bronze(PRODUCTS)
    return find_changed_values(raw_df, ["prd_start_dt"], silver.standardize_products)


def rule_close_validity(spark: SparkSession, location: str) -> DataFrame:
    """Return product version end dates that change when validity intervals are closed."""
    raw_df = get_layers(spark, location).bronze(PRODUCTS)
    return find_changed_values(raw_df, ["prd_end_dt"], silver.close_product_versions)


def rule_parse_int_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return the parsed date, or null, for each integer in the three sales date columns."""
    raw_df = get_layers(spark, location).bronze(SALES)
    return find_changed_values(raw_df, silver.SALES_DATE_COLUMNS, silver.clean_sales)


def rule_derive_unit_price(spark: SparkSession, location: str) -> DataFrame:
    """Return missing, zero and negative prices with the derived prices that replace them."""
    raw_df = get_layers(spark, location).bronze(SALES)
    return find_changed_values(raw_df, ["sls_price"], silver.clean_sales)


def rule_reconcile_amount(spark: SparkSession, location: str) -> DataFrame:
    """Return sales amounts that are recomputed or discarded."""
    raw_df = get_layers(spark, location).bronze(SALES)
    return find_changed_values(raw_df, ["sls_sales"], silver.clean_sales)


def rule_strip_key_prefix(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP demographics ids that have their prefix stripped."""
    raw_df = get_layers(spark, location).bronze(DEMOGRAPHICS)
    return find_changed_values(
        raw_df, ["cid"], lambda df: silver.clean_demographics(df, AS_OF)
    )


def rule_strip_key_separators(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP location ids that have hyphens stripped."""
    raw_df = get_layers(spark, location).bronze(LOCATIONS)
    return find_changed_values(raw_df, ["cid"], silver.clean_locations)


def rule_null_future_dates(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return birth dates that are set to null because they are in the future."""
    raw_df = get_layers(spark, location).bronze(DEMOGRAPHICS)
    return find_changed_values(
        raw_df, ["bdate"], lambda df: silver.clean_demographics(df, as_of)
    )
