"""Cleansing rules that transform each bronze table into its silver table.

The functions are lazy and preserve extra columns, so raw values can be kept alongside cleaned ones.
"""

import datetime as dt

from pyspark.sql import DataFrame

from smeltery import schemas
from smeltery.operators import cleansing
from smeltery.operators.shaping import conform_to_schema, add_load_timestamp
from smeltery.operators.versions import set_version_end_dates, get_latest_per_key

# Mappings between source system codes or spellings and the standard warehouse labels.
MARITAL_STATUS_BY_CODE = {"M": "Married", "S": "Single"}
GENDER_BY_CODE = {"F": "Female", "M": "Male"}
PRODUCT_LINE_BY_CODE = {
    "M": "Mountain",
    "R": "Road",
    "S": "Other Sales",
    "T": "Touring",
}
GENDER_ALIASES = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY_ALIASES = {"United States": ("US", "USA"), "Germany": ("DE",)}
ERP_CUSTOMER_PREFIX = "NAS"

CUSTOMER_NAME_COLUMNS = ("cst_firstname", "cst_lastname")
CUSTOMER_TIEBREAK_COLUMNS = (
    "cst_key",
    *CUSTOMER_NAME_COLUMNS,
    "cst_marital_status",
    "cst_gndr",
)
CUSTOMER_ATTRIBUTE_COLUMNS = (*CUSTOMER_TIEBREAK_COLUMNS, "cst_create_date")
PRODUCT_TIEBREAK_COLUMNS = ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


def latest_customer_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer, breaking ties on the raw values."""
    non_null_df = cleansing.drop_null_keys(records, ["cst_id"])
    return get_latest_per_key(
        non_null_df, ["cst_id"], "cst_create_date", CUSTOMER_TIEBREAK_COLUMNS
    )


def standardize_customers(records: DataFrame) -> DataFrame:
    """Trim names and decode the marital status and gender codes."""
    return (
        records.transform(cleansing.trim_columns, CUSTOMER_NAME_COLUMNS)
        .transform(cleansing.decode_codes, "cst_marital_status", MARITAL_STATUS_BY_CODE)
        .transform(cleansing.decode_codes, "cst_gndr", GENDER_BY_CODE)
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Deduplicate customers to their latest record and standardize it."""
    return standardize_customers(latest_customer_records(bronze))


def close_product_versions(bronze: DataFrame) -> DataFrame:
    """Recompute the source's unreliable end dates, sequencing versions per full raw key."""
    return set_version_end_dates(
        bronze, ["prd_key"], "prd_start_dt", "prd_end_dt", PRODUCT_TIEBREAK_COLUMNS
    )


def split_product_key(products: DataFrame) -> DataFrame:
    """Split the composite key into `cat_id` and the short key used to join to sales lines."""
    return cleansing.split_composite_key(products, "prd_key", "cat_id")


def standardize_products(products: DataFrame) -> DataFrame:
    """Apply the row-level product cleansing rules."""
    return (
        products.transform(split_product_key)
        .transform(cleansing.fill_defaults, {"prd_cost": 0})
        .transform(cleansing.decode_codes, "prd_line", PRODUCT_LINE_BY_CODE)
        .transform(cleansing.truncate_to_date, ["prd_start_dt"])
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Standardize each product version and end-date it the day before the next one starts."""
    return standardize_products(close_product_versions(bronze))


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Parse integer dates and reconcile the amount and unit price of each sales line."""
    return (
        bronze.transform(cleansing.parse_int_dates, SALES_DATE_COLUMNS)
        .transform(cleansing.reconcile_amount, *SALES_MEASURE_COLUMNS)
        .transform(cleansing.derive_unit_price, *SALES_MEASURE_COLUMNS)
    )


def clean_demographics(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    """Key ERP demographics by CRM customer number and null out birth dates after `as_of`."""
    return (
        bronze.transform(cleansing.strip_key_prefix, "cid", ERP_CUSTOMER_PREFIX)
        .transform(cleansing.null_future_dates, ["bdate"], as_of)
        .transform(
            cleansing.normalize_synonyms, "gen", GENDER_ALIASES, keep_unknown=False
        )
    )


def clean_locations(bronze: DataFrame) -> DataFrame:
    """Key ERP locations by CRM customer number and map country codes to names."""
    keyed_df = cleansing.strip_key_separators(bronze, "cid")
    return cleansing.normalize_synonyms(
        keyed_df, "cntry", COUNTRY_ALIASES, keep_unknown=True
    )


def clean_categories(bronze: DataFrame) -> DataFrame:
    """Return ERP categories unchanged; data quality checks report issues to fix at the source."""
    return bronze


def build_silver_table(
    table_name: str, bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime
) -> DataFrame:
    """Clean a bronze table, add the load timestamp and conform it to the silver schema."""
    clean_fn = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: clean_sales,
        schemas.DEMOGRAPHICS: lambda df: clean_demographics(df, as_of),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: clean_categories,
    }[table_name]
    return conform_to_schema(
        add_load_timestamp(clean_fn(bronze), loaded_at),
        schemas.SILVER_SCHEMAS[table_name],
    )
