"""Data-quality jobs. `check_` jobs pass if they return no rows; `profile_` jobs list values."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.jobs.settings import AS_OF
from smeltery.jobs.workspace import get_layers
from smeltery.operators.checks import find_key_violations, get_distinct_values
from smeltery.operators.shaping import add_label_columns, union_by_name
from smeltery.quality import identity, key_repairs, reconciliation, sales_faults
from smeltery.quality.checks import summarize_checks, build_warehouse_checks
from smeltery.quality.profiling import profile_columns
from smeltery.quality.rule_effects import count_rule_effects


def quality_report(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Run all eleven checks and return the violation count for each."""
    return summarize_checks(get_layers(spark, location, as_of), as_of)


def check_customer_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find null or duplicate customer ids in bronze and silver. Only bronze should have any."""
    layers = get_layers(spark, location)
    return union_by_name(
        add_label_columns(
            find_key_violations(read(schemas.CUSTOMERS), ["cst_id"]), layer=layer
        )
        for layer, read in (("bronze", layers.bronze), ("silver", layers.silver))
    )


def check_customer_key_spaces(spark: SparkSession, location: str) -> DataFrame:
    """Find untrimmed customer numbers, which fail to join to the ERP tables."""
    return _run_check(spark, location, "check_customer_key_spaces")


def check_product_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find null or duplicate product version ids."""
    return _run_check(spark, location, "check_product_keys")


def check_product_name_spaces(spark: SparkSession, location: str) -> DataFrame:
    """Find untrimmed product names."""
    return _run_check(spark, location, "check_product_name_spaces")


def check_product_costs(spark: SparkSession, location: str) -> DataFrame:
    """Find null or negative product costs."""
    return _run_check(spark, location, "check_product_costs")


def check_product_date_order(spark: SparkSession, location: str) -> DataFrame:
    """Find product versions that end before they start, due to being superseded the same day."""
    return _run_check(spark, location, "check_product_date_order")


def check_raw_due_dates(spark: SparkSession, location: str) -> DataFrame:
    """Find raw due dates that are zero, malformed or out of range."""
    return _run_check(spark, location, "check_raw_due_dates")


def check_sales_date_order(spark: SparkSession, location: str) -> DataFrame:
    """Find sales lines whose order date is after the ship date or due date."""
    return _run_check(spark, location, "check_sales_date_order")


def check_sales_measures(spark: SparkSession, location: str) -> DataFrame:
    """Find combinations of amount, quantity and price that are still invalid after cleaning."""
    return _run_check(spark, location, "check_sales_measures")


def check_birth_dates(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find out-of-range birth dates."""
    return _run_check(spark, location, "check_birth_dates", as_of)


def check_category_spaces(spark: SparkSession, location: str) -> DataFrame:
    """Find category rows with untrimmed string fields."""
    return _run_check(spark, location, "check_category_spaces")


def profile_marital_status(spark: SparkSession, location: str) -> DataFrame:
    """List the distinct marital statuses in silver."""
    return get_distinct_values(
        _read_silver(spark, location, schemas.CUSTOMERS), "cst_marital_status"
    )


def profile_product_lines(spark: SparkSession, location: str) -> DataFrame:
    """List the distinct product lines in silver."""
    return get_distinct_values(
        _read_silver(spark, location, schemas.PRODUCTS), "prd_line"
    )


def profile_genders(spark: SparkSession, location: str) -> DataFrame:
    """List the distinct ERP genders in silver."""
    return get_distinct_values(
        _read_silver(spark, location, schemas.DEMOGRAPHICS), "gen"
    )


def profile_countries(spark: SparkSession, location: str) -> DataFrame:
    """List the distinct countries in silver, sorted to help spot unmapped spellings."""
    return get_distinct_values(
        _read_silver(spark, location, schemas.LOCATIONS), "cntry", sort=True
    )


def profile_maintenance(spark: SparkSession, location: str) -> DataFrame:
    """List the distinct category maintenance flags in silver."""
    return get_distinct_values(
        _read_silver(spark, location, schemas.CATEGORIES), "maintenance"
    )


def bronze_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every bronze column for nulls, distinct values, padding and carriage returns."""
    layers = get_layers(spark, location)
    return profile_columns(
        {name: layers.bronze(name) for name in schemas.BRONZE_SCHEMAS}
    )


def cleansing_rule_counts(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Count the rows that each cleansing rule drops, repairs or cannot decode."""
    return count_rule_effects(get_layers(spark, location), as_of)


def gold_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find customer ids and product keys on sales lines with no matching dimension row."""
    layers = get_layers(spark, location)
    return reconciliation.find_unmatched_sales_keys(
        layers.sales_lines(), *layers.listed_keys()
    )


def sales_layer_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile monthly sales across layers, showing the impact of repairs and unmatched keys."""
    layers = get_layers(spark, location)
    return reconciliation.reconcile_monthly_totals(
        layers.bronze(schemas.SALES), layers.customer_ids(), layers.product_keys()
    )


def crm_erp_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Find customer numbers that are missing, duplicated or conflicting between CRM and ERP."""
    layers = get_layers(spark, location)
    return reconciliation.find_mismatched_customer_numbers(
        *map(layers.silver, schemas.CUSTOMER_SOURCES)
    )


def product_key_repairs(spark: SparkSession, location: str) -> DataFrame:
    """Find unmatched sales product keys that differ from a known key in case or punctuation."""
    layers = get_layers(spark, location)
    return key_repairs.find_misspelled_product_keys(
        layers.sales_lines(), layers.product_keys()
    )


def customer_number_repairs(spark: SparkSession, location: str) -> DataFrame:
    """Find customer numbers that differ from their ERP key only in case, punctuation or prefix."""
    layers = get_layers(spark, location)
    return key_repairs.find_misspelled_customer_numbers(
        *map(layers.silver, schemas.CUSTOMER_SOURCES)
    )


def sales_order_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Find orders with duplicate lines, or with conflicting customers or order dates."""
    return sales_faults.find_inconsistent_orders(
        _read_silver(spark, location, schemas.SALES)
    )


def sales_price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Find sales lines priced above three times, or below a third of, their product's median."""
    return sales_faults.find_price_outliers(
        _read_silver(spark, location, schemas.SALES)
    )


def customer_match_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of likely duplicate customers, using fuzzy matching on last name."""
    return identity.find_likely_duplicates(get_layers(spark, location).dim_customers())


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customer ids into identities by shared customer number, or name and birth date."""
    return identity.resolve_identities(get_layers(spark, location).dim_customers())


def _run_check(
    spark: SparkSession, location: str, name: str, as_of: dt.date = AS_OF
) -> DataFrame:
    return build_warehouse_checks(as_of)[name].run(get_layers(spark, location, as_of))


def _read_silver(spark: SparkSession, location: str, table: str) -> DataFrame:
    return get_layers(spark, location).silver(table)
