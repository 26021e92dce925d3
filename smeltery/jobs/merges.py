"""Incremental loads into a scratch warehouse, from a snapshot that includes the later batches."""

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.functions.text import fill_unknown
from smeltery.jobs import workspace
from smeltery.jobs.settings import SECOND_LOAD
from smeltery.operators.joins import join_dimension
from smeltery.operators.skew import HotKeys
from smeltery.plans.incremental_load import apply_deliveries
from smeltery.plans.merges import (
    merge_customers,
    merge_facts,
    merge_orders,
    merge_products,
)
from smeltery.plans.surrogate_keys import assign_customer_keys, get_customer_keys_table
from smeltery.quality.reconciliation import diff_customer_extracts
from smeltery.sources.snapshot import read_snapshot


def customer_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the customers the next extract would insert, delete or update, without writing."""
    current_df = read_snapshot(spark, folder, schemas.CUSTOMERS)
    return diff_customer_extracts(
        current_df, read_snapshot(spark, folder, schemas.NEXT_CUSTOMERS)
    )


def merge_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the next full extract into silver customers; only changed rows get a new load time."""
    warehouse = workspace.create_silver_warehouse(spark, folder, [schemas.CUSTOMERS])
    merge_customers(
        warehouse, read_snapshot(spark, folder, schemas.NEXT_CUSTOMERS), SECOND_LOAD
    )
    return warehouse.silver(schemas.CUSTOMERS).read()


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late and corrected versions into silver products and recompute validity periods."""
    warehouse = workspace.create_silver_warehouse(spark, folder, [schemas.PRODUCTS])
    merge_products(
        warehouse, read_snapshot(spark, folder, schemas.LATE_PRODUCTS), SECOND_LOAD
    )
    return warehouse.silver(schemas.PRODUCTS).read().drop(schemas.LOAD_TIME_COLUMN)


def merge_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late and corrected orders into silver, rewriting only affected month partitions."""
    warehouse = workspace.create_silver_warehouse(spark, folder, [schemas.SALES])
    merge_orders(
        warehouse, read_snapshot(spark, folder, schemas.LATE_SALES), SECOND_LOAD
    )
    return warehouse.silver(schemas.SALES).read()


def merge_late_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late and corrected orders into the fact table; other rows keep their foreign keys."""
    warehouse = workspace.create_gold_warehouse(spark, folder)
    merge_facts(warehouse, read_snapshot(spark, folder, schemas.LATE_SALES))
    return warehouse.gold(schemas.FACT_SALES).read()


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all three incremental batches to the star schema, updating affected foreign keys."""
    warehouse = workspace.create_gold_warehouse(spark, folder)
    tables = (schemas.NEXT_CUSTOMERS, schemas.LATE_PRODUCTS, schemas.LATE_SALES)
    apply_deliveries(
        warehouse, *(read_snapshot(spark, folder, t) for t in tables), SECOND_LOAD
    )
    customers, products, facts = (
        warehouse.gold(name).read() for name in schemas.STAR_TABLES
    )
    hot_keys = HotKeys(facts, "customer_id", "product_key")
    with_customers_df = join_dimension(facts, customers, "customer_id", probe=hot_keys)
    enriched_df = join_dimension(
        with_customers_df, products, "product_key", probe=hot_keys
    )
    attribute_cols = (
        fill_unknown(name).alias(name) for name in ("country", "gender", "category")
    )
    return enriched_df.select(*facts.columns, *attribute_cols, "cost")


def gold_customer_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign stable, gapless surrogate keys to customers in the current, then the next extract."""
    warehouse = workspace.create_empty_warehouse(spark)
    for load_no, extract in enumerate(
        (schemas.CUSTOMERS, schemas.NEXT_CUSTOMERS), start=1
    ):
        assign_customer_keys(warehouse, read_snapshot(spark, folder, extract), load_no)
    return get_customer_keys_table(warehouse).read()
