"""Idempotent incremental merges. Each is safe to interrupt and rerun with the same delivery."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

from smeltery import schemas
from smeltery.operators.cleansing import drop_null_keys, find_null_key_rows
from smeltery.operators.shaping import add_load_timestamp
from smeltery.operators.versions import compare_snapshots
from smeltery.sources.scratch import materialize, release_materialized
from smeltery.sources.table import BatchId
from smeltery.warehouse import gold, silver
from smeltery.warehouse.layers import StoredLayers
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.upsert import upsert_by_key


def merge_customers(
    warehouse: Warehouse, extract: DataFrame, loaded_at: dt.datetime
) -> None:
    """Sync silver customers with a full raw extract by applying inserts, updates and deletes.

    Unlike with a full refresh, each customer's load timestamp reflects their last change, and
    unchanged buckets are not rewritten.
    """
    table = warehouse.silver(schemas.CUSTOMERS)
    diff = compare_snapshots(
        table.read(),
        silver.clean_customers(extract),
        "cst_id",
        silver.CUSTOMER_ATTRIBUTE_COLUMNS,
    )
    changes = materialize(
        diff.filter("change_type != 'unchanged'").select("cst_id", "new")
    )
    upserts = changes.filter(col("new").isNotNull()).select("new.*")
    upsert_by_key(table, "cst_id", add_load_timestamp(upserts, loaded_at), changes)
    release_materialized(changes)


def merge_orders(
    warehouse: Warehouse, delivery: DataFrame, loaded_at: dt.datetime
) -> None:
    """Upsert late-arriving raw order lines into silver sales, replacing whole orders.

    Only month partitions that lose or gain a line are rewritten. Lines with a null order number
    cannot be matched to stored rows, so they go to `quarantine/late_crm_sales_details`.
    """
    valid_lines = _quarantine_null_keys(
        warehouse, schemas.SALES, delivery, "sls_ord_num"
    )
    cleaned = add_load_timestamp(silver.clean_sales(valid_lines), loaded_at)
    upsert_by_key(warehouse.silver(schemas.SALES), "sls_ord_num", cleaned)


def merge_facts(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Upsert late orders into the fact table without a rebuild, as `merge_orders` does for silver."""
    layers = StoredLayers(warehouse)
    sales = silver.clean_sales(drop_null_keys(delivery, ["sls_ord_num"]))
    facts = materialize(
        gold.fact_sales(sales, layers.customer_ids(), layers.product_keys())
    )
    upsert_by_key(warehouse.gold(schemas.FACT_SALES), "order_number", facts)
    extend_calendar(warehouse, facts)
    release_materialized(facts)


def extend_calendar(warehouse: Warehouse, facts: DataFrame) -> None:
    """Extend the date dimension, if it exists, to cover the years in `facts`."""
    date_dim = warehouse.gold(schemas.DIM_DATES)
    if date_dim.exists():
        date_dim.overwrite(
            date_dim.read().unionByName(gold.dim_dates(facts)).distinct()
        )


def merge_products(
    warehouse: Warehouse, delivery: DataFrame, loaded_at: dt.datetime
) -> None:
    """Upsert late-arriving raw product versions by id and recompute the validity periods.

    Silver does not retain the start times needed to order versions, so the delivery is merged into
    bronze, which is then cleaned once at the cost of one join more than a plain read. Versions with
    a null id go to `quarantine/late_crm_prd_info`.
    """
    bronze_table = warehouse.bronze(schemas.PRODUCTS)
    silver_table = warehouse.silver(schemas.PRODUCTS)
    versions = _quarantine_null_keys(warehouse, schemas.PRODUCTS, delivery, "prd_id")
    upsert_by_key(bronze_table, "prd_id", versions)
    silver_table.overwrite(
        add_load_timestamp(silver.clean_products(bronze_table.read()), loaded_at)
    )


def _quarantine_null_keys(
    warehouse: Warehouse, name: str, df: DataFrame, key: str
) -> DataFrame:
    """Append rows with a null key to the quarantine table and return the remaining rows.

    The batch is identified by its checksum, so replaying a delivery does not append duplicates.
    """
    quarantine = warehouse.table(
        "quarantine", f"late_{name}", schemas.BRONZE_SCHEMAS[name]
    ).create()
    checksum = F.sum(
        xxhash64(to_json(struct(*quarantine.schema.names))).cast("decimal(20)")
    )
    staged = quarantine.stage(find_null_key_rows(df, [key]), checksum=checksum)
    quarantine.append(staged, BatchId(f"delivery {staged.metrics['checksum']}", 0))
    return drop_null_keys(df, [key])
