"""Gapless customer surrogate keys that are stable across reloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from smeltery.operators.ranking import add_row_numbers
from smeltery.schemas import BIGINT, BOOLEAN, INT, build_schema
from smeltery.sources.table import Table
from smeltery.warehouse.store import Warehouse

_SCHEMA = build_schema(
    customer_id=BIGINT, customer_key=BIGINT, first_load=INT, is_active=BOOLEAN
)


def get_customer_keys_table(warehouse: Warehouse) -> Table:
    """Return the table mapping every known customer id to its key, first load and active flag."""
    return warehouse.table("state", "customer_keys", _SCHEMA)


def assign_customer_keys(
    warehouse: Warehouse, extract: DataFrame, load_no: int
) -> None:
    """Assign the next surrogate keys, in id order, to new ids in a full customer extract.

    Customers missing from the extract keep their key and become inactive.
    """
    table = get_customer_keys_table(warehouse).create()
    existing_keys = table.read().drop("is_active")
    customer_ids = (
        extract.select(col("cst_id").alias("customer_id")).dropna().distinct()
    )
    active_ids = customer_ids.withColumn("is_active", lit(True))
    new_keys = add_row_numbers(
        active_ids.join(existing_keys, "customer_id", "left_anti"),
        [col("customer_id")],
        "customer_key",
        first=existing_keys.count() + 1,
    )
    updated_keys = existing_keys.join(active_ids, "customer_id", "left").fillna(
        {"is_active": False}
    )
    table.overwrite(
        updated_keys.unionByName(new_keys.withColumn("first_load", lit(load_no)))
    )
