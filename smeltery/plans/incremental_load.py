"""Incremental load: merge deliveries that arrive between full loads into silver and gold."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from smeltery import schemas
from smeltery.functions.numbers import total
from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.joins import join_dimension
from smeltery.operators.shaping import union_by_name
from smeltery.operators.skew import HotKeys
from smeltery.plans.gold import (
    DIMENSION_KEYS,
    build_dimension,
    make_unique_key_check,
    verify_totals,
)
from smeltery.plans.merges import (
    extend_calendar,
    merge_customers,
    merge_orders,
    merge_products,
)
from smeltery.plans.runner import LoadCounts, run_layer
from smeltery.sources.scratch import short_lived_steps
from smeltery.warehouse import gold, silver
from smeltery.warehouse.audit import AuditEntry
from smeltery.warehouse.layers import StoredLayers
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.upsert import read_by_keys


def apply_deliveries(
    warehouse: Warehouse,
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    loaded_at: dt.datetime,
) -> list[AuditEntry]:
    """Merge a full customer extract, late product versions and late orders, and update gold.

    Gold matches what a full load of the merged data would produce: existing fact rows gain or lose
    their foreign key when their customer or product is added or deleted. Month partitions with no
    added, removed or relinked rows are not rewritten. The audit log records each step's input row
    count. A failed run raises `LoadFailedError` and can be retried with the same deliveries.
    """
    steps = {
        schemas.CUSTOMERS: (
            customers,
            lambda: merge_customers(warehouse, customers, loaded_at),
        ),
        schemas.PRODUCTS: (
            products,
            lambda: merge_products(warehouse, products, loaded_at),
        ),
        schemas.SALES: (orders, lambda: merge_orders(warehouse, orders, loaded_at)),
        schemas.FACT_SALES: (orders, lambda: _update_star_schema(warehouse, orders)),
    }

    def load_table(name: str) -> LoadCounts:
        delivery, run_step = steps[name]
        run_step()
        return LoadCounts(delivery.count())

    return run_layer(warehouse.audit, "incremental", list(steps), load_table)


def _update_star_schema(warehouse: Warehouse, orders: DataFrame) -> None:
    """Update gold, publishing the dimensions last so that a retry still detects the changed keys."""
    layers = StoredLayers(warehouse)
    fact_table = warehouse.gold(schemas.FACT_SALES)
    sales = layers.silver(schemas.SALES)
    late_lines = gold.sales_lines(
        silver.clean_sales(drop_null_keys(orders, ["sls_ord_num"]))
    )
    staged_dims, old_keys, new_keys = {}, {}, {}
    for name, key in DIMENSION_KEYS.items():
        table = warehouse.gold(name)
        staged_dims[name] = table.stage(build_dimension(layers, name))
        make_unique_key_check(table, name)(staged_dims[name])
        old_keys[key] = table.read().select(key)
        new_keys[key] = table.read_folders(staged_dims[name].folders).select(key)

    with short_lived_steps() as materialize_step:
        lines = gold.sales_lines(sales)
        hot_keys = HotKeys(lines, *new_keys)
        relinked = [
            join_dimension(
                lines,
                materialize_step(_key_symmetric_difference(old_keys[key], keys)),
                key,
                "left_semi",
                hot_keys,
            )
            for key, keys in new_keys.items()
        ]
        affected_months = fact_table.partitions_of(
            union_by_name(
                [
                    late_lines,
                    read_by_keys(fact_table, "order_number", late_lines),
                    *relinked,
                ]
            )
        )

    def verify_fact_totals(facts: DataFrame) -> None:
        verify_totals(sales, *facts.agg(count("*"), total("sales_amount")).first())

    with short_lived_steps() as materialize_step:
        affected_sales = warehouse.silver(schemas.SALES).read(affected_months)
        rebuilt_facts = gold.fact_sales(
            affected_sales, *new_keys.values(), materialize_step, keep_months=True
        )
        fact_table.rewrite_partitions(
            affected_months, lambda _: rebuilt_facts, verify_fact_totals, clustered=True
        )
    extend_calendar(warehouse, late_lines)
    for name, staged in staged_dims.items():
        warehouse.gold(name).publish(staged)


def _key_symmetric_difference(old_keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Return the keys present in exactly one input. Keys must be unique within each input."""
    return (
        old_keys.union(new_keys)
        .groupBy(*old_keys.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )
