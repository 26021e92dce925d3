"""Gold load: build the star schema from silver and publish each table once it is verified."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from smeltery import schemas
from smeltery.functions.numbers import total
from smeltery.operators.checks import find_key_violations
from smeltery.plans.runner import PublishFn, run_layer_concurrently, stage_refresh
from smeltery.sources.scratch import short_lived_steps
from smeltery.sources.table import StagedWrite, Table
from smeltery.warehouse import gold
from smeltery.warehouse.audit import AuditEntry
from smeltery.warehouse.layers import Layers, StoredLayers
from smeltery.warehouse.store import Warehouse

DIMENSION_KEYS = {
    schemas.DIM_CUSTOMERS: "customer_id",
    schemas.DIM_PRODUCTS: "product_key",
}


class IntegrityError(ValueError):
    """A newly built gold table violates an integrity constraint of the star schema."""

    sql_state = "23000"


def load_gold(
    warehouse: Warehouse, tables: Sequence[str] = tuple(schemas.GOLD_SCHEMAS)
) -> list[AuditEntry]:
    """Overwrite the customer and product dimensions, the fact table, and then the date dimension.

    Dimension keys must be unique, and the fact table must match silver's row count and revenue. A
    table that fails validation is not published, and the load raises `LoadFailedError`.
    """
    layers = StoredLayers(warehouse)

    def stage_table(name: str) -> PublishFn:
        table = warehouse.gold(name)
        if name == schemas.FACT_SALES:
            # Defer staging the fact table until the dimensions have been published.
            return lambda: _stage_fact_sales(layers, table)()
        if name == schemas.DIM_DATES:
            return stage_refresh(table, gold.dim_dates(layers.sales_lines()))
        return stage_refresh(
            table,
            build_dimension(layers, name),
            verify=make_unique_key_check(table, name),
        )

    return run_layer_concurrently(warehouse, "gold", tables, stage_table)


def build_dimension(layers: Layers, name: str) -> DataFrame:
    """Build the customer or product dimension from the silver tables."""
    if name == schemas.DIM_CUSTOMERS:
        return gold.dim_customers(*map(layers.silver, schemas.CUSTOMER_SOURCES))
    return gold.dim_products(
        layers.silver(schemas.PRODUCTS), layers.silver(schemas.CATEGORIES)
    )


def make_unique_key_check(table: Table, name: str) -> Callable[[StagedWrite], None]:
    """Return a check that raises unless every staged dimension row has a unique key."""
    key = DIMENSION_KEYS[name]

    def verify_unique_key(staged: StagedWrite) -> None:
        if violation := find_key_violations(
            table.read_folders(staged.folders), [key]
        ).first():
            raise IntegrityError(
                f"{key} {violation[key]!r} is on {violation.row_count} row(s)"
            )

    return verify_unique_key


def verify_totals(sales: DataFrame, row_count: int, revenue: int) -> None:
    """Raise `IntegrityError` unless `row_count` and `revenue` reconcile with silver sales."""
    expected = tuple(sales.agg(count("*"), total("sls_sales")).first())
    if (row_count, revenue) != expected:
        raise IntegrityError(
            f"lines and revenue are {row_count, revenue}, but {expected} in silver"
        )


def _stage_fact_sales(layers: Layers, table: Table) -> PublishFn:
    sales = layers.silver(schemas.SALES)
    dim_keys = (layers.customer_ids(), layers.product_keys())
    with short_lived_steps() as materialize_step:
        return stage_refresh(
            table,
            gold.fact_sales(sales, *dim_keys, materialize_step, keep_months=True),
            clustered=True,
            verify=lambda staged: verify_totals(
                sales, staged.rows, staged.metrics["revenue"]
            ),
            revenue=total("sales_amount"),
        )
