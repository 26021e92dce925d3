"""Silver load: fully refresh each cleaned table from its bronze table."""

import datetime as dt
from collections.abc import Sequence

from smeltery.plans.runner import (
    PublishFn,
    run_layer_concurrently,
    stage_refresh,
    get_unfinished_tables,
)
from smeltery.schemas import SALES, SILVER_SCHEMAS
from smeltery.warehouse.audit import AuditEntry
from smeltery.warehouse.silver import build_silver_table
from smeltery.warehouse.store import Warehouse


def load_silver(
    warehouse: Warehouse,
    as_of: dt.date,
    loaded_at: dt.datetime,
    tables: Sequence[str] = tuple(SILVER_SCHEMAS),
    resume: bool = False,
) -> list[AuditEntry]:
    """Overwrite the silver tables in order. Birth dates after `as_of` are treated as invalid.

    The first failure raises `LoadFailedError`, leaving that table and later ones unchanged. With
    `resume`, an interrupted load continues from where it stopped.
    """

    def stage_table(name: str) -> PublishFn:
        table = warehouse.silver(name)
        df = build_silver_table(name, warehouse.bronze(name).read(), as_of, loaded_at)
        # Sales are cleaned row by row, which preserves the source's clustering by month.
        return stage_refresh(
            table, df, clustered=name == SALES and table.is_clustered(df)
        )

    pending = (
        get_unfinished_tables(warehouse.audit, "silver", tables) if resume else tables
    )
    return run_layer_concurrently(warehouse, "silver", pending, stage_table)
