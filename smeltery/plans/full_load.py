"""End-to-end nightly load, from CSV extracts to the star schema."""

import datetime as dt

from smeltery.plans.bronze import DEFAULT_REJECT_LIMIT, load_bronze
from smeltery.plans.gold import load_gold
from smeltery.plans.runner import LoadCounts, refresh_table, run_layer
from smeltery.plans.silver import load_silver
from smeltery.quality.checks import summarize_checks
from smeltery.sources.extracts import Delivery
from smeltery.warehouse.audit import AuditEntry
from smeltery.warehouse.layers import StoredLayers
from smeltery.warehouse.store import Warehouse

QUALITY_REPORT = "quality_report"


def store_quality_report(warehouse: Warehouse, as_of: dt.date) -> list[AuditEntry]:
    """Run all checks on the stored tables and write the summary to `reports/quality_report`."""

    def load_report(name: str) -> LoadCounts:
        report = summarize_checks(StoredLayers(warehouse), as_of)
        return refresh_table(warehouse.table("reports", name, report.schema), report)

    return run_layer(warehouse.audit, "reports", [QUALITY_REPORT], load_report)


def load_warehouse(
    warehouse: Warehouse,
    source: str | Delivery,
    as_of: dt.date,
    loaded_at: dt.datetime,
    reject_limit: int | None = DEFAULT_REJECT_LIMIT,
) -> list[AuditEntry]:
    """Load each layer from the previous layer's stored tables and return all audit entries.

    Failed checks are recorded without stopping the load. A failed table raises `LoadFailedError`.
    """
    warehouse.initialize()
    return [
        *load_bronze(warehouse, source, reject_limit),
        *load_silver(warehouse, as_of, loaded_at),
        *store_quality_report(warehouse, as_of),
        *load_gold(warehouse),
    ]
