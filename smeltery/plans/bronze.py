"""Bronze load: ingest CSV extracts into typed tables and quarantine malformed lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, when

from smeltery.functions.numbers import null_fields, total
from smeltery.operators.shaping import add_label_columns, union_by_name
from smeltery.plans.runner import (
    LoadCounts,
    PublishFn,
    run_layer_concurrently,
    get_unfinished_tables,
)
from smeltery.schemas import BRONZE_SCHEMAS
from smeltery.sources.extracts import Delivery, read_extract
from smeltery.sources.table import StagedWrite, stage_split
from smeltery.warehouse.audit import AuditEntry
from smeltery.warehouse.store import Warehouse

DEFAULT_REJECT_LIMIT = 10


class RejectLimitExceededError(ValueError):
    """One or more files have too many rejected lines for the extract to be trusted."""

    sql_state = "22000"

    def __init__(self, file_count: int, limit: int, worst_file: str):
        super().__init__(
            f"{file_count} file(s) have more than {limit} rejected lines; most: {worst_file}"
        )
        self.files = file_count


def load_bronze(
    warehouse: Warehouse,
    source: str | Delivery,
    reject_limit: int | None = DEFAULT_REJECT_LIMIT,
    tables: Sequence[str] = tuple(BRONZE_SCHEMAS),
    resume: bool = False,
) -> list[AuditEntry]:
    """Overwrite the bronze tables, in order, with the extracts in the `source` folder.

    A table fails if its extract is missing or any of its files has more than `reject_limit`
    rejected lines (None disables the limit). The load then raises `LoadFailedError`; that table and
    later ones are left unchanged, and the rejected lines can be inspected in quarantine. With
    `resume`, an interrupted load continues from where it stopped.
    """
    delivery = source if isinstance(source, Delivery) else Delivery(str(source))

    def stage_table(name: str) -> PublishFn:
        lines = read_extract(warehouse.spark, delivery.path(name), BRONZE_SCHEMAS[name])
        return partial(publish, name, *stage_lines(warehouse, name, lines))

    def publish(name: str, accepted: StagedWrite, rejected: StagedWrite) -> LoadCounts:
        quarantine = warehouse.rejected_lines(name)
        quarantine.publish(rejected)
        if reject_limit is not None and rejected.rows > reject_limit:
            _enforce_reject_limit(quarantine.read(), reject_limit)
        warehouse.bronze(name).publish(accepted)
        return LoadCounts(accepted.rows, rejected.rows, accepted.metrics["null_fields"])

    pending = (
        get_unfinished_tables(warehouse.audit, "bronze", tables) if resume else tables
    )
    return run_layer_concurrently(warehouse, "bronze", pending, stage_table)


def stage_lines(
    warehouse: Warehouse, name: str, lines: DataFrame
) -> tuple[StagedWrite, StagedWrite]:
    """Stage an extract's accepted rows and its rejected lines, parsing each line once."""
    is_rejected = col("reason").isNotNull()
    null_count = total(when(~is_rejected, null_fields(BRONZE_SCHEMAS[name].names)))
    return stage_split(
        lines, is_rejected, warehouse.bronze(name).new_folder(), null_fields=null_count
    )


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return the lines rejected by the bronze load, with their table, file and reason."""
    tables = {name: warehouse.rejected_lines(name) for name in BRONZE_SCHEMAS}
    return union_by_name(
        add_label_columns(
            table.read() if table.exists() else table.read_folders([]),
            target_table=name,
        )
        for name, table in tables.items()
    )


def _enforce_reject_limit(rejected_lines: DataFrame, limit: int) -> None:
    files_over_limit = (
        rejected_lines.groupBy("source_file").count().filter(col("count") > limit)
    )
    file_count, worst_file = files_over_limit.agg(
        count("*"), max_by("source_file", "count")
    ).first()
    if file_count:
        raise RejectLimitExceededError(file_count, limit, worst_file)
