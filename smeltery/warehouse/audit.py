"""Persistent audit log for loads.

Each entry is written to its own small JSON file, so logging needs no Spark job, still works
after a cluster failure, and cannot modify earlier entries.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.shaping import create_literal_df
from smeltery.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, build_schema
from smeltery.sources.filesystem import FileSystem

SUCCEEDED, FAILED = "succeeded", "failed"
LAYER_TOTAL = "total"

AUDIT_SCHEMA = build_schema(
    run_no=INT,
    step_no=INT,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    started_at=TIMESTAMP,
    seconds=DOUBLE,
    rows_written=BIGINT,
    rows_rejected=BIGINT,
    null_fields=BIGINT,
    error_class=TEXT,
    sql_state=TEXT,
    error_message=TEXT,
)


@dataclass(frozen=True)
class AuditEntry:
    """One load attempt for a table, or for a layer if `table_name` is 'total'. Times are in UTC."""

    run_no: int
    step_no: int
    layer: str
    table_name: str
    status: str
    started_at: str
    seconds: float
    rows_written: int | None = None
    rows_rejected: int | None = None
    null_fields: int | None = None
    error_class: str | None = None
    sql_state: str | None = None
    error_message: str | None = None


class AuditLog:
    """An append-only audit log stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark, folder)

    def record(self, entry: AuditEntry) -> None:
        """Append an entry."""
        filename = f"{entry.run_no:09d}-{entry.step_no:03d}-{entry.layer}.json"
        self._files.create_text(f"{self._folder}/{filename}", json.dumps(asdict(entry)))

    def read(self) -> DataFrame:
        """Return the entries of all runs as a DataFrame."""
        if not self._files.exists(self._folder):
            return create_literal_df(self._spark, [], AUDIT_SCHEMA)
        return self._spark.read.schema(AUDIT_SCHEMA).json(self._folder)

    def last_run_no(self, layer: str = "*") -> int:
        """Return the latest run number for `layer` (any layer by default), or 0 if there is none."""
        path = self._files.last_match(f"{self._folder}/*-{layer}.json")
        return self._entry(path).run_no if path else 0

    def entries(self, run_no: int) -> list[AuditEntry]:
        """Return the entries of one run in step order."""
        paths = self._files.matches(f"{self._folder}/{run_no:09d}-*.json")
        return [self._entry(path) for path in paths]

    def _entry(self, path: str) -> AuditEntry:
        return AuditEntry(**json.loads(self._files.read_text(path)))
