"""Run a layer's table loads in order, timing and logging every attempt."""

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame

from smeltery.functions.numbers import null_fields, total
from smeltery.sources.table import StagedWrite, Table
from smeltery.warehouse.audit import (
    FAILED,
    SUCCEEDED,
    LAYER_TOTAL,
    AuditEntry,
    AuditLog,
)
from smeltery.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

_CANCEL_INTERVAL_SECONDS = 1


class LoadCounts(NamedTuple):
    """Written, rejected and null counts for a load. A spike in nulls often signals a source change."""

    rows_written: int = 0
    rows_rejected: int = 0
    null_fields: int = 0


class LoadFailedError(RuntimeError):
    """A load failed at `table`. The original error is the exception's `__cause__`."""

    def __init__(self, layer: str, table: str, cause: Exception):
        super().__init__(f"loading {layer}.{table} failed: {cause}")
        self.layer = layer
        self.table = table


# Callback that publishes a staged write.
PublishFn = Callable[[], LoadCounts]


def stage_refresh(
    table: Table,
    df: DataFrame,
    clustered: bool = False,
    verify: Callable[[StagedWrite], None] | None = None,
    **metrics: Column,
) -> PublishFn:
    """Stage a full table refresh. `verify` receives the staged write with its metrics and may raise."""
    null_count = total(null_fields(table.schema.names))
    staged = table.stage(df, clustered, null_fields=null_count, **metrics)
    if verify:
        verify(staged)

    def publish() -> LoadCounts:
        table.publish(staged)
        return LoadCounts(staged.rows, null_fields=staged.metrics["null_fields"])

    return publish


def refresh_table(table: Table, df: DataFrame) -> LoadCounts:
    """Overwrite a table with `df`."""
    return stage_refresh(table, df)()


def run_layer(
    audit: AuditLog,
    layer: str,
    tables: Sequence[str],
    load_table: Callable[[str], LoadCounts],
) -> list[AuditEntry]:
    """Call `load_table` for each table in a single run and return the run's audit entries.

    The first failure is logged, aborts the run and is raised as `LoadFailedError`.
    """
    return _LayerRun(audit, layer).publish_in_order(
        tables, lambda t: (partial(load_table, t), dt.timedelta())
    )


def run_layer_concurrently(
    warehouse: Warehouse,
    layer: str,
    tables: Sequence[str],
    stage_table: Callable[[str], PublishFn],
) -> list[AuditEntry]:
    """Like `run_layer`, but stage all tables concurrently so that small ones add no extra time.

    Tables are still published in order. The first failure cancels the jobs for later tables, which
    are left unchanged. A table's logged duration excludes time spent waiting for earlier tables.
    """
    sc = warehouse.spark.sparkContext
    job_tag = f"load-{uuid.uuid4().hex}"

    def stage_with_timing(table: str) -> tuple[PublishFn, dt.timedelta]:
        sc.addJobTag(job_tag)
        start = utc_now()
        return stage_table(table), utc_now() - start

    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        futures = {table: pool.submit(stage_with_timing, table) for table in tables}
        try:
            return _LayerRun(warehouse.audit, layer).publish_in_order(
                tables, lambda t: futures[t].result()
            )
        finally:
            while wait(futures.values(), timeout=_CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(job_tag)


def get_unfinished_tables(
    audit: AuditLog, layer: str, tables: Sequence[str]
) -> Sequence[str]:
    """Return the tables left if the layer's last run failed or was killed, or all if it completed."""
    entries = audit.entries(audit.last_run_no(layer))
    completed = any(
        e.table_name == LAYER_TOTAL and e.status == SUCCEEDED for e in entries
    )
    attempts = [entry for entry in entries if entry.table_name in tables]
    if completed or not attempts:
        return tables
    last_index = tables.index(attempts[-1].table_name)
    return (
        tables[last_index + 1 :]
        if attempts[-1].status == SUCCEEDED
        else tables[last_index:]
    )


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, as the warehouse stores it."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


class _LayerRun:
    def __init__(self, audit: AuditLog, layer: str):
        self._audit = audit
        self._layer = layer
        self._number = audit.last_run_no() + 1
        self.entries: list[AuditEntry] = []

    def publish_in_order(
        self,
        tables: Sequence[str],
        get_staged: Callable[[str], tuple[PublishFn, dt.timedelta]],
    ) -> list[AuditEntry]:
        load_counts, layer_start = [], utc_now()
        for table in tables:
            table_start = utc_now()
            try:
                publish, staging_time = get_staged(table)
                table_start = utc_now() - staging_time
                load_counts.append(publish())
            except Exception as error:
                self._record(table, FAILED, table_start, _get_error_details(error))
                self._record(
                    LAYER_TOTAL, FAILED, layer_start, _get_error_details(error)
                )
                raise LoadFailedError(self._layer, table, error) from error
            self._record(table, SUCCEEDED, table_start, load_counts[-1]._asdict())
        totals = LoadCounts(*map(sum, zip(*load_counts)))
        self._record(LAYER_TOTAL, SUCCEEDED, layer_start, totals._asdict())
        return self.entries

    def _record(
        self, name: str, status: str, start: dt.datetime, details: dict
    ) -> None:
        seconds = (utc_now() - start).total_seconds()
        step_no = len(self.entries) + 1
        entry = AuditEntry(
            self._number,
            step_no,
            self._layer,
            name,
            status,
            start.isoformat(),
            seconds,
            **details,
        )
        level = logging.INFO if status == SUCCEEDED else logging.ERROR
        logger.log(
            level,
            "%s.%s %s after %.1f s: %s",
            self._layer,
            name,
            status,
            seconds,
            details,
        )
        self._audit.record(entry)
        self.entries.append(entry)


def _get_error_details(error: Exception) -> dict[str, str | None]:
    is_spark_error = isinstance(error, PySparkException)
    return {
        "error_class": (is_spark_error and error.getCondition())
        or type(error).__name__,
        "sql_state": (
            error.getSqlState() if is_spark_error else getattr(error, "sql_state", None)
        ),
        "error_message": str(error),
    }
