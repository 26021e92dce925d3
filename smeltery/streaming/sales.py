"""Streaming sales loads. `raw_lines` is a streaming DataFrame with the bronze sales schema."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from smeltery.operators.shaping import add_load_timestamp
from smeltery.plans.bronze import stage_lines
from smeltery.quality.gate import flag_sales, count_monthly_violations
from smeltery.reports.common import described_facts, line_count, revenue, units
from smeltery.schemas import (
    BRONZE_SCHEMAS,
    FACT_SALES,
    GOLD_SCHEMAS,
    SALES,
    TEXT,
    build_schema,
)
from smeltery.sources.arrivals import arriving_files
from smeltery.sources.extracts import Delivery, parse_lines, read_lines
from smeltery.sources.table import BatchId
from smeltery.streaming.sinks import (
    LARGE_STATE_CONF,
    ContinuousLoad,
    sync_aggregate_to_table,
)
from smeltery.warehouse.gold import sales_lines
from smeltery.warehouse.layers import StoredLayers
from smeltery.warehouse.silver import clean_sales
from smeltery.warehouse.store import Warehouse

_ENRICHED_FACT_SCHEMA = StructType(
    [*GOLD_SCHEMAS[FACT_SALES], *build_schema(country=TEXT, category=TEXT)]
)
# While a task deduplicates rows, they use roughly 30 times their Parquet size in memory.
_MERGED_BYTES_PER_TASK = 16 * 2**20


def ingest_extracts(
    warehouse: Warehouse,
    delivery: Delivery,
    clock: Callable[[], dt.datetime],
    **options: object
) -> ContinuousLoad:
    """Append each new sales file to bronze and silver exactly once, quarantining invalid lines.

    `clock` supplies each batch's load time. `options` are source options, e.g. `maxFilesPerTrigger`.
    """
    bronze = warehouse.bronze(SALES).create()
    silver = warehouse.silver(SALES)
    quarantine = warehouse.rejected_lines(SALES).create()

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        accepted, rejected = stage_lines(
            warehouse, SALES, parse_lines(batch_df, bronze.schema)
        )
        quarantine.append(rejected, batch_id)
        bronze.append(accepted, batch_id)
        cleaned_df = add_load_timestamp(
            clean_sales(bronze.read_folders(accepted.folders)), clock()
        )
        silver.append(silver.stage(cleaned_df), batch_id)

    stream_df = read_lines(
        warehouse.spark, delivery.path(SALES), partial(arriving_files, **options)
    )
    return ContinuousLoad(stream_df, silver, process_batch)


def append_facts(warehouse: Warehouse, raw_lines: DataFrame) -> ContinuousLoad:
    """Append cleaned sales lines to `live/fact_sales`, joined to the dimensions at processing time."""
    table = warehouse.table("live", FACT_SALES, _ENRICHED_FACT_SCHEMA)
    layers = StoredLayers(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        lines = sales_lines(clean_sales(batch_df))
        facts = described_facts(lines, layers.dim_customers(), layers.dim_products())
        table.append(table.stage(facts), batch_id)

    return ContinuousLoad(raw_lines, table, process_batch)


def keep_daily_totals(warehouse: Warehouse, raw_lines: DataFrame) -> ContinuousLoad:
    """Maintain daily totals in `live/daily_sales`, with one state row per calendar day."""
    lines = sales_lines(clean_sales(raw_lines))
    totals = lines.groupBy("order_date").agg(line_count(), units(), revenue())
    return sync_aggregate_to_table(
        totals, warehouse.table("live", "daily_sales", totals.schema)
    )


def keep_fault_counts(warehouse: Warehouse, raw_lines: DataFrame) -> ContinuousLoad:
    """Maintain violation counts in `live/fault_counts`, with one state row per calendar month."""
    counts = count_monthly_violations(flag_sales(raw_lines))
    return sync_aggregate_to_table(
        counts, warehouse.table("live", "fault_counts", counts.schema)
    )


def drop_resent_lines(warehouse: Warehouse, raw_lines: DataFrame) -> ContinuousLoad:
    """Deduplicate sales lines, appending the first occurrence of each to `live/distinct_sales`.

    Every distinct line stays in on-disk state indefinitely. Unlike `dropDuplicates`, aggregation
    combines duplicates before the shuffle, so a heavily repeated line does not cause skew. This
    holds each task's distinct lines in memory, so a backlog is split into many small tasks.
    """
    table = warehouse.table("live", "distinct_sales", BRONZE_SCHEMAS[SALES])
    new_lines = (
        raw_lines.withColumn("batch_time", current_timestamp())
        .groupBy(*raw_lines.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first_seen = last_seen")
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(table.stage(batch_df), batch_id)

    return ContinuousLoad(
        new_lines,
        table,
        process_batch,
        "update",
        LARGE_STATE_CONF,
        _MERGED_BYTES_PER_TASK,
    )
