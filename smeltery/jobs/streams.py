"""Streaming jobs that read files from a snapshot folder. Each job returns its target table."""

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.jobs import workspace
from smeltery.jobs.settings import AS_OF, FIRST_LOAD
from smeltery.sources.snapshot import stream_snapshot
from smeltery.streaming import customers, sales


def stream_sales_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each sales CSV file once as it arrives, through bronze into silver."""
    warehouse = workspace.create_empty_warehouse(spark)
    with workspace.archived_delivery(spark, folder, [schemas.SALES]) as delivery:
        return sales.ingest_extracts(
            warehouse, delivery, clock=lambda: FIRST_LOAD
        ).drain()


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean streamed sales lines, join the stored dimensions and append to the fact table."""
    warehouse = workspace.create_empty_warehouse(spark)
    layers = workspace.get_layers(spark, folder)
    warehouse.gold(schemas.DIM_CUSTOMERS).overwrite(layers.dim_customers())
    warehouse.gold(schemas.DIM_PRODUCTS).overwrite(layers.dim_products())
    raw_lines = stream_snapshot(spark, folder, schemas.SALES)
    return sales.append_facts(warehouse, raw_lines).drain()


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily sales totals, updating earlier days with late-arriving lines."""
    warehouse = workspace.create_empty_warehouse(spark)
    raw_lines = stream_snapshot(spark, folder, schemas.SALES)
    return sales.keep_daily_totals(warehouse, raw_lines).drain()


def stream_distinct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw sales lines, regardless of how late a duplicate arrives."""
    warehouse = workspace.create_empty_warehouse(spark)
    raw_lines = stream_snapshot(spark, folder, schemas.SALES)
    return sales.drop_resent_lines(warehouse, raw_lines).drain()


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of invalid sales lines per order month."""
    warehouse = workspace.create_empty_warehouse(spark)
    raw_lines = stream_snapshot(spark, folder, schemas.SALES)
    return sales.keep_fault_counts(warehouse, raw_lines).drain()


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest CRM records into silver customers, handling out-of-order arrival."""
    warehouse = workspace.create_empty_warehouse(spark)
    records = stream_snapshot(spark, folder, schemas.CUSTOMERS)
    return customers.upsert_latest_customers(
        warehouse, records, clock=lambda: FIRST_LOAD
    ).drain()


def stream_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into the customer dimension from independent CRM and ERP streams."""
    warehouse = workspace.create_empty_warehouse(spark)
    streams = [
        stream_snapshot(spark, folder, name) for name in schemas.CUSTOMER_SOURCES
    ]
    return customers.upsert_customer_dimension(warehouse, *streams, AS_OF).drain()
