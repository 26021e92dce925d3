"""Job setup helpers for opening layers and creating scratch warehouses and deliveries."""

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from smeltery.jobs.settings import AS_OF, FIRST_LOAD
from smeltery.plans.gold import load_gold
from smeltery.plans.silver import load_silver
from smeltery.schemas import BRONZE_SCHEMAS, EXTRACT_LINES, STAR_TABLES
from smeltery.sources.archive import restore_delivery
from smeltery.sources.extracts import Delivery
from smeltery.sources.scratch import new_scratch_path, create_temp_folder
from smeltery.sources.snapshot import read_snapshot, snapshot_path
from smeltery.warehouse.layers import Layers, open_layers
from smeltery.warehouse.store import Warehouse


def get_layers(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> Layers:
    """Return the layers of a loaded warehouse, or derive them from a snapshot folder."""
    return open_layers(spark, location, as_of, FIRST_LOAD)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_bronze_warehouse(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> Warehouse:
    """Create a scratch warehouse with the given snapshot tables attached as bronze."""
    warehouse = create_empty_warehouse(spark)
    for name in tables:
        warehouse.bronze(name).attach(snapshot_path(folder, name))
    return warehouse


def create_silver_warehouse(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> Warehouse:
    """Create a scratch warehouse with the given snapshot tables loaded into silver."""
    warehouse = create_bronze_warehouse(spark, folder, tables)
    load_silver(warehouse, AS_OF, FIRST_LOAD, tables)
    return warehouse


def create_gold_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse and load a full snapshot through silver into the star schema."""
    warehouse = create_silver_warehouse(spark, folder, tuple(BRONZE_SCHEMAS))
    load_gold(warehouse, STAR_TABLES)
    return warehouse


@contextmanager
def archived_delivery(
    spark: SparkSession, folder: str, tables: Sequence[str] = tuple(BRONZE_SCHEMAS)
) -> Iterator[Delivery]:
    """Restore a snapshot's archived CSV files for the duration of the `with` block."""
    archive = read_snapshot(spark, folder, EXTRACT_LINES)
    with create_temp_folder(spark) as temp_folder:
        yield restore_delivery(archive, f"{temp_folder}/delivery", tables)
