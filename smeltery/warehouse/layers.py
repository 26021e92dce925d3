"""Read access to the bronze, silver and gold layers, whether stored or derived from a raw snapshot."""

import datetime as dt
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery import schemas
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.snapshot import read_snapshot
from smeltery.warehouse import gold
from smeltery.warehouse.silver import build_silver_table, split_product_key
from smeltery.warehouse.store import Warehouse


class Layers(ABC):
    """Read interface for the tables used by quality checks, reports and models."""

    @abstractmethod
    def bronze(self, name: str) -> DataFrame:
        """Return a raw table from the bronze layer."""

    @abstractmethod
    def silver(self, name: str) -> DataFrame:
        """Return a cleaned table from the silver layer."""

    @abstractmethod
    def dim_customers(self) -> DataFrame:
        """Return the customer dimension."""

    @abstractmethod
    def dim_products(self) -> DataFrame:
        """Return the product dimension."""

    def customer_ids(self) -> DataFrame:
        """Return the keys of the customer dimension."""
        return self.dim_customers().select("customer_id")

    def product_keys(self) -> DataFrame:
        """Return the keys of the product dimension."""
        return self.dim_products().select("product_key")

    def listed_keys(self) -> tuple[DataFrame, DataFrame]:
        """Return the customer IDs and product keys, which may contain duplicates."""
        return self.customer_ids(), self.product_keys()

    def sales_lines(self) -> DataFrame:
        """Return cleaned sales with business column names. Unlike the fact table, this keeps orphan keys."""
        return gold.sales_lines(self.silver(schemas.SALES))


class StoredLayers(Layers):
    """Layers read from the tables of a loaded warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def bronze(self, name: str) -> DataFrame:
        return self._warehouse.bronze(name).read()

    def silver(self, name: str) -> DataFrame:
        return self._warehouse.silver(name).read()

    def dim_customers(self) -> DataFrame:
        return self._warehouse.gold(schemas.DIM_CUSTOMERS).read()

    def dim_products(self) -> DataFrame:
        return self._warehouse.gold(schemas.DIM_PRODUCTS).read()


class SnapshotLayers(Layers):
    """Layers computed lazily from a snapshot folder, matching a load's output without writing it."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of: dt.date, loaded_at: dt.datetime
    ):
        self._spark = spark
        self._folder = folder
        self._as_of = as_of
        self._loaded_at = loaded_at

    def bronze(self, name: str) -> DataFrame:
        return read_snapshot(self._spark, self._folder, name)

    def silver(self, name: str) -> DataFrame:
        return build_silver_table(name, self.bronze(name), self._as_of, self._loaded_at)

    def dim_customers(self) -> DataFrame:
        sources = map(self.silver, schemas.CUSTOMER_SOURCES)
        return gold.dim_customers(*sources, probe=self.bronze(schemas.CUSTOMERS))

    def dim_products(self) -> DataFrame:
        return gold.dim_products(
            self.silver(schemas.PRODUCTS), self.silver(schemas.CATEGORIES)
        )

    def customer_ids(self) -> DataFrame:
        return self._listed_ids().distinct()

    def product_keys(self) -> DataFrame:
        return self._listed_product_keys().distinct()

    def listed_keys(self) -> tuple[DataFrame, DataFrame]:
        return self._listed_ids(), self._listed_product_keys()

    def _listed_ids(self) -> DataFrame:
        """Read customer IDs directly from bronze.

        Every raw ID gets a dimension row, so there is no need to build the dimension.
        """
        return (
            self.bronze(schemas.CUSTOMERS)
            .select(col("cst_id").alias("customer_id"))
            .dropna()
        )

    def _listed_product_keys(self) -> DataFrame:
        """Derive product keys directly from bronze.

        Every unprefixed key has an open version, so there is no need to compute validity dates.
        """
        products = split_product_key(self.bronze(schemas.PRODUCTS))
        return products.select(col("prd_key").alias("product_key")).dropna()


def open_layers(
    spark: SparkSession, location: str, as_of: dt.date, loaded_at: dt.datetime
) -> Layers:
    """Open the layers at `location`, which is either a warehouse root or a snapshot folder."""
    if FileSystem(spark, str(location)).exists(f"{location}/bronze"):
        return StoredLayers(Warehouse(spark, location))
    return SnapshotLayers(spark, location, as_of, loaded_at)
