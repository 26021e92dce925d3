"""Warehouse storage layout: tables at `<root>/<area>/<table>`, plus the audit log."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, lit, posexplode
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.operators.shaping import add_label_columns, union_by_name
from smeltery.sources.extracts import REJECT_SCHEMA
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.partitioning import ByHash, ByMonth, Partitioning
from smeltery.sources.table import Table
from smeltery.warehouse.audit import AuditLog
from smeltery.warehouse.catalog import update_view

LAYERS = ("bronze", "silver", "gold")
AREAS = (*LAYERS, "quarantine", "reports", "live", "state")

_PARTITIONING = {
    ("silver", schemas.CUSTOMERS): ByHash("cst_id"),
    ("silver", schemas.SALES): ByMonth("sls_order_dt"),
    ("gold", schemas.DIM_CUSTOMERS): ByHash("customer_id"),
    ("gold", schemas.FACT_SALES): ByMonth("order_date"),
}


class Warehouse:
    """A warehouse stored under `root`. Besides the three medallion layers, it has these areas:

    - `quarantine`: rejected rows and lines, with the rejection reason;
    - `reports`: materialized summaries;
    - `live`: tables maintained by streaming queries;
    - `state`: state persisted between incremental loads.

    Sales are partitioned by order month. Customer tables are stored in hash buckets of about
    `bucket_bytes`, which is the amount of data rewritten to update one customer.
    """

    def __init__(
        self, spark: SparkSession, root: str, bucket_bytes: int = ByHash.bucket_bytes
    ):
        self.spark = spark
        self._bucket_bytes = bucket_bytes
        self.files = FileSystem(spark, str(root))
        self.root = self.files.absolute(str(root))
        self.audit = AuditLog(spark, f"{self.root}/audit")

    def table(
        self,
        area: str,
        name: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return a table in any area. `schema` is not required to read an existing table."""
        partition_spec = partitioning or _PARTITIONING.get((area, name))
        if isinstance(partition_spec, ByHash):
            partition_spec = replace(partition_spec, bucket_bytes=self._bucket_bytes)
        on_commit = partial(self._update_views, area, name) if area in LAYERS else None
        return Table(
            self.spark, f"{self.root}/{area}/{name}", schema, partition_spec, on_commit
        )

    def bronze(self, name: str) -> Table:
        """Return a bronze table: a typed but otherwise unmodified copy of an extract."""
        return self.table("bronze", name, schemas.BRONZE_SCHEMAS[name])

    def silver(self, name: str) -> Table:
        """Return a silver table: the cleaned version of the bronze table of the same name."""
        return self.table("silver", name, schemas.SILVER_SCHEMAS[name])

    def gold(self, name: str) -> Table:
        """Return a gold table from the star schema."""
        return self.table("gold", name, schemas.GOLD_SCHEMAS[name])

    def rejected_lines(self, name: str) -> Table:
        """Return the table of extract lines rejected by a bronze table's latest load."""
        return self.table("quarantine", f"{name}_lines", REJECT_SCHEMA)

    def tables(self, area: str) -> dict[str, Table]:
        """Return the existing tables in an area, keyed by name."""
        names = (
            path.rpartition("/")[2]
            for path in self.files.matches(f"{self.root}/{area}/*")
        )
        return {
            name: table for name in names if (table := self.table(area, name)).exists()
        }

    def initialize(self, replace: bool = False) -> "Warehouse":
        """Create the layers and the empty bronze and silver tables.

        Existing tables are kept unless `replace` is set, which first drops those in all three layers.
        """
        for layer in LAYERS:
            self.files.make_folder(f"{self.root}/{layer}")
            if replace:
                for table in self.tables(layer).values():
                    table.drop()
        for name in schemas.BRONZE_SCHEMAS:
            self.bronze(name).create()
            self.silver(name).create()
        return self

    def register_views(self, prefix: str = "", keep_current: bool = True) -> None:
        """Create a schema per layer and a view per table, such as `silver.crm_cust_info`.

        `prefix` is prepended to the schema names so that several warehouses can share one
        catalog. With `keep_current`, the prefix is persisted, and every subsequent load, merge
        or stream refreshes the table's view in its own session's catalog on commit.
        """
        marker_path = f"{self.root}/views/prefix-{prefix}"
        if keep_current and not self.files.exists(marker_path):
            self.files.create_text(marker_path, prefix)
        for layer in LAYERS:
            for name, table in self.tables(layer).items():
                update_view(table, prefix + layer, name)

    def describe(self) -> DataFrame:
        """Return one row per column of each table in the three layers, with the table's row count."""
        return union_by_name(
            add_label_columns(_describe_table(table), layer=layer, table_name=name)
            for layer in LAYERS
            for name, table in self.tables(layer).items()
        )

    def unused_folders(self) -> list[str]:
        """List data folders that no table references, for cleanup under a retention policy.

        Call this only when no load is running: staged but uncommitted data is listed too.
        """
        tables = [table for area in AREAS for table in self.tables(area).values()]
        referenced = {folder for table in tables for folder in table.folders()}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for folder in self.files.matches(f"{self.root}/{{{','.join(AREAS)}}}/*/data/*"):
            candidates += (
                self.files.matches(f"{folder}/*=*")
                if folder in referenced_parents
                else [folder]
            )
        return [folder for folder in candidates if folder not in referenced]

    def _update_views(self, layer: str, name: str, table: Table) -> None:
        for marker_path in self.files.matches(f"{self.root}/views/prefix-*"):
            update_view(table, self.files.read_text(marker_path) + layer, name)


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    names, types = zip(*df.dtypes)
    columns = posexplode(arrays_zip(lit(list(names)), lit(list(types))))
    return (
        df.agg(count("*").alias("row_count"))
        .select(columns, "row_count")
        .select(col("pos") + 1, "col.*", "row_count")
        .toDF("column_position", "column_name", "data_type", "row_count")
    )
