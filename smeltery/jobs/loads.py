"""Full loads from a snapshot folder into a scratch warehouse. Each job returns what it wrote."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from smeltery import schemas
from smeltery.functions.numbers import null_fields, total
from smeltery.functions.text import UNKNOWN
from smeltery.jobs import workspace
from smeltery.jobs.settings import AS_OF, FIRST_LOAD, SECOND_LOAD, THIRD_LOAD
from smeltery.operators.shaping import (
    add_label_columns,
    create_literal_df,
    union_by_name,
)
from smeltery.plans.bronze import (
    RejectLimitExceededError,
    load_bronze,
    read_quarantined_lines,
)
from smeltery.plans.full_load import load_warehouse
from smeltery.plans.gold import load_gold
from smeltery.plans.review import review_quality
from smeltery.plans.runner import LoadFailedError
from smeltery.plans.silver import load_silver
from smeltery.quality.gate import apply_sales_quality_gate, get_quarantined_sales_table
from smeltery.quality.profiling import count_table_rows
from smeltery.reports.common import revenue
from smeltery.reports.sales import compute_monthly_breakdown
from smeltery.schemas import BIGINT, INT, TEXT, build_schema
from smeltery.sources.scratch import materialize
from smeltery.sources.snapshot import read_snapshot, snapshot_path
from smeltery.warehouse import gold
from smeltery.warehouse.audit import FAILED, SUCCEEDED, LAYER_TOTAL
from smeltery.warehouse.catalog import MONTH_COLUMN
from smeltery.warehouse.store import LAYERS, Warehouse

_ALL_TABLES = tuple(schemas.BRONZE_SCHEMAS)
_ERP_TABLES = (schemas.DEMOGRAPHICS, schemas.LOCATIONS, schemas.CATEGORIES)


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Reinitialize a populated warehouse and list the columns of its twelve empty tables."""
    warehouse = workspace.create_bronze_warehouse(spark, folder, _ALL_TABLES)
    return warehouse.initialize(replace=True).describe()


def warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV extracts through every layer, and report sales by month, country and category."""
    warehouse = workspace.create_empty_warehouse(spark)
    with workspace.archived_delivery(spark, folder) as source:
        load_warehouse(warehouse, source, AS_OF, FIRST_LOAD, reject_limit=None)
    star_tables = (schemas.FACT_SALES, schemas.DIM_CUSTOMERS, schemas.DIM_PRODUCTS)
    return compute_monthly_breakdown(
        *(warehouse.gold(name).read() for name in star_tables)
    )


def warehouse_sql_access(
    spark: SparkSession, folder: str, prefix: str = ""
) -> DataFrame:
    """Register the warehouse tables as SQL views and query them before and after a reload."""
    warehouse = workspace.create_gold_warehouse(spark, folder)
    warehouse.register_views(prefix)
    view_names = [
        f"{layer}.{name}" for layer in LAYERS for name in warehouse.tables(layer)
    ]

    def profile_view(load_no: int, name: str) -> DataFrame:
        rows = spark.table(prefix + name).drop(MONTH_COLUMN)
        null_count = total(null_fields(rows.columns)).alias("null_fields")
        metrics_df = rows.agg(count("*").alias("row_count"), null_count)
        return add_label_columns(metrics_df, load_no=load_no, sql_name=name)

    before_df = materialize(union_by_name(profile_view(1, name) for name in view_names))
    warehouse.bronze(schemas.CUSTOMERS).attach(
        snapshot_path(folder, schemas.NEXT_CUSTOMERS)
    )
    load_silver(warehouse, AS_OF, SECOND_LOAD)
    load_gold(warehouse, schemas.STAR_TABLES)
    return union_by_name([before_df, *(profile_view(2, name) for name in view_names)])


def quality_full_review(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver, run all eleven checks and five profiles, and store the failing rows."""
    return review_quality(
        workspace.create_silver_warehouse(spark, folder, _ALL_TABLES), AS_OF
    )


def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six extracts and report row, reject and null counts per table."""
    attempts_df = _get_table_attempts(_load_extracts(spark, folder, _ALL_TABLES))
    return attempts_df.select(
        "table_name", "load_order", "rows_written", "rows_rejected", "null_fields"
    )


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six extracts and list the quarantined lines with their reject reasons."""
    rejects_df = read_quarantined_lines(_load_extracts(spark, folder, _ALL_TABLES))
    return rejects_df.select("target_table", "line_text", "reason")


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM customer extract into its typed bronze table without cleaning."""
    return (
        _load_extracts(spark, folder, [schemas.CUSTOMERS])
        .bronze(schemas.CUSTOMERS)
        .read()
    )


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM product extract into its typed bronze table without cleaning."""
    return (
        _load_extracts(spark, folder, [schemas.PRODUCTS])
        .bronze(schemas.PRODUCTS)
        .read()
    )


def bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM sales extract into its typed bronze table without cleaning."""
    return _load_extracts(spark, folder, [schemas.SALES]).bronze(schemas.SALES).read()


def bronze_erp(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three ERP extracts and return the union of their bronze tables."""
    warehouse = _load_extracts(spark, folder, _ERP_TABLES)
    return union_by_name(
        add_label_columns(warehouse.bronze(name).read(), table_name=name)
        for name in _ERP_TABLES
    )


def bronze_load_error_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Reload populated bronze tables with the reject limit, and report statuses and row counts."""
    warehouse = workspace.create_empty_warehouse(spark)
    for name in _ALL_TABLES:
        warehouse.bronze(name).overwrite(read_snapshot(spark, folder, name))
    files_over_limit = {SUCCEEDED: 0}
    try:
        with workspace.archived_delivery(spark, folder) as source:
            load_bronze(warehouse, source)
    except LoadFailedError as error:
        if not isinstance(error.__cause__, RejectLimitExceededError):
            raise
        files_over_limit[FAILED] = error.__cause__.files

    statuses = {
        entry.table_name: entry.status for entry in warehouse.audit.entries(run_no=1)
    }
    results = [
        (
            name,
            load_order,
            statuses.get(name, "skipped"),
            files_over_limit.get(statuses.get(name)),
        )
        for load_order, name in enumerate(_ALL_TABLES, start=1)
    ]
    schema = build_schema(
        table_name=TEXT, load_order=INT, status=TEXT, files_over_limit=BIGINT
    )
    row_counts_df = _count_bronze_rows(warehouse, "rows_after")
    return create_literal_df(spark, results, schema).join(row_counts_df, "table_name")


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze once and silver twice, and return the audit log of the three runs."""
    warehouse = _load_extracts(spark, folder, _ALL_TABLES)
    load_silver(warehouse, AS_OF, FIRST_LOAD)
    load_silver(warehouse, AS_OF, FIRST_LOAD)
    return warehouse.audit.read().select(
        "run_no", "table_name", "layer", "status", "rows_written", "rows_rejected"
    )


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six silver tables and report rows read, rows written and null counts per table."""
    warehouse = workspace.create_silver_warehouse(spark, folder, _ALL_TABLES)
    row_counts_df = _count_bronze_rows(warehouse, "rows_read")
    attempts_df = _get_table_attempts(warehouse).join(row_counts_df, "table_name")
    return attempts_df.select(
        "table_name", "load_order", "rows_read", "rows_written", "null_fields"
    )


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load each customer's latest record, with names trimmed and codes mapped to labels."""
    return _load_silver_table(spark, folder, schemas.CUSTOMERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load product versions with split keys, filled costs, line labels and derived end dates."""
    return _load_silver_table(spark, folder, schemas.PRODUCTS)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load sales lines with parsed dates and repaired amounts and prices."""
    return _load_silver_table(spark, folder, schemas.SALES)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Load ERP demographics with CRM-format keys, normalized genders and no future birth dates."""
    return _load_silver_table(spark, folder, schemas.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Load ERP locations with CRM-format keys and normalized country names."""
    return _load_silver_table(spark, folder, schemas.LOCATIONS)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP product categories, adding only the load timestamp."""
    return _load_silver_table(spark, folder, schemas.CATEGORIES)


def silver_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh loaded silver customers twice from the next extract, leaving no stale rows."""
    name = schemas.CUSTOMERS
    warehouse = workspace.create_silver_warehouse(spark, folder, [name])
    warehouse.bronze(name).attach(snapshot_path(folder, schemas.NEXT_CUSTOMERS))
    load_silver(warehouse, AS_OF, SECOND_LOAD, [name])
    load_silver(warehouse, AS_OF, THIRD_LOAD, [name])
    return warehouse.silver(name).read()


def silver_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a silver load failing on missing sales, resume it, and return the load attempts."""
    available_tables = [name for name in _ALL_TABLES if name != schemas.SALES]
    warehouse = workspace.create_bronze_warehouse(spark, folder, available_tables)
    for name in _ALL_TABLES:
        warehouse.silver(name).create()
    with suppress(LoadFailedError):
        load_silver(warehouse, AS_OF, FIRST_LOAD)
    warehouse.bronze(schemas.SALES).attach(snapshot_path(folder, schemas.SALES))
    load_silver(warehouse, AS_OF, FIRST_LOAD, resume=True)
    attempts_df = _get_table_attempts(warehouse)
    has_error = col("error_message").isNotNull().alias("has_error")
    return attempts_df.select(
        "run_no", "table_name", "status", "rows_written", has_error
    )


def sales_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid sales lines and return the quarantined ones with their violations."""
    warehouse = workspace.create_bronze_warehouse(spark, folder, [schemas.SALES])
    apply_sales_quality_gate(warehouse, FIRST_LOAD)
    return get_quarantined_sales_table(warehouse).read()


def gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build and verify the star schema, and report row counts, incomplete rows and revenue."""
    warehouse = workspace.create_gold_warehouse(spark, folder)
    incomplete_conditions = {
        schemas.DIM_CUSTOMERS: col("country") == UNKNOWN,
        schemas.DIM_PRODUCTS: col("category") == UNKNOWN,
        schemas.FACT_SALES: col("customer_id").isNull() | col("product_key").isNull(),
    }

    def summarize_table(name: str) -> DataFrame:
        agg_exprs = [
            count("*").alias("row_count"),
            count_if(incomplete_conditions[name]).alias("incomplete_rows"),
        ]
        if name == schemas.FACT_SALES:
            agg_exprs.append(revenue())
        return add_label_columns(
            warehouse.gold(name).read().agg(*agg_exprs), table_name=name
        )

    return union_by_name(map(summarize_table, schemas.STAR_TABLES))


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension: CRM customers with their ERP demographics and country."""
    customers_df = workspace.get_layers(spark, folder).dim_customers()
    return _write_gold_table(schemas.DIM_CUSTOMERS, customers_df)


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product dimension: each product's current version with its ERP category."""
    products_df = workspace.get_layers(spark, folder).dim_products()
    return _write_gold_table(schemas.DIM_PRODUCTS, products_df)


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table: every cleaned sales line, with foreign keys to both dimensions."""
    layers = workspace.get_layers(spark, folder)
    dim_keys = layers.customer_ids(), layers.product_keys()
    return _write_gold_table(
        schemas.FACT_SALES, gold.fact_sales(layers.silver(schemas.SALES), *dim_keys)
    )


def _load_extracts(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> Warehouse:
    warehouse = workspace.create_empty_warehouse(spark)
    with workspace.archived_delivery(spark, folder, tables) as source:
        load_bronze(warehouse, source, reject_limit=None, tables=tables)
    return warehouse


def _load_silver_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return workspace.create_silver_warehouse(spark, folder, [name]).silver(name).read()


def _get_table_attempts(warehouse: Warehouse) -> DataFrame:
    attempts_df = warehouse.audit.read().filter(col("table_name") != LAYER_TOTAL)
    return attempts_df.withColumnRenamed("step_no", "load_order")


def _count_bronze_rows(warehouse: Warehouse, column: str) -> DataFrame:
    return count_table_rows(
        {name: warehouse.bronze(name).read() for name in _ALL_TABLES}, column
    )


def _write_gold_table(name: str, rows: DataFrame) -> DataFrame:
    table = workspace.create_empty_warehouse(rows.sparkSession).gold(name)
    table.overwrite(rows)
    return table.read()
