"""Streaming customer loads. Input streams use the bronze table schemas.

Deduplication breaks ties on raw values that are lost during cleaning, so each load keeps the
latest raw record per customer in a state table. A micro-batch reads only the buckets for its keys
and writes only its changes. State is committed last, so a batch replayed before that commit
detects the same changes, and applying them is idempotent.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.operators.cleansing import drop_null_keys
from smeltery.operators.shaping import union_by_name, add_load_timestamp
from smeltery.schemas import BIGINT, CUSTOMERS, DATE, DEMOGRAPHICS, LOCATIONS, TEXT
from smeltery.sources.partitioning import ByHash
from smeltery.sources.scratch import short_lived_steps
from smeltery.sources.table import BatchId, Table
from smeltery.streaming.sinks import ContinuousLoad
from smeltery.warehouse import gold, silver
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.upsert import read_by_keys, upsert_by_key

_ERP_PROFILE_SCHEMA = schemas.build_schema(cid=TEXT, bdate=DATE, gen=TEXT, cntry=TEXT)
_NUMBER_INDEX_SCHEMA = schemas.build_schema(cst_key=TEXT, cst_id=BIGINT)


def upsert_latest_customers(
    warehouse: Warehouse, records: DataFrame, clock: Callable[[], dt.datetime]
) -> ContinuousLoad:
    """Upsert CRM records into silver customers. An older record never replaces a newer one."""
    target_table = warehouse.silver(CUSTOMERS)
    crm_state = _get_latest_records_table(warehouse, "silver")

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        with short_lived_steps() as materialize:
            changes_df = materialize(
                _get_state_changes(crm_state, batch_df, silver.latest_customer_records)
            )
            cleaned_df = add_load_timestamp(
                silver.standardize_customers(changes_df), clock()
            )
            upsert_by_key(target_table, "cst_id", cleaned_df)
            upsert_by_key(crm_state, "cst_id", changes_df)

    return ContinuousLoad(records, target_table, process_batch)


def upsert_customer_dimension(
    warehouse: Warehouse,
    records: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    as_of: dt.date,
) -> ContinuousLoad:
    """Upsert the customer dimension from independent streams of CRM and ERP records.

    State holds one ERP profile per customer number, even for customers not yet seen in the CRM,
    and an index from each number to every ID that has used it. Each batch rebuilds the rows of
    customers whose CRM record or ERP profile changed. The three streams run as one query, so the
    dimension has a single writer.
    """
    dim_table = warehouse.gold(schemas.DIM_CUSTOMERS)
    crm_state = _get_latest_records_table(warehouse, "dimension")
    erp_state = _get_erp_profiles_table(warehouse)
    number_index = _get_number_index_table(warehouse, crm_state)

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        crm_df = _select_source_rows(batch_df, CUSTOMERS)
        erp_df = gold.combine_erp_records(
            silver.clean_demographics(
                _select_source_rows(batch_df, DEMOGRAPHICS), as_of
            ),
            silver.clean_locations(_select_source_rows(batch_df, LOCATIONS)),
        )
        with short_lived_steps() as materialize:
            crm_changes = materialize(
                _get_state_changes(crm_state, crm_df, silver.latest_customer_records)
            )
            erp_changes = materialize(
                _get_state_changes(erp_state, erp_df, gold.erp_profiles)
            )
            customer_ids = read_by_keys(
                number_index, "cst_key", erp_changes.selectExpr("cid as cst_key")
            )
            candidates_df = crm_changes.unionByName(
                read_by_keys(crm_state, "cst_id", customer_ids)
            )
            affected_df = materialize(silver.latest_customer_records(candidates_df))
            existing_profiles = read_by_keys(
                erp_state, "cid", affected_df.selectExpr("cst_key as cid")
            )
            cleaned_df = silver.standardize_customers(affected_df)
            enriched_df = gold.enrich_customers(
                cleaned_df, existing_profiles.unionByName(erp_changes)
            )
            upsert_by_key(
                dim_table,
                "customer_id",
                enriched_df,
                affected_df.selectExpr("cst_id customer_id"),
            )

            _insert_distinct_rows(number_index, _build_number_index(crm_changes))
            upsert_by_key(erp_state, "cid", erp_changes)
            upsert_by_key(crm_state, "cst_id", crm_changes)

    sources = {CUSTOMERS: records, DEMOGRAPHICS: demographics, LOCATIONS: locations}
    combined_df = union_by_name(
        stream.select(struct("*").alias(name)) for name, stream in sources.items()
    )
    return ContinuousLoad(combined_df, dim_table, process_batch)


def _get_state_changes(
    state_table: Table,
    incoming_df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the new or changed state rows, using `deduplicate` to reduce each key to one row."""
    key = state_table.partitioning.column
    existing_df = read_by_keys(state_table, key, drop_null_keys(incoming_df, [key]))
    return (
        deduplicate(incoming_df.unionByName(existing_df))
        .select(*existing_df.columns)
        .subtract(existing_df)
    )


def _insert_distinct_rows(table: Table, df: DataFrame) -> None:
    table.rewrite_partitions(
        table.partitions_of(df), lambda existing_df: existing_df.union(df).distinct()
    )


def _get_latest_records_table(warehouse: Warehouse, prefix: str) -> Table:
    bronze = warehouse.bronze(CUSTOMERS)
    name = f"{prefix}_{CUSTOMERS}"
    return _get_state_table(
        warehouse, name, bronze.schema, silver.latest_customer_records, bronze
    )


def _get_erp_profiles_table(warehouse: Warehouse) -> Table:
    def build_profiles(demographics: DataFrame, locations: DataFrame) -> DataFrame:
        return gold.erp_profiles(gold.combine_erp_records(demographics, locations))

    sources = warehouse.silver(DEMOGRAPHICS), warehouse.silver(LOCATIONS)
    return _get_state_table(
        warehouse,
        "dimension_erp_profiles",
        _ERP_PROFILE_SCHEMA,
        build_profiles,
        *sources,
    )


def _get_number_index_table(warehouse: Warehouse, crm_state: Table) -> Table:
    return _get_state_table(
        warehouse,
        "dimension_numbers",
        _NUMBER_INDEX_SCHEMA,
        _build_number_index,
        crm_state,
    )


def _get_state_table(
    warehouse: Warehouse,
    name: str,
    schema: StructType,
    build_initial_state: Callable,
    *sources: Table,
) -> Table:
    """Return a state table bucketed by its first column, bootstrapped from the last full load if new."""
    table = warehouse.table("state", name, schema, ByHash(schema.names[0]))
    if not table.exists() and all(
        source.exists() and source.folders() for source in sources
    ):
        table.overwrite(build_initial_state(*(source.read() for source in sources)))
    return table.create()


def _build_number_index(records: DataFrame) -> DataFrame:
    return drop_null_keys(records, ["cst_key"]).select(*_NUMBER_INDEX_SCHEMA.names)


def _select_source_rows(batch_df: DataFrame, source_name: str) -> DataFrame:
    return batch_df.filter(col(source_name).isNotNull()).select(f"{source_name}.*")
