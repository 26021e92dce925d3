"""Tests for full-load reruns, failures, restarts and audit logging. Malformed lines are synthetic."""

import datetime as dt

import pytest
from pyspark.sql.functions import lit

from smeltery import schemas
from smeltery.jobs.registry import get_all_jobs
from smeltery.jobs.workspace import create_silver_warehouse
from smeltery.plans.bronze import (
    RejectLimitExceededError,
    load_bronze,
    read_quarantined_lines,
)
from smeltery.plans.full_load import QUALITY_REPORT, load_warehouse
from smeltery.plans.gold import IntegrityError, load_gold
from smeltery.plans.runner import (
    LoadCounts,
    LoadFailedError,
    run_layer,
    run_layer_concurrently,
    stage_refresh,
    get_unfinished_tables,
)
from smeltery.plans.silver import load_silver
from smeltery.warehouse import gold
from smeltery.warehouse.store import LAYERS
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    collect_rows,
    write_delivery,
)

TODAY = dt.date(2025, 1, 1)
NOW = dt.datetime(2025, 1, 1, 3)

CSV_LINES = {
    schemas.CUSTOMERS: ["1,CU1, Ari ,Oz,m,,2024-01-01"],
    schemas.PRODUCTS: ["7,AA-B1-P1,Frame,-4,R,2023-01-01,"],
    schemas.SALES: [
        "SO1,P1,1,20240110,20240111,20240120,,2,15",
        "SO2,P9,9,0,0,20240120,5,1,5",
    ],
    schemas.DEMOGRAPHICS: ["NASCU1,1990-05-05,f"],
    schemas.LOCATIONS: ["CU-1,DE"],
    schemas.CATEGORIES: ["AA_B1,Cycles,Racers,Yes"],
}


def collect_warehouse_rows(warehouse):
    return {
        (layer, name): collect_multiset(table.read())
        for layer in LAYERS
        for name, table in warehouse.tables(layer).items()
    }


def get_load_statuses(warehouse):
    entries = warehouse.audit.entries(warehouse.audit.last_run_no())
    return [(entry.table_name, entry.status) for entry in entries]


def test_full_load_is_idempotent_regardless_of_line_endings(warehouse, tmp_path):
    entries = load_warehouse(
        warehouse, write_delivery(tmp_path / "lf", **CSV_LINES), TODAY, NOW
    )
    initial_rows = collect_warehouse_rows(warehouse)
    customer = (
        1,
        "CU1",
        "Ari",
        "Oz",
        "Married",
        "Female",
        dt.date(1990, 5, 5),
        "Germany",
    )
    assert initial_rows["gold", schemas.DIM_CUSTOMERS] == {
        (*customer, dt.date(2024, 1, 1)): 1
    }
    facts = sorted(
        row[:3] + row[6:] for row in initial_rows["gold", schemas.FACT_SALES]
    )
    assert facts == [("SO1", "P1", 1, 30, 2, 15), ("SO2", None, None, 5, 1, 5)]
    report_df = warehouse.table("reports", QUALITY_REPORT).read()
    assert collect_rows(report_df.filter("not passed"), "check_name") == [
        ("check_product_costs",)
    ]

    audit_rows = collect_multiset(warehouse.audit.read())
    assert audit_rows.total() == len(entries) == 21
    assert all(entry.seconds > 0 for entry in entries)
    load_warehouse(
        warehouse, write_delivery(tmp_path / "crlf", "\r\n", **CSV_LINES), TODAY, NOW
    )
    assert collect_warehouse_rows(warehouse) == initial_rows
    assert (
        collect_multiset(
            warehouse.audit.read().filter("run_no <= 4 and started_at is not null")
        )
        == audit_rows
    )


def test_reject_limit_applies_per_file_and_preserves_existing_rows(warehouse, tmp_path):
    tables = [schemas.CUSTOMERS, schemas.PRODUCTS, schemas.SALES]
    lines_at_limit = CSV_LINES | {
        schemas.PRODUCTS: CSV_LINES[schemas.PRODUCTS] + ["bad"] * 10
    }
    source = write_delivery(tmp_path / "a", **lines_at_limit)
    (tmp_path / "a/source_crm/prd_info_2.csv").write_text("header\n" + "bad\n" * 10)
    assert load_bronze(warehouse, source, tables=tables)[-1].rows_rejected == 20

    with pytest.raises(LoadFailedError, match="b/source_crm/prd_info.csv") as exc_info:
        load_bronze(
            warehouse, write_delivery(tmp_path / "b", crm_prd_info=["worse"] * 11)
        )
    assert isinstance(exc_info.value.__cause__, RejectLimitExceededError)
    assert [warehouse.bronze(name).read().count() for name in tables] == [0, 1, 2]
    assert collect_multiset(read_quarantined_lines(warehouse), "line_text") == {
        ("worse",): 11
    }
    assert get_load_statuses(warehouse) == [
        (schemas.CUSTOMERS, "succeeded"),
        (schemas.PRODUCTS, "failed"),
        ("total", "failed"),
    ]


def test_missing_extract_error_is_recorded_in_audit_log(warehouse, tmp_path):
    with pytest.raises(LoadFailedError):
        load_bronze(warehouse, str(tmp_path / "nothing"))
    entry = warehouse.audit.entries(1)[0]
    assert (entry.error_class, entry.sql_state) == ("PATH_NOT_FOUND", "42K03")
    assert "cust_info" in entry.error_message
    assert entry.rows_written is None


def test_resumed_load_skips_completed_tables(warehouse):
    warehouse.initialize().bronze(schemas.SALES).drop()
    for resume in (False, True):
        with pytest.raises(LoadFailedError):
            load_silver(warehouse, TODAY, NOW, resume=resume)
    folders_before = warehouse.silver(schemas.PRODUCTS).folders()
    warehouse.bronze(schemas.SALES).create()
    load_silver(warehouse, TODAY, NOW, resume=True)
    assert [name for name, _ in get_load_statuses(warehouse)] == [
        *list(schemas.SILVER_SCHEMAS)[2:],
        "total",
    ]
    assert warehouse.silver(schemas.PRODUCTS).folders() == folders_before


def test_interrupted_run_resumes_and_completed_run_starts_over(warehouse):
    def interrupt_on_table_b(table):
        if table == "b":
            raise KeyboardInterrupt
        return LoadCounts(1)

    tables = ["a", "b", "c"]
    assert get_unfinished_tables(warehouse.audit, "silver", tables) == tables
    with pytest.raises(KeyboardInterrupt):
        run_layer(warehouse.audit, "silver", tables, interrupt_on_table_b)
    run_layer(warehouse.audit, "bronze", ["c"], interrupt_on_table_b)
    assert get_unfinished_tables(warehouse.audit, "silver", tables) == ["b", "c"]
    run_layer(warehouse.audit, "silver", ["b", "c"], lambda _: LoadCounts(1))
    assert get_unfinished_tables(warehouse.audit, "silver", tables) == tables


def test_table_failure_cancels_staging_of_later_tables(spark, warehouse):
    table = warehouse.table("silver", "endless", spark.range(0).schema)

    def stage_table(name):
        if name == "broken":
            raise ValueError(name)
        return stage_refresh(
            table, spark.range(0, 10**15, 1, 1).filter("xxhash64(id) = 0")
        )

    with pytest.raises(LoadFailedError, match="broken"):
        run_layer_concurrently(warehouse, "silver", ["broken", "endless"], stage_table)
    assert not table.exists()
    assert get_load_statuses(warehouse) == [("broken", "failed"), ("total", "failed")]


def test_dimension_with_duplicate_key_is_not_published(spark, hostile_data):
    warehouse = create_silver_warehouse(
        spark, hostile_data, list(schemas.SILVER_SCHEMAS)
    )
    customers_table = warehouse.silver(schemas.CUSTOMERS)
    customers_table.append(customers_table.stage(customers_table.read().limit(1)))
    with pytest.raises(LoadFailedError) as exc_info:
        load_gold(warehouse)
    assert isinstance(exc_info.value.__cause__, IntegrityError)
    assert not warehouse.tables("gold")


def test_fact_table_with_revenue_mismatch_is_not_published(
    spark, hostile_data, monkeypatch
):
    warehouse = create_silver_warehouse(
        spark, hostile_data, list(schemas.SILVER_SCHEMAS)
    )
    original_fact_sales = gold.fact_sales
    monkeypatch.setattr(
        gold,
        "fact_sales",
        lambda *inputs: original_fact_sales(*inputs).withColumn("sales_amount", lit(0)),
    )
    with pytest.raises(LoadFailedError, match="revenue"):
        load_gold(warehouse)
    assert not warehouse.gold(schemas.FACT_SALES).exists()


def test_read_only_jobs_run_on_persisted_warehouse(spark, hostile_data):
    warehouse = create_silver_warehouse(
        spark, hostile_data, list(schemas.SILVER_SCHEMAS)
    )
    load_gold(warehouse)
    for name in (
        "quality_report",
        "sales_cube",
        "product_performance",
        "gold_orphan_keys",
    ):
        assert_matches_definition(
            get_all_jobs()[name](spark, warehouse.root), hostile_data, name
        )
