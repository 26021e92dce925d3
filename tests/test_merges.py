"""Check that merges are idempotent and safe to retry after a failure at any commit."""

import itertools

import pytest

from smeltery import schemas
from smeltery.jobs.settings import AS_OF, FIRST_LOAD, SECOND_LOAD, THIRD_LOAD
from smeltery.jobs.workspace import create_silver_warehouse
from smeltery.plans.full_load import load_warehouse
from smeltery.plans.incremental_load import apply_deliveries
from smeltery.plans.merges import (
    merge_customers,
    merge_facts,
    merge_orders,
    merge_products,
)
from smeltery.plans.runner import LoadFailedError
from smeltery.plans.surrogate_keys import assign_customer_keys, get_customer_keys_table
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.snapshot import read_snapshot
from smeltery.warehouse.store import Warehouse
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    make_df,
    collect_rows,
    make_sales_row,
    write_delivery,
    write_snapshot,
)

MERGES = {
    "merge_customer_snapshot": (
        merge_customers,
        schemas.CUSTOMERS,
        schemas.NEXT_CUSTOMERS,
    ),
    "merge_product_versions": (merge_products, schemas.PRODUCTS, schemas.LATE_PRODUCTS),
    "merge_late_orders": (merge_orders, schemas.SALES, schemas.LATE_SALES),
}


@pytest.mark.parametrize("name", MERGES)
def test_merge_recovers_from_failure_before_each_commit(
    spark, hostile_data, monkeypatch, name
):
    merge_fn, target_table, source_table = MERGES[name]
    warehouse = create_silver_warehouse(spark, hostile_data, [target_table])
    batch_df = read_snapshot(spark, hostile_data, source_table)
    original_create_text = FileSystem.create_text

    def try_merge(max_commits):
        commit_counter = itertools.count()

        def fail_after_max_commits(*args):
            if next(commit_counter) >= max_commits:
                raise ConnectionError
            original_create_text(*args)

        monkeypatch.setattr(FileSystem, "create_text", fail_after_max_commits)
        try:
            merge_fn(warehouse, batch_df, SECOND_LOAD)
        except ConnectionError:
            return False
        return True

    required_commits = next(
        max_commits for max_commits in itertools.count() if try_merge(max_commits)
    )
    assert required_commits > 0
    assert try_merge(required_commits)
    merged_df = warehouse.silver(target_table).read()
    if target_table == schemas.PRODUCTS:
        merged_df = merged_df.drop(schemas.LOAD_TIME_COLUMN)
    assert_matches_definition(merged_df, hostile_data, name)


def test_merging_unchanged_customers_preserves_load_timestamps(spark, hostile_data):
    warehouse = create_silver_warehouse(spark, hostile_data, [schemas.CUSTOMERS])
    extract_df = read_snapshot(spark, hostile_data, schemas.NEXT_CUSTOMERS)
    merge_customers(warehouse, extract_df, SECOND_LOAD)
    expected = collect_multiset(warehouse.silver(schemas.CUSTOMERS).read())
    merge_customers(warehouse, extract_df, THIRD_LOAD)
    assert collect_multiset(warehouse.silver(schemas.CUSTOMERS).read()) == expected


def test_merge_orders_skips_unaffected_partitions_and_quarantines_rows_once(
    spark, tmp_path
):
    existing_rows = [
        make_sales_row("moved", day=20240110),
        make_sales_row("stays", day=20240210),
        make_sales_row(None, day=0),
    ]
    folder = write_snapshot(tmp_path, crm_sales_details=existing_rows)
    warehouse = create_silver_warehouse(spark, folder, [schemas.SALES])
    table = warehouse.silver(schemas.SALES)
    folders_before = table.folders()

    first_batch = [
        make_sales_row("moved", day=20240310),
        make_sales_row(None, "A"),
        make_sales_row(None, "A"),
    ]
    for batch in (first_batch, first_batch, [make_sales_row(None, "B")]):
        merge_orders(
            warehouse,
            make_df(spark, schemas.BRONZE_SCHEMAS[schemas.SALES], batch),
            SECOND_LOAD,
        )

    folders_after = table.folders()
    assert {
        folders_after[folder] for folder in folders_before.keys() & folders_after.keys()
    } == {"202402", "none"}
    assert sorted(folders_after.values()) == ["202402", "202403", "none"]
    quarantine_df = warehouse.table("quarantine", f"late_{schemas.SALES}").read()
    assert collect_multiset(quarantine_df, "sls_prd_key") == {("A",): 2, ("B",): 1}


@pytest.fixture
def four_months(warehouse, tmp_path):
    """Return a fully loaded warehouse where customer N has one order in month N, for N = 1 to 4."""
    source = write_delivery(
        tmp_path / "source",
        crm_cust_info=["1,CU1,,,,,", "2,CU2,,,,,", "4,CU4,,,,,"],
        crm_sales_details=[f"SO{n},P1,{n},20240{n}10,0,0,10,1,10" for n in range(1, 5)],
    )
    load_warehouse(warehouse, source, AS_OF, FIRST_LOAD)
    return warehouse


def get_unchanged_months(table, folders_before):
    return sorted(
        month for folder, month in table.folders().items() if folder in folders_before
    )


def test_first_merge_after_load_skips_unaffected_partitions_and_is_visible_in_sql(
    spark, four_months
):
    tables = four_months.silver(schemas.SALES), four_months.gold(schemas.FACT_SALES)
    folders_before = [table.folders() for table in tables]
    four_months.register_views("late_")
    reopened_warehouse = Warehouse(spark, four_months.root)
    late_orders_df = make_df(
        spark,
        schemas.BRONZE_SCHEMAS[schemas.SALES],
        [make_sales_row("SO2", day=20250220)],
    )
    merge_orders(reopened_warehouse, late_orders_df, SECOND_LOAD)
    merge_facts(reopened_warehouse, late_orders_df)
    for table, folders in zip(tables, folders_before):
        assert get_unchanged_months(table, folders) == ["202401", "202403", "202404"]

    single_month_df = spark.sql(
        "select order_number from late_gold.fact_sales where order_month = 202502"
    )
    assert collect_rows(single_month_df) == [("SO2",)]
    scan = single_month_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert spark.table("late_silver.crm_sales_details").count() == 4
    assert collect_multiset(spark.table("late_gold.dim_dates"), "year") == {
        (2024,): 366,
        (2025,): 365,
    }


def test_incremental_load_updates_existing_fact_foreign_keys_on_retry(
    spark, four_months, monkeypatch
):
    fact_table = four_months.gold(schemas.FACT_SALES)
    folders_before = fact_table.folders()
    original_create_text = FileSystem.create_text
    batch_dfs = [
        make_df(
            spark,
            schemas.BRONZE_SCHEMAS[schemas.CUSTOMERS],
            [(n, *[None] * 6) for n in (1, 3, 4)],
        ),
        make_df(spark, schemas.BRONZE_SCHEMAS[schemas.PRODUCTS], []),
        make_df(
            spark,
            schemas.BRONZE_SCHEMAS[schemas.SALES],
            [make_sales_row("SO4", customer=4, day=20240510)],
        ),
    ]

    def fail_on_fact_commit(fs, path, text):
        if path.startswith(fact_table.path):
            raise ConnectionError
        original_create_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(LoadFailedError):
        patch.setattr(FileSystem, "create_text", fail_on_fact_commit)
        apply_deliveries(four_months, *batch_dfs, SECOND_LOAD)
    apply_deliveries(four_months, *batch_dfs, SECOND_LOAD)
    fact_keys = sorted(collect_rows(fact_table.read(), "order_number", "customer_id"))
    assert fact_keys == [("SO1", 1), ("SO2", None), ("SO3", 3), ("SO4", 4)]
    assert get_unchanged_months(fact_table, folders_before) == ["202401"]
    assert sorted(fact_table.folders().values()) == [
        "202401",
        "202402",
        "202403",
        "202405",
    ]


def test_surrogate_keys_are_never_changed_or_reused(spark, warehouse):
    for load_no, customer_ids in enumerate(
        [[30, 10, 10, None], [20, 30], [20, 30], [5, 10]], start=1
    ):
        assign_customer_keys(
            warehouse, make_df(spark, "cst_id bigint", zip(customer_ids)), load_no
        )
    assert sorted(collect_rows(get_customer_keys_table(warehouse).read())) == [
        (5, 4, 4, True),
        (10, 1, 1, True),
        (20, 3, 2, False),
        (30, 2, 1, False),
    ]
