"""Tests for physical plan properties that determine whether the jobs scale."""

import re
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id, trunc

from smeltery import schemas
from smeltery.jobs import checks, reports
from smeltery.jobs.registry import get_all_jobs
from smeltery.jobs.workspace import get_layers, create_silver_warehouse
from smeltery.operators import skew
from smeltery.operators.checks import find_orphan_keys
from smeltery.session import session_settings, shared_setting
from smeltery.sources.extracts import Delivery, read_extract
from smeltery.sources.scratch import get_shared_folder
from smeltery.warehouse import gold
from tests.support import (
    assert_matches_definition,
    make_sales_row,
    write_delivery,
    write_parquet,
    write_snapshot,
)

READ_ONLY_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if job.__module__ in (checks.__name__, reports.__name__)
}
# Methods above this bytecode size are interpreted rather than JIT-compiled (about 20x slower).
JIT_METHOD_SIZE_LIMIT = 8000


def get_max_method_size(codegen_output):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the plan of each intermediate DataFrame that a job writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def probes(monkeypatch):
    """Record the key columns of each hot key probe."""
    probed_keys, original_probe = [], skew._probe
    monkeypatch.setattr(
        skew,
        "_probe",
        lambda df, keys: probed_keys.append(keys) or original_probe(df, keys),
    )
    return probed_keys


@pytest.fixture
def many_customers(spark, tmp_path):
    """Yield a snapshot with too many customers to broadcast, with one delete and one insert."""
    customer_rows = [
        (n, f"CU{n}", "First", "Last", "S", "F", None) for n in range(5001)
    ]
    sales_rows = [
        make_sales_row(f"SO{n}", customer=n, day=20240110 + n // 500 * 100)
        for n in range(5003)
    ]
    tables = {
        schemas.CUSTOMERS: customer_rows[:-1],
        schemas.NEXT_CUSTOMERS: customer_rows[1:],
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        yield write_snapshot(tmp_path, **tables, **{schemas.SALES: sales_rows})


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_fit_jit_limit_and_avoid_python_udfs_and_cross_joins(
    spark, hostile_data, plan_of, written_plans, name
):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        result_df = READ_ONLY_JOBS[name](spark, hostile_data)
        plans = [*written_plans, plan_of(result_df)]
        codegen_output = plan_of(result_df, "codegen")
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", "".join(plans))
    assert get_max_method_size(codegen_output) < JIT_METHOD_SIZE_LIMIT


def test_quality_report_scans_each_table_once(spark, hostile_data, plan_of):
    warehouse = create_silver_warehouse(
        spark, hostile_data, list(schemas.SILVER_SCHEMAS)
    )
    plan = plan_of(checks.quality_report(spark, warehouse.root))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (6, 2)


def test_both_sales_join_keys_are_probed_for_skew_in_one_pass(
    spark, hostile_data, probes, as_on_a_cluster
):
    get_all_jobs()["gold_fact_sales"](spark, hostile_data)
    assert probes == [("customer_id", "product_key")]


def test_recommender_probes_each_key_once_and_releases_unused_intermediates(
    spark, hostile_data, probes, as_on_a_cluster
):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.glob("*/step"))
    get_all_jobs()["product_recommendations"](spark, hostile_data)
    assert probes == [("customer_id", "product_key"), ("place",)]
    assert len(set(shared_dir.glob("*/step")) - paths_before) == 3


def test_product_merge_cleans_once_after_single_join(
    spark, hostile_data, written_plans
):
    get_all_jobs()["merge_product_versions"](spark, hostile_data)
    initial_load_plan, _, merge_plan, cleaning_plan = written_plans
    assert [plan.count("Join") for plan in (merge_plan, cleaning_plan)] == [1, 0]
    assert cleaning_plan.count("Exchange") == initial_load_plan.count("Exchange")


def test_parsing_widest_extract_fits_jit_limit(spark, tmp_path, plan_of):
    path = Delivery(write_delivery(tmp_path)).path(schemas.SALES)
    extract_df = read_extract(spark, path, schemas.BRONZE_SCHEMAS[schemas.SALES])
    assert (
        "Exchange" not in plan_of(extract_df)
        and plan_of(extract_df).count("FileScan") == 1
    )
    assert get_max_method_size(plan_of(extract_df, "codegen")) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "table",
    [schemas.SALES, schemas.DEMOGRAPHICS, schemas.LOCATIONS, schemas.CATEGORIES],
)
def test_row_level_cleaning_does_not_shuffle(spark, sample_data, plan_of, table):
    assert "Exchange" not in plan_of(get_layers(spark, sample_data).silver(table))


def test_customers_are_partially_deduplicated_before_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(get_layers(spark, sample_data).silver(schemas.CUSTOMERS))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "PushedFilters: [IsNotNull(cst_id)]" in pre_shuffle_plan


def test_reports_prune_unused_columns(spark, sample_data, plan_of):
    plan = plan_of(reports.customer_monthly_flow(spark, sample_data), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<sls_cust_id:bigint,sls_order_dt:int>"
    ]


def test_salting_preserves_column_pruning(spark, sample_data, plan_of, as_on_a_cluster):
    plan = plan_of(reports.shipping_performance(spark, sample_data), "formatted")
    assert "_salt" in plan
    (sales_columns,) = re.findall("ReadSchema: struct<(sls_.*)>", plan)
    assert (
        sales_columns
        == "sls_cust_id:bigint,sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int"
    )


def test_raw_date_filter_is_pushed_down_to_scan(spark, sample_data, plan_of):
    plan = plan_of(checks.check_raw_due_dates(spark, sample_data), "formatted")
    assert "LessThan(sls_due_dt,19000101)" in plan


def test_facts_join_large_dimension_without_shuffle(
    spark, many_customers, written_plans
):
    result_df = get_all_jobs()["warehouse_incremental_load"](spark, many_customers)
    initial_load_plan, incremental_load_plan = (
        plan for plan in written_plans if "sales_amount" in plan
    )
    assert "Exchange hashpartitioning" not in initial_load_plan + incremental_load_plan
    assert_matches_definition(result_df, many_customers, "warehouse_incremental_load")


def test_shuffled_facts_are_repartitioned_by_month(
    spark, hostile_data, as_on_a_cluster
):
    layers = get_layers(spark, hostile_data)
    dimension_keys = layers.customer_ids(), layers.product_keys()
    facts_df = gold.fact_sales(
        layers.silver(schemas.SALES), *dimension_keys, keep_months=True
    )
    month_partition_pairs = set(
        facts_df.select(trunc("order_date", "month"), spark_partition_id()).collect()
    )
    assert len(month_partition_pairs) == len(
        {month for month, _ in month_partition_pairs}
    )
    assert_matches_definition(facts_df, hostile_data, "gold_fact_sales")


def test_quality_gate_does_not_sort_with_default_session_settings(spark, hostile_data):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_settings(spark, {conf_key: "0"}):
        get_all_jobs()["sales_quality_gate"](spark, hostile_data)
        assert spark.conf.get(conf_key) == "0"
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "published_sales" in plan and "Sort" not in plan


def test_shared_setting_is_restored_after_last_context_exits(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    with ExitStack() as outer_stack:
        with shared_setting(spark, conf_key, "7"):
            outer_stack.enter_context(shared_setting(spark, conf_key, "7"))
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize("in_date_order", [True, False])
def test_sales_are_repartitioned_only_when_input_files_span_many_months(
    spark, tmp_path, written_plans, in_date_order
):
    months = [n // 12 if in_date_order else n % 12 for n in range(144)]
    sales_rows = [
        make_sales_row(f"SO{n}", day=20240110 + 100 * month)
        for n, month in enumerate(months)
    ]
    for offset in range(0, 144, 24):
        path = tmp_path / f"{schemas.SALES}.parquet" / f"{offset}.parquet"
        write_parquet(
            path,
            schemas.BRONZE_SCHEMAS[schemas.SALES],
            sales_rows[offset : offset + 24],
        )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "6"}):
        table = create_silver_warehouse(spark, tmp_path, [schemas.SALES]).silver(
            schemas.SALES
        )
    (plan,) = written_plans
    assert ("Exchange" not in plan) == in_date_order
    assert sorted(table.folders().values()) == [
        str(202401 + month) for month in range(12)
    ]
    assert (table.read().count(), table.read(["202403"]).count()) == (144, 12)


def test_cube_collects_cell_ids_from_sales_partitioned_by_customer(
    spark, hostile_data, plan_of, written_plans, as_on_a_cluster
):
    cube_df = reports.sales_cube(spark, hostile_data)
    assert set(re.findall(r"collect_set\((\w+)", plan_of(cube_df))) == {"_number"}
    (enriched_sales_plan,) = (plan for plan in written_plans if "sls_ord_num" in plan)
    assert re.search(r"Join \[(\w+)", enriched_sales_plan)[1] == "customer_id"
    assert_matches_definition(cube_df, hostile_data, "sales_cube")


def test_orphan_key_check_avoids_broadcasts_joins_and_sorts(
    spark, hostile_data, plan_of, written_plans
):
    orphans_df = checks.gold_orphan_keys(spark, hostile_data)
    assert not re.search(
        "Broadcast|Join|Sort", "".join([*written_plans, plan_of(orphans_df)])
    )
    assert_matches_definition(orphans_df, hostile_data, "gold_orphan_keys")


def test_millions_of_keys_are_not_coalesced_into_one_partition(spark):
    facts_df = spark.range(2_000_000)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionNum": "1"}
    ):
        orphans_df = find_orphan_keys(facts_df, facts_df.where("id % 1000 != 0"), "id")
    assert len(orphans_df.inputFiles()) > 1
    assert sorted(orphans_df.collect()) == [
        (key, 1) for key in range(0, 2_000_000, 1000)
    ]
