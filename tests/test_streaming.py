"""Tests that streaming matches batch results regardless of arrival order, batching or crashes."""

import os
import random
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, input_file_block_length

from smeltery import schemas
from smeltery.jobs.settings import AS_OF, FIRST_LOAD
from smeltery.jobs.workspace import get_layers, create_silver_warehouse
from smeltery.plans.gold import load_gold
from smeltery.session import session_settings
from smeltery.sources.extracts import Delivery
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.snapshot import stream_snapshot
from smeltery.sources.table import Table
from smeltery.streaming import customers, sales
from smeltery.warehouse.store import Warehouse
from tests.hostile_data import generate_adversarial_tables
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    collect_rows,
    make_sales_row,
    write_parquet,
    write_snapshot,
)

NUM_BATCHES = 3


@contextmanager
def crashing_after_a_commit(number=1):
    """Fail the stream just after the nth table commit, before Spark marks the batch complete."""
    original_commit = FileSystem.create_text
    commits = []

    def commit_and_crash(*args):
        original_commit(*args)
        commits.append(args)
        if len(commits) == number:
            raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "create_text", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


def backdate_file(path, days):
    """Backdate a file to simulate a late arrival that keeps its original modification time."""
    backdated_mtime = path.stat().st_mtime - days * 86_400
    os.utime(path, (backdated_mtime, backdated_mtime))


def deliver_batch(landing_dir, table, batch_index, rows):
    path = landing_dir / f"{table}.parquet" / f"{batch_index}.parquet"
    write_parquet(path, schemas.BRONZE_SCHEMAS[table], rows)
    backdate_file(path, days=100 * batch_index)


def feed_batches_with_restarts(spark, landing_dir, tables, create_load):
    """Stream the adversarial rows in random order, crashing and restarting once per batch."""
    rows_by_table = generate_adversarial_tables()
    for table in tables:
        random.Random(5).shuffle(rows_by_table[table])
    for batch_index in range(NUM_BATCHES):
        for table in tables:
            deliver_batch(
                landing_dir,
                table,
                batch_index,
                rows_by_table[table][batch_index::NUM_BATCHES],
            )
        streams = [stream_snapshot(spark, landing_dir, table) for table in tables]
        load = create_load(*streams)
        load.table.create()
        with crashing_after_a_commit():
            load.drain()
        result_df = create_load(*streams).drain()
    return result_df


@pytest.mark.parametrize(
    ("load", "definition"),
    [
        (sales.append_facts, "stream_fact_sales"),
        (sales.keep_daily_totals, "stream_daily_sales"),
        (sales.keep_fault_counts, "stream_quality_counts"),
        (sales.drop_resent_lines, "stream_distinct_sales"),
    ],
)
def test_sales_streams_match_batch_results(
    spark, warehouse, hostile_data, tmp_path, load, definition
):
    layers = get_layers(spark, hostile_data)
    warehouse.gold(schemas.DIM_CUSTOMERS).overwrite(layers.dim_customers())
    warehouse.gold(schemas.DIM_PRODUCTS).overwrite(layers.dim_products())
    result_df = feed_batches_with_restarts(
        spark,
        tmp_path,
        [schemas.SALES],
        lambda sales_stream: load(warehouse, sales_stream),
    )
    assert_matches_definition(result_df, hostile_data, definition)


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, warehouse, hostile_data, tmp_path
):
    rows = generate_adversarial_tables()[schemas.SALES]
    for batch_index in range(5):
        deliver_batch(tmp_path, schemas.SALES, batch_index, rows[batch_index::5])
    sales_stream = stream_snapshot(spark, tmp_path, schemas.SALES, maxBytesPerTrigger=1)
    load = sales.drop_resent_lines(warehouse, sales_stream)
    assert_matches_definition(load.drain(), hostile_data, "stream_distinct_sales")
    assert len(load.table.folders()) == 5


def test_large_backlog_is_read_in_bounded_input_splits(spark, warehouse, tmp_path):
    # Use long, random order numbers so that few rows are needed to produce a large file.
    rows = [
        make_sales_row(random.Random(seed).randbytes(5000).hex())
        for seed in range(2000)
    ]
    deliver_batch(tmp_path, schemas.SALES, 0, rows)
    split_size_check = assert_true(input_file_block_length() <= 16 * 2**20).isNull()
    sales_stream = stream_snapshot(spark, tmp_path, schemas.SALES).filter(
        split_size_check
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        original_conf = spark.conf.getAll
        result_df = sales.drop_resent_lines(warehouse, sales_stream).drain()
        assert spark.conf.getAll == original_conf
    assert collect_multiset(result_df) == Counter(rows)


def test_state_store_settings_apply_to_query_without_changing_session(
    spark, warehouse, hostile_data
):
    original_conf = spark.conf.getAll
    sales_stream = stream_snapshot(spark, hostile_data, schemas.SALES)
    loads = sales.keep_daily_totals(warehouse, sales_stream), sales.drop_resent_lines(
        warehouse, sales_stream
    )
    queries = [load.start(availableNow=True) for load in loads]
    assert spark.conf.getAll == original_conf
    for query in queries:
        query.awaitTermination()
    totals_state, dedup_state = (
        query.lastProgress.stateOperators[0] for query in queries
    )
    assert totals_state.numShufflePartitions == 4
    assert "rocksdbPutCount" in dedup_state.customMetrics


def test_latest_customers_stream_matches_batch_result(
    spark, warehouse, hostile_data, tmp_path
):
    def create_load(customer_stream):
        return customers.upsert_latest_customers(
            warehouse, customer_stream, lambda: FIRST_LOAD
        )

    result_df = feed_batches_with_restarts(
        spark, tmp_path, [schemas.CUSTOMERS], create_load
    )
    assert_matches_definition(result_df, hostile_data, "silver_customers")


def test_customer_dimension_stream_matches_batch_result(
    spark, warehouse, hostile_data, tmp_path
):
    def create_load(*streams):
        return customers.upsert_customer_dimension(warehouse, *streams, AS_OF)

    result_df = feed_batches_with_restarts(
        spark, tmp_path, schemas.CUSTOMER_SOURCES, create_load
    )
    assert_matches_definition(result_df, hostile_data, "gold_dim_customers")


def test_customer_streams_upsert_incrementally_after_full_load(
    spark, hostile_data, tmp_path
):
    rows_by_table = generate_adversarial_tables()
    landing_dir = tmp_path / "inbox"
    initial_tables = {
        table: rows_by_table[table][::2] for table in schemas.CUSTOMER_SOURCES
    }
    warehouse = create_silver_warehouse(
        spark, write_snapshot(tmp_path, **initial_tables), list(initial_tables)
    )
    load_gold(warehouse, [schemas.DIM_CUSTOMERS])
    for table in initial_tables:
        deliver_batch(landing_dir, table, 0, rows_by_table[table][1::2])
    streams = [stream_snapshot(spark, landing_dir, table) for table in initial_tables]

    customers.upsert_latest_customers(warehouse, streams[0], lambda: FIRST_LOAD).drain()
    customers.upsert_customer_dimension(warehouse, *streams, AS_OF).drain()
    layers = get_layers(spark, warehouse.root)
    assert_matches_definition(
        layers.silver(schemas.CUSTOMERS), hostile_data, "silver_customers"
    )
    assert_matches_definition(
        layers.dim_customers(), hostile_data, "gold_dim_customers"
    )


def test_erp_records_join_to_customer_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    def make_customer_row(number, day):
        return (1, number, "Ari", "Oz", "S", "F", AS_OF.replace(day=day))

    batches = [
        ({schemas.LOCATIONS: [("CU-2", "DE")]}, []),
        ({schemas.CUSTOMERS: [make_customer_row("CU1", 2)]}, [("n/a",)]),
        ({schemas.LOCATIONS: [("CU-1", "Peru")]}, [("Peru",)]),
        (
            {
                schemas.CUSTOMERS: [
                    make_customer_row("CU2", 3),
                    make_customer_row("CU3", 1),
                ]
            },
            [("Germany",)],
        ),
    ]
    for batch_index, (rows_by_table, expected_countries) in enumerate(batches):
        for table in schemas.CUSTOMER_SOURCES:
            deliver_batch(tmp_path, table, batch_index, rows_by_table.get(table, []))
        streams = [
            stream_snapshot(spark, tmp_path, table)
            for table in schemas.CUSTOMER_SOURCES
        ]
        customers.upsert_customer_dimension(warehouse, *streams, AS_OF).drain()
        assert (
            collect_rows(warehouse.gold(schemas.DIM_CUSTOMERS).read(), "country")
            == expected_countries
        )


def test_small_batch_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse", bucket_bytes=4000)
    landing_dir = tmp_path / "in"
    original_read_folders = Table.read_folders
    folders_read = set()

    def spy_read_folders(table, folders):
        folders_read.update(folders)
        return original_read_folders(table, folders)

    def make_customer_row(number, day):
        return (number, f"CU{number}", "Ari", "Oz", "S", "F", AS_OF.replace(day=day))

    def get_active_folders():
        tables = warehouse.tables("state") | warehouse.tables("gold")
        return {
            folder: name for name, table in tables.items() for folder in table.folders()
        }

    def process_batch(batch_index, customer_rows, location_rows):
        for table, rows in zip(
            schemas.CUSTOMER_SOURCES, (customer_rows, [], location_rows)
        ):
            deliver_batch(landing_dir, table, batch_index, rows)
        streams = [
            stream_snapshot(spark, landing_dir, table)
            for table in schemas.CUSTOMER_SOURCES
        ]
        load = customers.upsert_customer_dimension(warehouse, *streams, AS_OF)
        folders_read.clear()
        load.start(availableNow=True).awaitTermination()
        return get_active_folders()

    monkeypatch.setattr(Table, "read_folders", spy_read_folders)
    customer_ids = range(3000)
    folders_before = process_batch(
        0,
        [make_customer_row(n, 5) for n in customer_ids],
        [(f"CU-{n}", "Peru") for n in customer_ids] * 2,
    )
    assert min(Counter(folders_before.values()).values()) >= 4
    unused_folders = set(warehouse.unused_folders())

    folders_after = process_batch(1, [make_customer_row(7, 9)], [("CU-7", "Chad")])
    replaced_folders = folders_before.keys() - folders_after.keys()
    assert folders_read == replaced_folders and sorted(
        map(folders_before.get, replaced_folders)
    ) == sorted({*folders_before.values()})
    assert (
        process_batch(
            2, [make_customer_row(7, 8), make_customer_row(8, 1)], [("CU-7", "Togo")]
        )
        == folders_after
    )
    assert set(warehouse.unused_folders()) == unused_folders | replaced_folders
    assert warehouse.table("state", "dimension_erp_profiles").read().count() == len(
        customer_ids
    )
    country_counts = collect_multiset(
        warehouse.gold(schemas.DIM_CUSTOMERS).read(), "country"
    )
    assert country_counts == {("Peru",): len(customer_ids) - 1, ("Chad",): 1}


def test_each_extract_file_is_ingested_exactly_once(warehouse, tmp_path):
    def create_load():
        delivery = Delivery(str(tmp_path))
        return sales.ingest_extracts(
            warehouse, delivery, lambda: FIRST_LOAD, maxFilesPerTrigger=1
        )

    (tmp_path / "source_crm").mkdir()
    for batch_index in range(NUM_BATCHES):
        for suffix in "ab":
            # Each file has one valid record and two deliberately malformed ones.
            header = (
                ["header", "", "\t"][batch_index]
                if suffix == "a"
                else ["\r", "  ", ""][batch_index]
            )
            csv_text = f"{header}\nSO{batch_index},P1,1,20240110,0,0,,2,5\nbad\n\t\n"
            path = tmp_path / f"source_crm/sales_details_{batch_index}{suffix}.csv"
            path.write_text(csv_text)
            backdate_file(path, days=100 * batch_index)
        load = create_load()
        load.table.create()
        with crashing_after_a_commit(number=batch_index + 1):
            load.drain()
        create_load().drain()

    silver_df = warehouse.silver(schemas.SALES).read()
    assert collect_multiset(silver_df, "sls_ord_num", "sls_sales") == {
        (f"SO{n}", 10): 2 for n in range(NUM_BATCHES)
    }
    assert warehouse.bronze(schemas.SALES).read().count() == 2 * NUM_BATCHES
    rejected_df = warehouse.rejected_lines(schemas.SALES).read()
    assert collect_multiset(rejected_df, "line_text") == {
        ("bad",): 2 * NUM_BATCHES,
        ("\t",): 2 * NUM_BATCHES,
    }
