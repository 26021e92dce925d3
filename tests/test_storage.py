"""Tests that table writes are atomic and scratch data is written to shared storage."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from smeltery.schemas import (
    BIGINT,
    CUSTOMERS,
    DATE,
    DIM_PRODUCTS,
    LOCATIONS,
    build_schema,
)
from smeltery.sources import scratch
from smeltery.sources.partitioning import ByHash, ByMonth
from smeltery.sources.table import BatchId, TableNotFoundError
from smeltery.warehouse.store import Warehouse
from smeltery.warehouse.upsert import upsert_by_key
from tests.support import make_df, collect_rows

DATED_SCHEMA = build_schema(id=BIGINT, day=DATE)
JANUARY, FEBRUARY, MARCH = (dt.date(2024, month, 5) for month in (1, 2, 3))


@pytest.fixture
def table(warehouse):
    return warehouse.table("gold", "numbers", build_schema(id=BIGINT))


@pytest.fixture
def monthly(spark, warehouse):
    table = warehouse.table("gold", "monthly", DATED_SCHEMA, ByMonth("day"))
    rows = [(1, JANUARY), (2, FEBRUARY), (3, MARCH), (4, None)]
    table.overwrite(make_df(spark, DATED_SCHEMA, rows))
    return table


def ids(df):
    return sorted(row[0] for row in collect_rows(df, "id"))


def test_overwrite_preserves_existing_reader_snapshot(spark, table):
    assert table.overwrite(spark.range(3)) == 3
    snapshot_df = table.read()
    assert table.overwrite(snapshot_df.filter("id > 0")) == 2
    assert ids(table.read()) == [1, 2]
    assert ids(snapshot_df) == [0, 1, 2]


def test_failed_overwrite_preserves_existing_rows(spark, table):
    table.overwrite(spark.range(2))
    failing_df = spark.range(99).selectExpr(
        "if(id = 98, raise_error('broken'), id) as id"
    )
    with pytest.raises(PySparkException, match="broken"):
        table.overwrite(failing_df)
    assert ids(table.read()) == [0, 1]


def test_batch_append_is_idempotent_across_compaction(spark, table):
    table.create()
    for batch_number, source in [(0, "a"), (1, "a"), (1, "a"), (0, "b")]:
        table.append(
            table.stage(spark.range(batch_number, batch_number + 1)),
            BatchId(source, batch_number),
        )
        table.overwrite(table.read())
    assert ids(table.read()) == [0, 0, 1]


def test_missing_and_dropped_tables_cannot_be_read(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.attach(str(tmp_path / "nothing"))
    assert not table.exists()
    table.overwrite(spark.range(1))
    table.drop()
    with pytest.raises(TableNotFoundError):
        table.read()


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    folders_before = monthly.folders()
    upsert_by_key(
        monthly, "id", make_df(spark, DATED_SCHEMA, [(1, FEBRUARY), (1, FEBRUARY)])
    )
    folders_after = monthly.folders()
    assert {
        folders_before[folder]
        for folder in folders_before.keys() & folders_after.keys()
    } == {"202403", "none"}
    assert sorted(folders_after.values()) == ["202402", "202403", "none"]
    assert ids(monthly.read()) == [1, 1, 2, 3, 4]


def test_upsert_partitions_attached_data_and_supports_deletes(
    spark, warehouse, tmp_path
):
    df = make_df(spark, DATED_SCHEMA, [(1, JANUARY), (2, FEBRUARY), (3, MARCH)])
    df.write.parquet(str(tmp_path / "t"))
    table = warehouse.table("gold", "t", DATED_SCHEMA, ByMonth("day"))
    table.attach(str(tmp_path / "t"))
    upsert_by_key(
        table, "id", make_df(spark, DATED_SCHEMA, [(9, MARCH)]), keys=spark.range(2, 3)
    )
    assert ids(table.read()) == [1, 3, 9]
    assert sorted(table.folders().values()) == ["202401", "202403"]


def test_hash_bucket_count_grows_with_table_size(spark, tmp_path):
    table = Warehouse(spark, tmp_path, bucket_bytes=20_000).table(
        "gold", "t", build_schema(id=BIGINT), ByHash("id")
    )
    bucket_counts = []
    for row_count in (100, 20_000, 100_000):
        upsert_by_key(table.create(), "id", spark.range(0, row_count, 1, 1))
        bucket_counts.append(len(table.folders()))
    assert 1 == bucket_counts[0] < bucket_counts[1] < bucket_counts[2]
    folders_before = table.folders()
    upsert_by_key(table, "id", spark.range(0), keys=spark.range(7, 8))
    assert len(folders_before.keys() - table.folders().keys()) == 1
    assert ids(table.read()) == [*range(7), *range(8, 100_000)]


def test_date_range_read_prunes_month_partitions(monthly):
    february_df = monthly.read_days(dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert ids(february_df) == [2] and len(february_df.inputFiles()) == 1
    assert ids(monthly.read_days(dt.date(2023, 12, 1), dt.date(2024, 2, 4))) == [1]


def test_partition_rewrite_fails_on_concurrent_write(spark, monthly):
    def transform_with_concurrent_append(df):
        monthly.append(monthly.stage(make_df(spark, DATED_SCHEMA, [(5, JANUARY)])))
        return df.limit(0)

    with pytest.raises(FileExistsError):
        monthly.rewrite_partitions(["202401"], transform_with_concurrent_append)
    assert ids(monthly.read()) == [1, 2, 3, 4, 5]


def test_unused_folders_lists_only_replaced_folders(spark, warehouse, table, monthly):
    table.overwrite(spark.range(1))
    folders_before = table.folders() | monthly.folders()
    assert warehouse.unused_folders() == []
    table.overwrite(spark.range(2))
    upsert_by_key(monthly, "id", make_df(spark, DATED_SCHEMA, [(1, JANUARY)]))
    replaced_folders = (
        folders_before.keys() - table.folders().keys() - monthly.folders().keys()
    )
    assert len(replaced_folders) == 2
    assert set(warehouse.unused_folders()) == replaced_folders


def test_initialize_drops_tables_only_when_replace_is_set(spark, warehouse):
    locations_table = warehouse.bronze(LOCATIONS)
    locations_table.overwrite(make_df(spark, locations_table.schema, [("CU1", "DE")]))
    warehouse.gold(DIM_PRODUCTS).create()
    warehouse.initialize()
    assert locations_table.read().count() == 1
    assert list(warehouse.tables("gold")) == [DIM_PRODUCTS]
    warehouse.initialize(replace=True)
    assert locations_table.read().count() == 0
    assert [len(warehouse.tables(layer)) for layer in ("bronze", "silver", "gold")] == [
        6,
        6,
        0,
    ]


def test_tables_can_be_queried_in_sql(spark, warehouse, monthly):
    upsert_by_key(monthly, "id", make_df(spark, DATED_SCHEMA, [(5, MARCH)]))
    warehouse.initialize().register_views(prefix="trial_")
    assert ids(spark.sql("select * from trial_gold.monthly")) == [1, 2, 3, 4, 5]
    assert spark.table("trial_gold.monthly").columns == DATED_SCHEMA.names
    assert (
        spark.table(f"trial_silver.{CUSTOMERS}").schema
        == warehouse.silver(CUSTOMERS).schema
    )


def test_materialized_data_is_stable_and_stored_in_shared_folder(spark):
    materialized_df = scratch.materialize(
        spark.range(5).select(expr("uuid()").alias("id"))
    )
    assert ids(materialized_df) == ids(materialized_df)
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_release_deletes_intermediate_files_but_preserves_table_files(spark, table):
    table.overwrite(spark.range(3))
    with scratch.short_lived_steps() as materialize:
        files = materialize(table.read()).inputFiles()
        scratch.release_materialized(table.read())
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert ids(table.read()) == [0, 1, 2]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=settings)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))
