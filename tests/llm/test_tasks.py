"""Tests that chained `map_batches` calls share a Python worker unless filtered or cached between."""

import os
import uuid

from smeltery.llm.common.tasks import map_batches
from tests.support import collect_multiset, collect_rows


def with_worker_column(df, column_name, value_fn=os.getpid):
    """Add a string column holding the result of `value_fn`, called on the worker per batch."""

    def append_column(batches):
        for batch in batches:
            yield [*batch.columns, [str(value_fn())] * len(batch)]

    return map_batches(df, append_column, f"{df.schema.toDDL()}, {column_name} string")


def test_chained_steps_run_in_one_worker(spark):
    upstream_df = with_worker_column(spark.range(6, numPartitions=2), "a")
    actual = sorted(
        collect_rows(with_worker_column(with_worker_column(upstream_df, "b"), "c"))
    )
    assert [(i, len(set(worker_pids))) for i, *worker_pids in actual] == [
        (i, 1) for i in range(6)
    ]
    assert collect_multiset(upstream_df, "id") == collect_multiset(spark.range(6))


def test_filter_between_steps_is_preserved(spark):
    upstream_df = with_worker_column(spark.range(6, numPartitions=2), "a")
    assert collect_multiset(
        with_worker_column(upstream_df.filter("id < 2"), "b"), "id"
    ) == collect_multiset(spark.range(2))


def test_cached_step_is_not_recomputed(spark):
    cached_df = with_worker_column(
        spark.range(6, numPartitions=2), "a", uuid.uuid4
    ).cache()
    try:
        assert collect_multiset(cached_df) == collect_multiset(
            with_worker_column(cached_df, "b"), "id", "a"
        )
    finally:
        cached_df.unpersist()
