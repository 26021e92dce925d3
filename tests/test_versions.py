"""Tests for selecting, end-dating and comparing record versions by key."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, date_sub, desc, lead, least, lit

from smeltery.operators.versions import (
    set_version_end_dates,
    compare_snapshots,
    get_superseded_rows,
    get_top_n_per_key,
)
from tests.support import (
    collect_multiset,
    make_df,
    largest_partition_fraction,
    collect_rows,
)

START_TIMESTAMPS = [
    None,
    *(dt.datetime(2024, 1, day, hour) for day in (1, 2, 9) for hour in (0, 8)),
]
VERSIONS = st.tuples(
    st.sampled_from([None, "a", "b"]),
    st.sampled_from(START_TIMESTAMPS),
    st.sampled_from([None, 1, 2]),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(VERSIONS, max_size=60), partitions=st.integers(1, 7))
def test_version_end_dates_match_lead_window_for_any_partitioning(
    spark, rows, partitions
):
    df = make_df(
        spark, "key string, start timestamp_ntz, id int", rows * 2
    ).repartition(partitions)
    key_window = Window.partitionBy("key").orderBy("start", asc_nulls_last("id"))
    expected_df = df.withColumn("end", date_sub(lead("start").over(key_window), 1))
    assert collect_multiset(
        set_version_end_dates(df, ["key"], "start", "end", ["id"])
    ) == collect_multiset(expected_df)


def test_version_end_dates_avoid_partition_skew_with_duplicates(spark, as_on_a_cluster):
    duplicates_df = spark.range(32_000, numPartitions=32).select(
        least("id", lit(0)).alias("key"), lit(dt.date(2024, 1, 2)).alias("start")
    )
    end_dated_df = set_version_end_dates(duplicates_df, ["key"], "start", "end")
    assert collect_multiset(end_dated_df, "end") == {
        (dt.date(2024, 1, 1),): 31_999,
        (None,): 1,
    }
    assert largest_partition_fraction(end_dated_df) < 0.3


def test_top_n_per_key_adds_row_numbers(spark):
    df = make_df(spark, "key int, n int", [(1, 5), (1, 9), (1, 7), (None, 1)])
    top_n_df = get_top_n_per_key(df, ["key"], [desc("n")], 2, "position")
    assert collect_multiset(top_n_df) == Counter([(1, 9, 1), (1, 7, 2), (None, 1, 1)])


def test_compare_snapshots(spark):
    schema = "id int, a int, b int"
    old_df = make_df(spark, schema, [(1, 1, None), (2, 1, None), (3, None, None)])
    new_df = make_df(spark, schema, [(1, 1, None), (2, None, 1), (4, None, None)])
    diff_df = compare_snapshots(old_df, new_df, "id", ["a", "b"])
    assert sorted(collect_rows(diff_df, "id", "change_type", "changed_columns")) == [
        (1, "unchanged", None),
        (2, "changed", ["a", "b"]),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_superseded_rows_avoid_partition_skew_with_duplicates(spark, as_on_a_cluster):
    skewed_df = spark.range(0, 60_000, 1, 40).selectExpr(
        "if(id % 3 = 0, -1, id div 6) as key", "1 as day"
    )
    superseded_df = get_superseded_rows(skewed_df, ["key"], "day")
    assert superseded_df.count() == 60_000 - 10_001
    assert largest_partition_fraction(superseded_df) < 0.25
