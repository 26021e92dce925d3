"""Check that skew-safe joins match plain joins and distribute hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullifzero, struct, when

from smeltery.operators.joins import (
    can_broadcast,
    join_dimension,
    join_as_of,
    semi_join,
    anti_join,
)
from smeltery.operators.skew import find_hot_keys
from smeltery.session import session_settings
from tests.support import (
    collect_multiset,
    make_df,
    largest_partition_fraction,
    collect_rows,
)


def make_skewed_df(spark, hot_key, num_rows=60_000):
    key = when(col("id") % 2 == 0, lit(hot_key).cast("bigint")).otherwise(
        col("id") % 999
    )
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


def make_dimension_df(spark):
    return spark.range(900).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [7, 950, None], ids=["known", "unknown", "null"])
def test_join_dimension_matches_plain_join(spark, as_on_a_cluster, how, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    expected = collect_multiset(skewed_df.join(make_dimension_df(spark), "key", how))
    assert (
        collect_multiset(
            join_dimension(skewed_df, make_dimension_df(spark), "key", how)
        )
        == expected
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_join_dimension_distributes_hot_key(spark, as_on_a_cluster, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    assert (
        largest_partition_fraction(
            skewed_df.join(make_dimension_df(spark), "key", "left")
        )
        > 0.5
    )
    assert (
        largest_partition_fraction(
            join_dimension(skewed_df, make_dimension_df(spark), "key")
        )
        < 0.3
    )


def test_join_dimension_distributes_hot_struct_key_with_mismatched_nullability(
    spark, as_on_a_cluster
):
    rank = when(col("id") < 30_000, 7).otherwise(col("id")).alias("rank")
    skewed_df = spark.range(60_000, numPartitions=16).withColumn("key", struct(rank))
    dimension_df = make_dimension_df(spark).withColumn(
        "key", struct(nullifzero("key").alias("rank"))
    )
    joined_df = join_dimension(skewed_df, dimension_df, "key", "inner")
    assert collect_multiset(joined_df, "id", "name") == Counter(
        (row_id, "7") for row_id in range(30_000)
    )
    assert largest_partition_fraction(joined_df) < 0.5


def test_salted_join_recovers_from_partial_shuffle_output_loss(spark, as_on_a_cluster):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    joined_df = join_dimension(
        make_skewed_df(spark, 7).repartition(6), make_dimension_df(spark), "key"
    )
    expected = Counter(joined_df.collect())
    allocated_ids = range(first_shuffle_id, spark._jsc.sc().newShuffleId())
    shuffle_ids = list(filter(tracker.containsShuffle, allocated_ids))
    assert len(shuffle_ids) >= 3
    for shuffle_id in shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    assert Counter(joined_df.collect()) == expected


def test_find_hot_keys_returns_only_dominant_keys(spark):
    assert len(find_hot_keys(make_skewed_df(spark, 7), "key")) == 1
    assert not find_hot_keys(make_skewed_df(spark, 7), "id")
    assert not find_hot_keys(spark.range(0), "id")


def test_broadcast_requires_all_inputs_within_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert can_broadcast(spark.range(500).join(spark.range(500), "id"))
        assert not can_broadcast(spark.range(500).join(spark.range(5000), "id"))


def test_semi_and_anti_joins_are_null_safe_and_do_not_duplicate_rows(spark):
    df = make_df(spark, "key int, n int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    keys_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_multiset(semi_join(df, keys_df, "key")) == Counter(
        [(1, 1), (1, 2), (None, 4)]
    )
    assert collect_rows(anti_join(df, keys_df, "key")) == [(2, 3)]


def test_as_of_join_matches_brute_force_and_distributes_hot_key(spark, as_on_a_cluster):
    rng = random.Random(1)
    versions = [
        (
            rng.choice([None, 7, 7, rng.randrange(50)]),
            rng.choice([None, *range(5, 40)]),
            number,
        )
        for number in range(200)
    ]
    skewed_df = make_skewed_df(spark, 7, 20_000).withColumn(
        "day", nullifzero(col("id") % 47)
    )

    def get_version_as_of(key, day):
        if key is None or day is None:
            return None
        candidates = [
            (-s, n) for k, s, n in versions if k == key and s is not None and s <= day
        ]
        return min(candidates)[1] if candidates else None

    history_df = make_df(spark, "key bigint, start bigint, number int", versions)
    joined_df = join_as_of(
        skewed_df, history_df, "key", "day", "start", [col("number")]
    )
    expected = Counter(
        (row_id, get_version_as_of(key, day))
        for row_id, key, day in collect_rows(skewed_df)
    )
    assert collect_multiset(joined_df, "id", "number") == expected
    assert largest_partition_fraction(joined_df) < 0.3
