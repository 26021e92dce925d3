"""Hot key detection and salting to spread skewed data across tasks."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SALT_COLUMN = "_salt"

# Keys beyond the most frequent thousand each hold under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
# Keys sampled fewer times than this have too few rows to be worth salting.
_MIN_SAMPLE_HITS = 20


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Per-column hashes of the key values that would fill over half an average shuffle partition.

    Null counts as a value. On first access, a single job estimates the frequencies by reading only
    the key columns. The estimate affects only how rows are partitioned, never the results.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._df = df
        self._keys = keys

    def __getitem__(self, key: str) -> list[int]:
        counts = [row for row in self._hits if row.column == self._keys.index(key)]
        if not counts:
            return []
        grand_total, *value_counts = counts[: _MAX_HOT_KEYS + 1]
        hits_per_partition = grand_total.hits / _get_shuffle_partitions(self._df)
        return [row.hash for row in value_counts if row.hits > hits_per_partition / 2]

    @cached_property
    def _hits(self) -> list[Row]:
        return _probe(self._df, self._keys)


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the hot key hashes for a single column. See `HotKeys`."""
    return HotKeys(df, key)[key]


def _probe(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return sampled row counts for each key column, in total and for its most frequent hashes."""
    return (
        df.select(*keys)
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .select(posexplode(array(*map(xxhash64, keys))).alias("column", "hash"))
        .groupingSets([["column", "hash"], ["column"]], "column", "hash")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= _MIN_SAMPLE_HITS)
        .orderBy(desc("hits"), asc_nulls_first("hash"))
        .take(len(keys) * (_MAX_HOT_KEYS + 1))
    )


def partition_salt(num_buckets: int) -> Column:
    """Return a salt below `num_buckets` that preserves the input distribution, even of duplicates.

    The salt depends on the input partition id rather than on row order or randomness, so a task
    retried after an executor loss sends each row to the same shuffle partition.
    """
    return spark_partition_id() % num_buckets


def salt_hot_keys(
    rows: DataFrame, partners: DataFrame, key: str, hot_keys: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides so they can be joined on (key, salt) instead of the key alone.

    For hot keys, `rows` are spread across salts and the matching `partners` are replicated to every
    salt. All other rows get salt 0 and are not replicated.
    """
    num_buckets = _get_shuffle_partitions(rows)
    # Hash the key as the same type on both sides. Nullable struct fields cannot be cast to non-null.
    key_type = rows.schema.toNullable()[key].dataType
    is_hot = xxhash64(col(key).cast(key_type)).isin(list(hot_keys))
    salt_values = sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0))
    return (
        rows.withColumn(
            SALT_COLUMN, when(is_hot, partition_salt(num_buckets)).otherwise(0)
        ),
        partners.withColumn(SALT_COLUMN, explode(salt_values)),
    )
