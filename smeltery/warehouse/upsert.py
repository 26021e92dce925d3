"""Key-based reads and upserts that scan and rewrite as little of a table as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from smeltery.operators.joins import semi_join, anti_join
from smeltery.operators.shaping import union_by_name
from smeltery.sources.table import Table


def read_by_keys(table: Table, key_col: str, keys: DataFrame) -> DataFrame:
    """Return the rows of `table` whose `key_col` value appears in `keys`.

    If the table is partitioned by the key, only the matching partitions are read. Otherwise a
    min/max filter is pushed down to the scan, which skips row groups outside the key range.
    """
    if _is_partitioned_by(table, key_col):
        return semi_join(table.read(table.partitions_of(keys)), keys, key_col)
    min_key, max_key, null_count = keys.agg(
        F.min(key_col), F.max(key_col), count_if(isnull(key_col))
    ).first()
    range_filter = col(key_col).between(min_key, max_key) | (
        col(key_col).isNull() & lit(null_count > 0)
    )
    return semi_join(table.read().filter(range_filter), keys, key_col)


def upsert_by_key(
    table: Table, key_col: str, updates_df: DataFrame, keys: DataFrame | None = None
) -> None:
    """Upsert `updates_df`, replacing all rows with matching keys. Extra keys in `keys` are deleted.

    The upsert is a single commit and is idempotent. In a partitioned table, partitions with no
    inserted or deleted rows are not rewritten. The keys are evaluated more than once, so
    materialize them first if they are expensive to compute.
    """
    keys = (updates_df if keys is None else keys).select(key_col)

    def apply_upsert(existing_df: DataFrame) -> DataFrame:
        return anti_join(existing_df, keys, key_col).unionByName(
            updates_df.select(*existing_df.columns)
        )

    if table.partitioning is None:
        table.overwrite(apply_upsert(table.read()))
        return
    affected_df = (
        keys
        if _is_partitioned_by(table, key_col)
        else union_by_name([read_by_keys(table, key_col, keys), updates_df])
    )
    table.rewrite_partitions(table.partitions_of(affected_df), apply_upsert)


def _is_partitioned_by(table: Table, key_col: str) -> bool:
    return table.partitioning is not None and table.partitioning.column == key_col
