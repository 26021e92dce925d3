"""Operators that reshape DataFrames for storage and reporting."""

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, sort_array, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.functions.dates import timestamp_ntz_literal
from smeltery.schemas import LOAD_TIME_COLUMN


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to the schema's types."""
    return df.selectExpr(
        *(
            f"cast(`{f.name}` as {f.dataType.simpleString()}) as `{f.name}`"
            for f in schema
        )
    )


def add_load_timestamp(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Add the warehouse load timestamp to every row."""
    return df.withColumn(LOAD_TIME_COLUMN, timestamp_ntz_literal(loaded_at))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source DataFrame after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def collect_sorted_sets(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Collect each key's distinct values into a sorted array. The caller must bound its size.

    Spark uses sort-based aggregation for these arrays, and compares a key's eight-byte prefix much
    faster than the rest. Most order numbers share that prefix, so a hash is prepended to the key.
    """
    grouped = df.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(sort_array(collect_set(value)).alias(output_col)).drop("_hash")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
