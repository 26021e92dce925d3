"""Exact column statistics for profiling source data before cleansing."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, trim, when, zeroifnull

from smeltery.functions.numbers import total
from smeltery.functions.text import is_padded
from smeltery.operators.shaping import (
    add_label_columns,
    create_literal_df,
    union_by_name,
)
from smeltery.schemas import INT, TEXT, build_schema

_COLUMN_METADATA_SCHEMA = build_schema(
    column_no=INT, table_name=TEXT, column_name=TEXT, kind=TEXT
)


def count_table_rows(tables: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return each table's row count in `count_column`, including empty tables."""
    return union_by_name(
        add_label_columns(df.agg(count("*").alias(count_column)), table_name=table)
        for table, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts and string quality metrics for each table column.

    Each column is read once. Value counts are partially aggregated before the shuffle, and the
    string checks then run once per distinct value.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    value, frequency = col("value"), col("count")
    counts = {
        "row_count": total(frequency),
        "null_count": total(when(value.isNull(), frequency)),
        "distinct_count": count(value),
    }
    string_counts = {
        "blank_count": total(when(trim(value) == "", frequency)),
        "padded_count": total(when(is_padded(value), frequency)),
        "cr_count": total(when(value.contains("\r"), frequency)),
    }
    metrics = counts | string_counts | {"max_length": F.max(length(value))}
    value_counts = _count_column_values(tables, columns)
    stats = value_counts.groupBy("column_no").agg(
        *(m.alias(name) for name, m in metrics.items())
    )
    metadata = create_literal_df(
        value_counts.sparkSession,
        [(i, *c) for i, c in enumerate(columns)],
        _COLUMN_METADATA_SCHEMA,
    )
    is_string = col("kind") == "string"
    return metadata.join(stats, "column_no", "left").select(
        "table_name",
        "column_name",
        *(zeroifnull(name).alias(name) for name in counts),
        *(when(is_string, zeroifnull(name)).alias(name) for name in string_counts),
        when(is_string, col("max_length")).alias("max_length"),
    )


def _count_column_values(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple]
) -> DataFrame:
    """Return each column's distinct values as strings, with their `count`.

    Columns of the same data type share one shuffle.
    """
    structs_by_type = defaultdict(lambda: defaultdict(list))
    for column_no, (table, name, dtype) in enumerate(columns):
        structs_by_type[dtype][table].append(
            f"named_struct('column_no', {column_no}, 'value', `{name}`)"
        )
    return union_by_name(
        union_by_name(
            tables[t].selectExpr(f"inline(array({', '.join(structs)}))")
            for t, structs in by_table.items()
        )
        .groupBy("column_no", "value")
        .count()
        .withColumn("value", col("value").cast("string"))
        for by_table in structs_by_type.values()
    )
