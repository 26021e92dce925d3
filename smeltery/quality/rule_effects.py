"""Counts of the rows that each cleansing rule drops, repairs or cannot decode.

A spike in one of these counts is often the first sign that a source system has changed.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, regexp_replace, struct

from smeltery import schemas
from smeltery.functions.logic import any_of, is_distinct_from
from smeltery.functions.numbers import total
from smeltery.functions.text import UNKNOWN
from smeltery.operators.shaping import add_label_columns, union_by_name
from smeltery.warehouse import silver
from smeltery.warehouse.layers import Layers


def count_rule_effects(layers: Layers, as_of: dt.date) -> DataFrame:
    """Return the number of affected bronze rows for each table and cleansing rule."""
    flag_functions = {
        schemas.CUSTOMERS: _flag_customer_effects,
        schemas.PRODUCTS: _flag_product_effects,
        schemas.SALES: _flag_sales_effects,
        schemas.DEMOGRAPHICS: lambda bronze: _flag_demographics_effects(bronze, as_of),
        schemas.LOCATIONS: _flag_location_effects,
    }
    return union_by_name(
        add_label_columns(
            _sum_per_column(flag_effects(layers.bronze(table))), table_name=table
        )
        for table, flag_effects in flag_functions.items()
    )


def find_changed_values(
    bronze: DataFrame, columns: Sequence[str], clean: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of `get_value_mappings` where cleansing changed the value."""
    return get_value_mappings(bronze, columns, clean).filter("changed").drop("changed")


def get_value_mappings(
    bronze: DataFrame, columns: Sequence[str], clean: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `clean` and return each column's `raw_value` to `clean_value` mappings.

    Each mapping has a row count and a `changed` flag. Values are cast to strings, and truncating a
    midnight timestamp to a date does not count as a change.
    """
    cleaned = clean(_add_raw_columns(bronze))

    def format_as_string(column: str) -> Column:
        text = col(column).cast("string")
        is_timestamp = cleaned.schema[column].dataType == schemas.TIMESTAMP
        return regexp_replace(text, " 00:00:00$", "") if is_timestamp else text

    mapping_structs = [
        struct(
            lit(column).alias("column_name"),
            format_as_string(f"raw_{column}").alias("raw_value"),
            format_as_string(column).alias("clean_value"),
        )
        for column in columns
    ]
    return (
        cleaned.select(inline(array(*mapping_structs)))
        .groupBy("column_name", "raw_value", "clean_value")
        .agg(count("*").alias("row_count"))
        .withColumn("changed", is_distinct_from(col("raw_value"), col("clean_value")))
    )


def _sum_per_column(effects: DataFrame) -> DataFrame:
    sums = effects.agg(
        *(total(col(rule).cast("int")).alias(rule) for rule in effects.columns)
    )
    return sums.unpivot([], effects.columns, "rule", "row_count")


def _add_raw_columns(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {f"raw_{column}": col(column) for column in bronze.columns}
    )


def _is_changed(column: str) -> Column:
    return is_distinct_from(col(column), col(f"raw_{column}"))


def _is_nulled(column: str) -> Column:
    return col(column).isNull() & col(f"raw_{column}").isNotNull()


def _flag_customer_effects(bronze: DataFrame) -> DataFrame:
    # Count superseded records as +1 per record with an ID and -1 per record left after deduplication.
    raw_flags = bronze.select(
        col("cst_id").isNull().alias("null_id"),
        col("cst_id").isNotNull().cast("int").alias("superseded"),
    )
    cleaned_flags = silver.clean_customers(bronze).select(
        lit(-1).alias("superseded"),
        (col("cst_marital_status") == UNKNOWN).alias("marital_unknown"),
        (col("cst_gndr") == UNKNOWN).alias("gender_unknown"),
    )
    return union_by_name([raw_flags, cleaned_flags])


def _flag_product_effects(bronze: DataFrame) -> DataFrame:
    return silver.clean_products(_add_raw_columns(bronze)).select(
        col("raw_prd_cost").isNull().alias("cost_filled"),
        (col("prd_line") == UNKNOWN).alias("line_unknown"),
        is_distinct_from(col("prd_end_dt"), col("raw_prd_end_dt").cast("date")).alias(
            "end_changed"
        ),
    )


def _flag_sales_effects(bronze: DataFrame) -> DataFrame:
    return silver.clean_sales(_add_raw_columns(bronze)).select(
        any_of(map(_is_nulled, silver.SALES_DATE_COLUMNS)).alias("date_nulled"),
        _is_changed("sls_sales").alias("amount_changed"),
        _is_changed("sls_price").alias("price_changed"),
    )


def _flag_demographics_effects(bronze: DataFrame, as_of: dt.date) -> DataFrame:
    return silver.clean_demographics(_add_raw_columns(bronze), as_of).select(
        _is_changed("cid").alias("prefix_removed"),
        _is_nulled("bdate").alias("future_birth_date"),
    )


def _flag_location_effects(bronze: DataFrame) -> DataFrame:
    is_unknown = col("cntry") == UNKNOWN
    return silver.clean_locations(bronze).select(is_unknown.alias("country_unknown"))
