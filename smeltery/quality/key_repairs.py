"""Suggested fixes for join keys that fail to match only because of inconsistent formatting.

The warehouse joins on exact keys only. These reports show what matching on normalized keys would
recover, to help prioritize corrections in the source systems.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, regexp_replace, upper

from smeltery.functions.text import null_if_empty
from smeltery.operators.joins import join_dimension
from smeltery.operators.shaping import add_label_columns, union_by_name
from smeltery.reports.common import line_count, revenue
from smeltery.schemas import DEMOGRAPHICS, LOCATIONS
from smeltery.sources.scratch import materialize
from smeltery.warehouse.silver import ERP_CUSTOMER_PREFIX


def find_misspelled_product_keys(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find sales product keys that match only after normalization, with the affected revenue."""
    product_sales = lines.groupBy("product_key").agg(line_count(), revenue())
    return _suggest_key_matches(
        product_sales, products, "product_key", _normalize_key("product_key")
    )


def find_misspelled_customer_numbers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """For each ERP table, find CRM customer numbers that match only after normalization."""
    key = "customer_number"
    crm_counts = customers.groupBy(col("cst_key").alias(key)).agg(
        count("*").alias("customers")
    )
    match_key = regexp_replace(_normalize_key(key), f"^({ERP_CUSTOMER_PREFIX})+", "")
    return union_by_name(
        add_label_columns(
            _suggest_key_matches(
                crm_counts, erp.select("cid").toDF(key), key, match_key
            ),
            table_name=name,
        )
        for name, erp in ((DEMOGRAPHICS, demographics), (LOCATIONS, locations))
    )


def _normalize_key(key: str) -> Column:
    return upper(regexp_replace(key, r"[^\p{L}\p{N}]", ""))


def _suggest_key_matches(
    source: DataFrame, reference: DataFrame, key: str, match_key: Column
) -> DataFrame:
    """Return `source` rows that match `reference` on the normalized `match_key` but not on `key`.

    Adds the smallest matching key as `suggested_key` and the number of distinct matching keys as
    `candidates`.
    """
    unmatched = materialize(
        source.join(reference.select(key).distinct(), key, "left_anti")
    )
    suggestions = reference.groupBy(null_if_empty(match_key).alias("essence")).agg(
        F.min(key).alias("suggested_key"), count_distinct(key).alias("candidates")
    )
    return join_dimension(
        unmatched.withColumn("essence", match_key), suggestions, "essence", "inner"
    ).drop("essence")
