"""Duplicate detection and identity resolution for the customer dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, trim, when

from smeltery.functions.text import null_if_empty
from smeltery.operators.graph import connected_components, build_shared_value_edges
from smeltery.operators.joins import join_dimension
from smeltery.operators.similarity import find_pairs_within_one_edit
from smeltery.sources.scratch import materialize


def find_likely_duplicates(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and first name, and last names within one edit."""
    normalized = _lowercase_names(customers.filter(_has_name_and_birth_date()))
    pairs = find_pairs_within_one_edit(
        normalized, "customer_id", ["birth_date", "first_name"], "last_name"
    )
    return pairs.withColumnRenamed("distance", "name_distance")


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each customer's master ID (the smallest ID in its cluster) and cluster size.

    IDs are in the same cluster if they are linked, directly or transitively, by a shared customer
    number or a shared full name and birth date.
    """
    person_key = struct("birth_date", "first_name", "last_name")
    match_keys = materialize(
        _lowercase_names(customers).select(
            "customer_id",
            null_if_empty(trim("customer_number")).alias("number"),
            when(_has_name_and_birth_date(), person_key).alias("person"),
        )
    )
    edges = build_shared_value_edges(
        match_keys, "customer_id", [col("number"), col("person")]
    )
    duplicates = connected_components(edges).toDF("customer_id", "master_id")
    cluster_sizes = duplicates.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    masters = cluster_sizes.withColumn("customer_id", col("master_id"))
    clustered = join_dimension(duplicates, cluster_sizes, "master_id").unionByName(
        masters
    )
    return match_keys.join(clustered, "customer_id", "left").select(
        "customer_id",
        coalesce("master_id", "customer_id").alias("master_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _has_name_and_birth_date() -> Column:
    has_full_name = (col("first_name") != "") & (col("last_name") != "")
    return has_full_name & col("birth_date").isNotNull()


def _lowercase_names(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {name: lower(name) for name in ("first_name", "last_name")}
    )
