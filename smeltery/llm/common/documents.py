"""Helpers for reading corpus tables and joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from smeltery.operators.joins import JoinType, join_dimension
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.snapshot import snapshot_path


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a full table from a corpus folder, which stores each table as `<table>.parquet`."""
    return spark.read.parquet(snapshot_path(folder, table))


def read_optional_table(
    spark: SparkSession, folder: str, table: str
) -> DataFrame | None:
    """Read a full table from a corpus folder, or return None if it does not exist."""
    path = snapshot_path(folder, table)
    return (
        read_table(spark, folder, table)
        if FileSystem(spark, path).exists(path)
        else None
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's `doc_id` and full sanitized `text`, plus any `extra_cols`."""
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def text_hash() -> Column:
    """Hash `text` to distinguish documents with duplicate or null ids."""
    return xxhash64("text").alias("text_hash")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: JoinType = "left"
) -> DataFrame:
    """Join documents to `results`, which has one row per `doc_id` and `text_hash`.

    Each document is nested in a `doc` struct to avoid column name collisions.
    """
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        struct(col("doc_id").cast("long").alias("doc_id"), text_hash()).alias("key"),
    )
    keyed_results = results.withColumn("key", struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )
    return join_dimension(keyed_docs, keyed_results, "key", how).drop("key")
