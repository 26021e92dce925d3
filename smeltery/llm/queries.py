"""Queries that run each operator with default settings on the full tables of a corpus folder.

A corpus folder contains `documents.parquet` and, for some queries, `benchmark.parquet` or
`pages.parquet`. An optional `labels.parquet` provides `toxic` labels for some documents. Where an
operator returns text or token ids, its query returns hashes instead, which are small enough to
store and compare between runs.
"""

import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, crc32, length, sha2, size

from smeltery.llm.common import ragged
from smeltery.llm.common.documents import read_optional_table, read_table
from smeltery.llm.dedup.lines import apply_bitmaps, build_keep_bitmaps
from smeltery.llm.dedup.near_duplicates import cluster_near_duplicates
from smeltery.llm.leakage.decontamination import flag_contaminated
from smeltery.llm.ngrams.scoring import score_documents
from smeltery.llm.ngrams.training import train_language_model
from smeltery.llm.quality.classifier import classify_quality, train_quality_model
from smeltery.llm.quality.rules import evaluate_quality_rules
from smeltery.llm.tokens.bpe import decode_documents, encode_documents
from smeltery.llm.tokens.counts import count_tokens
from smeltery.llm.tokens.files import read_token_files, write_token_files
from smeltery.llm.web.extraction import extract_main_text
from smeltery.sources.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 2

# DuckDB reference queries that independently validate the parts of the results SQL can express.
_SQL = Path(__file__).with_name("sql")
LINE_DEDUP_SQL = _SQL / "line_dedup.sql"
WORD_AND_REPEAT_COUNTS_SQL = _SQL / "word_and_repeat_counts.sql"
WORD_FREQUENCY_SCORES_SQL = _SQL / "word_frequency_scores.sql"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's weak-label classifier score and its kept and toxic flags."""
    docs = read_table(spark, folder)
    labels = read_optional_table(spark, folder, "labels")
    return classify_quality(docs, train_quality_model(docs, toxicity_marks=labels))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return decode_documents(encode_documents(read_table(spark, folder))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark question, verbatim or with different values."""
    return flag_contaminated(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    docs = read_table(spark, folder).select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and kept flag."""
    return evaluate_quality_rules(read_table(spark, folder))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to binary files, then read back each document's offset and checksum."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids, offsets = ragged.from_list_array(id_lists)
        spans = zip(offsets.tolist(), offsets[1:].tolist())
        return pa.array(
            [zlib.crc32(ids[a:b].astype("<u4")) for a, b in spans], pa.int64()
        )

    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder), output_dir, END_OF_DOCUMENT_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        checksum("ids").alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest document id."""
    return cluster_near_duplicates(read_table(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a trigram model with one seventh of the documents held out, then score all of them."""
    docs = read_table(spark, folder)
    model_path = new_scratch_path(spark, "ngrams")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    train_language_model(docs.filter(~held_out), model_path)
    scores = score_documents(docs, model_path)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))
