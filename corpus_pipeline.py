"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the session, the previous stage's output, and the corpus directory. Its result is
written to shared storage and read back, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from smeltery.llm.common.documents import read_optional_table, read_table
from smeltery.llm.common.tasks import store
from smeltery.llm.dedup.lines import drop_duplicate_lines
from smeltery.llm.dedup.near_duplicates import drop_near_duplicates
from smeltery.llm.leakage.decontamination import drop_contaminated
from smeltery.llm.quality.classifier import drop_low_quality, train_quality_model
from smeltery.llm.tokens.bpe import decode_documents, encode_documents
from smeltery.sources.scratch import release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the weak-label classifier on the documents, then drop low-quality and toxic ones."""
    toxicity_labels = read_optional_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs, train_quality_model(docs, toxicity_marks=toxicity_labels)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    return drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a question from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, token `ids`, `n_tokens` and SHA-256 of the decoded text."""
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
