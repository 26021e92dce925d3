"""Fuzzy matching of strings within one edit, without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    xxhash64,
)

from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize

_ROWS_PER_CHUNK = 500


def find_pairs_within_one_edit(
    df: DataFrame, key: str, blocking_keys: Sequence[str], text: str
) -> DataFrame:
    """Find row pairs with equal `blocking_keys` whose non-null `text` is at most one edit apart.

    Returns `<key>_a` < `<key>_b` and their edit `distance`; `key` must be unique. Distinct
    spellings are matched first and only true matches are expanded to rows, in chunks, so the cost
    scales with the output size rather than with the largest block.
    """
    records = materialize(
        df.select(key, struct(*blocking_keys), text).toDF(key, "block", "text").dropna()
    )
    multi_row_blocks = (
        records.groupBy("block").count().filter(col("count") > 1).select("block")
    )
    candidates = materialize(
        join_dimension(records, multi_row_blocks, "block", "left_semi").select(
            key, struct("block", "text").alias("spelling")
        )
    )
    spellings = candidates.groupBy("spelling").agg(
        ceil(count("*") / _ROWS_PER_CHUNK).alias("chunks")
    )
    chunked_keys = join_dimension(candidates, spellings, "spelling", "inner").select(
        "spelling", pmod(xxhash64(key), "chunks"), key
    )
    pairs = _find_similar_spellings(spellings)
    for side in "ab":
        chunk_id = explode(sequence(lit(0), col(f"chunks_{side}") - 1))
        join_keys = [f"spelling_{side}", f"chunk_{side}"]
        pairs = pairs.withColumn(f"chunk_{side}", chunk_id).join(
            chunked_keys.toDF(*join_keys, side), join_keys
        )
    return pairs.filter((col("distance") == 1) | (col("a") < col("b"))).select(
        least("a", "b").alias(f"{key}_a"),
        greatest("a", "b").alias(f"{key}_b"),
        "distance",
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Pair each spelling with itself and, once per pair, with those one edit away in its block.

    Two strings are within one edit if and only if both match a pattern "prefix, at most one
    character, suffix". A string of n characters matches 2n + 1 patterns, and the number of
    spellings that share a pattern is bounded by the alphabet size.
    """
    text = col("spelling.text")
    split_index = col("cut")
    pattern = struct(
        col("spelling.block"),
        left(text, floor(split_index / 2).cast("int")).alias("head"),
        substr(text, ceil(split_index / 2).cast("int") + 1).alias("tail"),
    )
    splits = spellings.withColumn("cut", explode(sequence(lit(0), 2 * length(text))))
    patterns = splits.select(pattern, "spelling", "chunks")
    one_edit_pairs = (
        patterns.toDF("pattern", "spelling_a", "chunks_a")
        .join(patterns.toDF("pattern", "spelling_b", "chunks_b"), "pattern")
        .filter(col("spelling_a.text") < col("spelling_b.text"))
        .drop("pattern")
        .distinct()
        .withColumn("distance", lit(1))
    )
    return one_edit_pairs.union(
        spellings.select("spelling", "chunks", "spelling", "chunks", lit(0))
    )
