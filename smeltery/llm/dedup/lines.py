"""Line-level deduplication across documents, for boilerplate such as menus and licence notices.

Only line hashes are sorted, and the result is a small bitmap per document. The implementation
uses only built-in DataFrame functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    first,
    floor,
    length,
    lit,
    lower,
    map_from_entries,
    map_values,
    md5,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from smeltery.llm.common.documents import text_hash, join_document_results
from smeltery.llm.common.tasks import store
from smeltery.operators.skew import find_hot_keys
from smeltery.sources.scratch import release_materialized

_WHITESPACE = " \t\n\v\f\r"
_WORD_BITS = 64


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `doc_id`, `text_hash` and a `keep` bitmap for each document with lines to drop.

    Texts are split on line feeds. A line's deduplication key is the line with whitespace trimmed
    and A-Z lowercased. Lines whose key has at least `min_length` characters are kept only in the
    smallest `doc_id` containing that key, which retains every occurrence. Rows with the same id
    count as one document, and rows with a null id are excluded from deduplication.

    `keep` maps n to a 64-bit word whose bit i is set if line 64n + i is kept. All-ones words are
    omitted, as are documents that have only all-ones words.
    """
    lines = store(_hash_lines(docs, min_length))
    position = col("position")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), position % _WORD_BITS)
    bitmap_entries = sort_array(collect_list(struct("word", "bits")))
    bitmaps = store(
        _with_first_occurrence(lines)
        .filter(col("doc_id") > col("first_doc_id"))
        .groupBy("doc_id", "text_hash", _bitmap_word_index(position).alias("word"))
        .agg(bitwise_not(bit_or(bit_mask)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(map_from_entries(bitmap_entries).alias("keep"))
    )
    release_materialized(lines)
    return bitmaps


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a `doc` struct, with its `n_lines`, `n_dropped` and filtered `kept_text`.

    Empty or null text counts as one empty line, which is kept.
    """
    text = coalesce("doc.text", lit(""))
    keep_bitmap = col("keep")

    def should_keep_line(_: Column, position: Column) -> Column:
        word = coalesce(
            try_element_at(keep_bitmap, _bitmap_word_index(position)), lit(-1)
        )
        return bit_get(word, position % _WORD_BITS) == 1

    filtered_text = array_join(F.filter(split(text, "\n"), should_keep_line), "\n")
    zero_bit_counts = transform(
        map_values(keep_bitmap), lambda word: _WORD_BITS - bit_count(word)
    )
    n_dropped = aggregate(zero_bit_counts, lit(0), lambda acc, x: acc + x)
    return join_document_results(docs, bitmaps).select(
        "doc",
        size(split(text, "\n")).cast("long").alias("n_lines"),
        coalesce(n_dropped, lit(0)).cast("long").alias("n_dropped"),
        when(keep_bitmap.isNull(), text).otherwise(filtered_text).alias("kept_text"),
    )


def drop_duplicate_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove the duplicate lines identified by `build_keep_bitmaps`, preserving all rows.

    Text becomes empty if all its lines are dropped, and null text stays null. If an `n_chars`
    column exists, it is recomputed for rows whose text changes.
    """
    has_dropped_lines = col("n_dropped") > 0
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    doc = col("doc")
    for field in docs.schema:
        if field.name in updates:
            value = when(has_dropped_lines, updates[field.name].cast(field.dataType))
            doc = doc.withField(field.name, value.otherwise(col("doc")[field.name]))
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs, min_length))
    return deduplicated.select(doc.alias("doc")).select("doc.*")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of every line long enough to be deduplicated."""
    line = col("line")
    # On ASCII text, `lower` is equivalent to `translate` and several times faster.
    dedup_key = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    trimmed_lines = transform(
        split("text", "\n"), lambda raw_line: btrim(raw_line, lit(_WHITESPACE))
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), text_hash(), "text")
        .select(
            "doc_id", "text_hash", posexplode(trimmed_lines).alias("position", "line")
        )
        .filter(length(line) >= min_length)
        .select(
            "doc_id", "text_hash", "position", unhex(md5(dedup_key)).alias("line_hash")
        )
    )


def _with_first_occurrence(lines: DataFrame) -> DataFrame:
    """Add `first_doc_id` for each line hash, using a window over sorted range partitions.

    Hot keys would skew their partitions, so they are split off and reduced to their minimum
    `doc_id` before any shuffle. `find_hot_keys` returns at most 1,000, which bounds the broadcast.
    """
    is_hot = xxhash64("line_hash").isin(find_hot_keys(lines, "line_hash"))
    running_window = (
        Window.partitionBy("line_hash")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    non_hot_lines = (
        lines.filter(~is_hot)
        .repartitionByRange("line_hash")
        .sortWithinPartitions("line_hash", "doc_id", "position")
        .withColumn("first_doc_id", first("doc_id").over(running_window))
    )
    hot_lines = lines.filter(is_hot)
    first_doc_ids = hot_lines.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    return non_hot_lines.unionByName(
        hot_lines.join(broadcast(first_doc_ids), "line_hash")
    )


def _bitmap_word_index(position: Column) -> Column:
    return floor(position / _WORD_BITS).cast("int")
