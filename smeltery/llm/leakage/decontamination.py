"""Detect documents that contain benchmark questions, verbatim or with substituted values.

Template windows are hashed on both sides and joined on the hash. A document's windows that hit
the same item at the same alignment form a match. A match is valid if its slot bindings are
consistent: equal values in the item are equal in the document, and distinct names stay distinct.

Nearly all corpus windows match nothing, so a Bloom filter of the benchmark's windows drops them
before the join, with no false negatives. Skewed join keys, from questions that appear in many
documents, are salted unless the benchmark is small enough to broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from smeltery.llm.common import ragged
from smeltery.llm.common.documents import (
    text_hash,
    select_texts,
    sanitize_text,
    join_document_results,
)
from smeltery.llm.common.hashing import hash_windows, remaining_lengths
from smeltery.llm.common.tasks import Batches, Columns, map_batches, pieces, store
from smeltery.llm.leakage.templates import (
    NAME,
    WORD,
    TokenizedTexts,
    tokenize_literal_and_template,
)
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import release_materialized

_WINDOW_COLUMNS = (
    "width int, templated boolean, window long, position int, n_tokens int,"
    " slots array<struct<step: int, kind: tinyint, value: long>>"
)
_MATCH_KEYS = (
    "doc_id",
    "text_hash",
    "item_id",
    "item_hash",
    "templated",
    "item_tokens",
)

# Cap the broadcast Bloom filter at 64 MB. Saturation only lets more false positives into the join.
_MAX_FILTER_WORDS = 2**23
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)

# Takes tokenized texts, window hashes and a width; returns the start indices of selected windows.
WindowSelector = Callable[[TokenizedTexts, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting benchmark leakage.

    Windows span `window` tokens, or the whole item if it is shorter. Windows with fewer than
    `min_words` non-slot tokens are ignored as too generic. A document leaks an item if its matches
    cover at least `min_tokens` of the item's tokens, or at least a `min_share` fraction of them.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and leaked item of `benchmark` (`item_id`, `text`).

    Output columns are `doc_id`, `text_hash`, `item_id`, `coverage` (the fraction of the item
    matched) and `reparameterised` (whether any slot value in the best match differs from the item).
    Duplicate rows on either side count once. Rows with a shared or null id are evaluated
    independently by text. Items that are empty or have fewer than `min_words` words never match.
    """
    item_windows = store(_build_item_windows(benchmark, config))
    doc_windows = store(_build_document_windows(docs, item_windows))
    hits = join_dimension(doc_windows, item_windows, "window", "inner")
    n_covered = size(array_distinct(flatten(collect_set("covered"))))
    coverage = col("n_covered") / col("item_tokens")
    is_reparameterised = max_by("changed", struct(coverage, ~col("changed")))
    leaks = store(
        _aggregate_matches(hits)
        .filter(_slot_consistency(col("fillings")) >= config.min_consistency)
        .groupBy(*_MATCH_KEYS)
        .agg(n_covered.alias("n_covered"), bool_or("changed").alias("changed"))
        .filter(
            (col("n_covered") >= config.min_tokens) | (coverage >= config.min_share)
        )
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.max(coverage).alias("coverage"),
            is_reparameterised.alias("reparameterised"),
        )
    )
    release_materialized(item_windows, doc_windows)
    return leaks


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and a summary of its `find_leaks` results."""
    summary = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id", "text_hash")
        .agg(
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        join_document_results(docs.select("doc_id", "text"), summary)
        .select(
            "doc.doc_id",
            isnotnull("n_items").alias("contaminated"),
            *summary.columns[2:],
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that leak any benchmark item."""
    contaminated_keys = (
        find_leaks(docs, benchmark, config).select("doc_id", "text_hash").distinct()
    )
    return join_document_results(docs, contaminated_keys, "left_anti").select("doc.*")


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def select_informative(
        tokenized: TokenizedTexts, _: np.ndarray, width: int
    ) -> np.ndarray:
        lengths = np.diff(tokenized.offsets)
        matches_width = np.repeat(np.minimum(lengths, config.window) == width, lengths)
        starts = np.flatnonzero(
            matches_width & (remaining_lengths(tokenized.offsets) >= width)
        )
        words_before = ragged.lengths_to_offsets(tokenized.kinds == WORD)
        return starts[
            words_before[starts + width] - words_before[starts] >= config.min_words
        ]

    items = benchmark.select(
        "item_id", text_hash(), sanitize_text().alias("text")
    ).distinct()
    renames = {"text_hash": "item_hash", "position": "start", "n_tokens": "item_tokens"}
    widths = list(range(config.min_words, config.window + 1))
    return _extract_windows(items, widths, select_informative).withColumnsRenamed(
        renames | {"slots": "item_slots"}
    )


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    n_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )

    def select_candidates(
        tokenized: TokenizedTexts, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        filter_words = bloom_broadcast.value[hashes & (len(bloom_broadcast.value) - 1)]
        starts = np.flatnonzero(filter_words)
        for shift in _BLOOM_BIT_SHIFTS:
            starts = starts[
                filter_words[starts] >> (hashes[starts] >> shift & 63) & 1 == 1
            ]
        return starts[
            tokenized.offsets[tokenized.offsets.searchsorted(starts, "right")]
            >= starts + width
        ]

    windows = _extract_windows(
        select_texts(docs, text_hash()), widths, select_candidates
    )
    return windows.drop("width", "templated", "n_tokens")


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each window sets four bits of one 64-bit word."""
    filter_words = np.zeros(
        min(2 ** (8 * n_windows).bit_length(), _MAX_FILTER_WORDS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(window >> {shift} & 63))" for shift in _BLOOM_BIT_SHIFTS
    )
    word_idx = col("window").bitwiseAND(len(filter_words) - 1)
    indices, masks = (
        item_windows.groupBy(word_idx).agg(bit_or(expr(mask_sql))).toArrow().columns
    )
    filter_words[indices.to_numpy()] = masks.to_numpy()
    return filter_words.view(np.uint64)


def _extract_windows(
    texts: DataFrame, widths: list[int], selector: WindowSelector
) -> DataFrame:
    """Extract each text's selected literal and template windows, passing other columns through.

    The literal and template forms of a window never share a hash, even if it has no slots.
    """

    def generate_windows(batches: Batches) -> Iterator[Columns]:
        for chunk in pieces(batches):
            for templated, tokenized in enumerate(
                tokenize_literal_and_template(chunk["text"])
            ):
                for width in widths:
                    hashes = (
                        hash_windows(tokenized.tokens(), tokenized.offsets, width)
                        ^ templated
                    )
                    starts = selector(tokenized, hashes, width)
                    row_idx = tokenized.offsets.searchsorted(starts, "right") - 1
                    yield (
                        *chunk.drop_columns("text").take(row_idx).columns,
                        np.full(len(starts), width),
                        np.full(len(starts), bool(templated)),
                        hashes[starts].view(np.int64),
                        starts - tokenized.offsets[row_idx],
                        np.diff(tokenized.offsets)[row_idx],
                        _extract_slots(tokenized, starts, width),
                    )

    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    return map_batches(texts, generate_windows, f"{passthrough_ddl}, {_WINDOW_COLUMNS}")


def _extract_slots(
    tokenized: TokenizedTexts, starts: np.ndarray, width: int
) -> pa.ListArray:
    is_slot = tokenized.kinds[starts[:, None] + np.arange(width)] != WORD
    window_idx, step = np.nonzero(is_slot)
    token_idx = starts[window_idx] + step
    fields = {
        "step": step,
        "kind": tokenized.kinds[token_idx],
        "value": tokenized.values[token_idx].view(np.int64),
    }
    slots = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return ragged.to_list_array(slots, ragged.lengths_to_offsets(is_slot.sum(axis=1)))


def _aggregate_matches(hits: DataFrame) -> DataFrame:
    """Aggregate hits by alignment. Each alignment has at most one distinct hit per item window."""
    start = col("start")

    def build_binding(item_slot: Column, doc_slot: Column) -> Column:
        return struct(
            (start + item_slot["step"]).alias("place"),
            item_slot["kind"].alias("kind"),
            item_slot["value"].alias("asked"),
            doc_slot["value"].alias("found"),
        )

    def union_arrays(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    return (
        hits.groupBy(*_MATCH_KEYS, col("position") - start)
        .agg(
            union_arrays(sequence(start, start + col("width") - 1)).alias("covered"),
            union_arrays(zip_with("item_slots", "slots", build_binding)).alias(
                "fillings"
            ),
        )
        .withColumn(
            "changed", exists("fillings", lambda slot: slot["asked"] != slot["found"])
        )
    )


def _slot_consistency(bindings: Column) -> Column:
    """Return the fraction of slots that conflict with no earlier slot, or 1 if there are no slots."""

    def conflicts_with(slot: Column, earlier: Column) -> Column:
        same_item_value, same_doc_value = (
            slot[field] == earlier[field] for field in ("asked", "found")
        )
        is_comparable = (earlier["place"] < slot["place"]) & (
            earlier["kind"] == slot["kind"]
        )
        return is_comparable & when(same_item_value, ~same_doc_value).otherwise(
            same_doc_value & (slot["kind"] == NAME)
        )

    conflicts = F.filter(
        bindings,
        lambda slot: exists(bindings, lambda other: conflicts_with(slot, other)),
    )
    return 1 - size(conflicts) / greatest(size(bindings), lit(1))
