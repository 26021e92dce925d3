"""Compare the documents in an LSH bucket using bounded-size tiles, regardless of bucket size.

A tiles DataFrame has columns `tile`, `doc_id` and `class_id`, plus `left` and `right` flags (both
may be true). Left-side documents are compared with right-side documents from other clusters.
Candidate pairs are never materialized: a comparison returns only edges that merge two clusters.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from smeltery.functions.numbers import total
from smeltery.llm.common import ragged
from smeltery.llm.common.documents import text_hash
from smeltery.llm.common.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    pieces,
    store,
)
from smeltery.llm.dedup.probminhash import (
    SimilarityConfig,
    SimilarityBounds,
    probability_jaccard,
    build_shingle_bags,
)
from smeltery.operators.joins import join_dimension
from smeltery.operators.shaping import union_by_name
from smeltery.sources.scratch import release_materialized

# Target block size in shingles. Each document also adds a fixed overhead of MIN_LOAD.
_BLOCK_LOAD = 2**18
MIN_LOAD = 2**10
# Followers are compared only with their leader, so small blocks add almost no overhead.
_FOLLOWER_BLOCK_LOAD = 2**15
# Above this many blocks, pruning documents is cheaper than comparing them.
_CROWDED_BLOCKS = 4
# Skip pairs whose signature similarity is more than this many standard errors below the threshold.
_SCREENING_MARGIN = 5
_FLOAT_TOLERANCE = 1e-9


def build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing a bucket's leader (left) with a block of its other members (right)."""
    followers = (
        members.filter(col("doc_id") != col("leader"))
        .groupBy("leader", "doc_id")
        .agg(ceil(F.max("bucket_load") / _FOLLOWER_BLOCK_LOAD).alias("blocks"))
        .withColumn(
            "tile", xxhash64("leader", "blocks", pmod(xxhash64("doc_id"), "blocks"))
        )
    )
    exploded_pair = posexplode(array("leader", "doc_id")).alias("side", "doc_id")
    tile_members = followers.select("tile", exploded_pair)
    tile_columns = {
        "left": col("side") == 0,
        "right": col("side") == 1,
        "class_id": col("doc_id"),
    }
    return tile_members.distinct().withColumns(tile_columns).drop("side")


def find_unresolved_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the members that may still have a match, and the unresolved buckets to search."""
    unresolved_buckets = _find_unresolved_buckets(members)
    oversized_buckets = unresolved_buckets.filter(
        col("outer") > _CROWDED_BLOCKS
    ).select("bucket", "outer")
    if oversized_buckets.isEmpty():
        return members, unresolved_buckets
    flagged = join_dimension(members, oversized_buckets, "bucket")
    is_oversized = col("outer").isNotNull()
    texts_to_score = texts.join(
        flagged.filter(is_oversized).select("doc_id").distinct(), "doc_id"
    )
    scored = flagged.join(
        _compute_unique_shingle_ratios(texts_to_score, config), "doc_id", "left"
    )
    is_candidate = ~is_oversized | (
        1 - col("private") >= config.threshold - _FLOAT_TOLERANCE
    )
    candidates = store(scored.filter(is_candidate).select(*members.columns))
    release_materialized(unresolved_buckets)
    return candidates, _find_unresolved_buckets(candidates)


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple clusters.

    `largest` is the id of the largest cluster, `inner` is its block count, and `outer` is the
    block count of all other clusters combined.
    """
    cluster_loads = members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load")
    )
    return store(
        cluster_loads.groupBy("bucket")
        .agg(
            F.max(struct("load", "class_id"))["class_id"].alias("largest"),
            ceil(F.max("load") / _BLOCK_LOAD).alias("inner"),
            ceil((F.sum("load") - F.max("load")) / _BLOCK_LOAD).alias("outer"),
        )
        .filter(col("outer") > 0)
    )


def _compute_unique_shingle_ratios(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the fraction of each document's weight in shingles that no other text contains.

    One minus this fraction is an upper bound on its similarity to any of the other texts.
    """

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for chunk in pieces(batches):
            bags = build_shingle_bags(chunk["text"], config.shingle_words)
            doc_keys = chunk.drop_columns("text").take(ragged.segment_ids(bags.offsets))
            yield *doc_keys.columns, bags.shingles.view(np.int64), bags.shares()

    hashed_texts = texts.select("doc_id", text_hash(), "text")
    schema = "doc_id long, text_hash long, shingle long, share double"
    unique_shingles = (
        map_batches(hashed_texts, explode_shingles, schema)
        .groupBy("shingle")
        .agg(
            count("*").alias("n"),
            *(F.min(c).alias(c) for c in ("doc_id", "text_hash", "share")),
        )
        .filter(col("n") == 1)
    )
    by_text = union_by_name([unique_shingles, hashed_texts.drop("text")]).groupBy(
        "doc_id", "text_hash"
    )
    ratios = by_text.agg(total("share").alias("share"))
    return ratios.groupBy("doc_id").agg(F.min("share").alias("private"))


def build_unresolved_tiles(
    members: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    """Build tiles covering all cross-cluster pairs within each bucket, then release the inputs.

    Documents outside the bucket's largest cluster fill the first (outer) blocks, and that cluster
    fills the rest. Tile (i, j) has outer block i on the left and block j >= i on the right.
    """
    n_inner, n_outer, block, other_block = map(
        col, ("inner", "outer", "block", "other")
    )
    in_largest = col("class_id") == col("largest")
    doc_hash = xxhash64("doc_id")
    assigned_block = when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
        pmod(doc_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tiles = store(
        join_dimension(members, unresolved_buckets, "bucket", "inner")
        .withColumn("block", assigned_block)
        .withColumn("other", explode(paired_blocks))
        .select(
            xxhash64(
                "bucket", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            "doc_id",
            "class_id",
            (block <= other_block).alias("left"),
            (block >= other_block).alias("right"),
        )
    )
    release_materialized(members, unresolved_buckets)
    return tiles


def screen_tiles(
    tiles: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter each tile to documents whose signature is similar to one from another cluster.

    A pair that shares several buckets is considered only in the bucket of its first matching band.
    """
    threshold = config.threshold
    n_registers = config.registers
    std_error = math.sqrt(threshold * (1 - threshold) * n_registers)
    min_matches = threshold * n_registers - _SCREENING_MARGIN * std_error

    def screen_tile(batches: Batches) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches))
        cluster_ids, left, right = _split_tile_sides(tile)
        signatures = ragged.from_binary_array(tile["signature"])[0].view("<u2")
        signatures = signatures.reshape(len(tile), config.bands, config.band_registers)
        tile_band = (signatures == signatures[0]).all(axis=(0, 2)).argmax()
        matches = signatures[left, None] == signatures[right]
        is_candidate = (matches.sum(axis=(2, 3)) >= min_matches) & (
            cluster_ids[left, None] != cluster_ids[right]
        )
        is_candidate[is_candidate] = (
            ~matches[is_candidate][:, :tile_band].all(axis=2).any(axis=1)
        )
        if is_candidate.any():
            candidate_idx = np.union1d(
                left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
            )
            yield tile.select(columns).take(candidate_idx).columns

    columns = tiles.columns
    with_signatures = join_dimension(
        tiles, sketches.select("doc_id", "signature"), "doc_id", "inner"
    )
    return map_groups(with_signatures, "tile", screen_tile, tiles.schema)


def verify_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges verified by exact similarity, skipping pairs already connected in their tile."""
    threshold = config.threshold - _FLOAT_TOLERANCE

    def verify_tile(batches: Batches) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches))
        cluster_ids, left, right = _split_tile_sides(tile)
        bags = build_shingle_bags(tile["text"], config.shingle_words)
        bounds, edges = SimilarityBounds(bags), []
        for a in left:
            for b in right[
                (cluster_ids[right] != cluster_ids[a])
                & (bounds.to(a)[right] >= threshold)
            ]:
                is_cross_cluster = cluster_ids[b] != cluster_ids[a]
                if (
                    is_cross_cluster
                    and probability_jaccard(bags.of(a), bags.of(b)) >= threshold
                ):
                    edges.append((a, b))
                    cluster_ids[cluster_ids == cluster_ids[b]] = cluster_ids[a]
        if edges:
            yield tile["doc_id"].to_numpy()[np.array(edges).T]

    return map_groups(
        tiles.join(texts, "doc_id"), "tile", verify_tile, "first long, second long"
    )


def _split_tile_sides(
    tile: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's cluster id, the left-side row indices and the right-side row indices."""
    return (
        np.array(tile["class_id"]),
        np.flatnonzero(tile["left"]),
        np.flatnonzero(tile["right"]),
    )
