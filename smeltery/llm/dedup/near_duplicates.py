"""Cluster exact and near-duplicate documents transitively using locality-sensitive hashing (LSH).

1. Compute a ProbMinHash signature for each document and remove exact duplicates.
2. Assign documents whose signatures match on an entire band to the same bucket.
3. Compare each document with the leader (smallest id) of each of its buckets. This resolves a
   group of near-duplicates in time linear in its size.
4. Buckets that still span several clusters may contain more matches. In oversized buckets, such
   as those caused by shared boilerplate, prune documents with too much unique text to match.
5. Split the rest into bounded-size tiles. Compare documents outside the bucket's largest cluster
   with all others, first by signature and then, if the signatures are similar, by text.

Every edge is verified against the exact similarity of the two texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    substring,
    when,
    xxhash64,
)

from smeltery.llm.common.documents import text_hash, select_texts
from smeltery.llm.common.tasks import Columns, map_texts, store
from smeltery.llm.dedup.components import find_connected_components
from smeltery.llm.dedup.probminhash import (
    SimilarityConfig,
    compute_fingerprints,
    build_shingle_bags,
    compute_signatures,
)
from smeltery.llm.dedup.tiles import (
    MIN_LOAD,
    build_leader_tiles,
    find_unresolved_candidates,
    build_unresolved_tiles,
    screen_tiles,
    verify_tiles,
)
from smeltery.operators.joins import join_dimension
from smeltery.operators.versions import get_first_per_key
from smeltery.sources.scratch import release_materialized

# Short texts need many ProbMinHash iterations, which are cheapest when vectorized over many texts.
_SKETCH_CHUNK_BYTES = 2**22


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its near-duplicate cluster.

    Case and whitespace are ignored. Texts shorter than a shingle match only exact duplicates, and
    all empty and null texts form one cluster. Duplicate rows share a cluster, as do different
    texts whose exact-duplicate groups have the same smallest id. Rows with a null id are excluded
    from matching and get a null `class_id`.
    """
    texts = select_texts(docs)
    sketches = store(_compute_sketches(texts, config))
    unique_sketches = store(
        sketches.filter(col("doc_id").isNotNull())
        .groupBy("fingerprint", "signature", "load")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = _get_bucket_members(unique_sketches, config)
    candidate_texts = store(_get_member_texts(texts, members))
    initial_components = find_connected_components(
        verify_tiles(build_leader_tiles(members), candidate_texts, config)
    )
    clustered_members = store(_with_cluster_id(members, initial_components))
    tiles = build_unresolved_tiles(
        *find_unresolved_candidates(clustered_members, candidate_texts, config)
    )
    extra_edges = verify_tiles(
        screen_tiles(tiles, unique_sketches, config), candidate_texts, config
    )
    components = find_connected_components(initial_components.union(extra_edges))
    clusters = _with_cluster_id(unique_sketches, components).select(
        "fingerprint", "class_id"
    )
    cluster_id = when(col("doc_id").isNotNull(), col("class_id")).alias("class_id")
    result = store(
        join_dimension(sketches, clusters, "fingerprint").select("doc_id", cluster_id)
    )
    release_materialized(
        sketches,
        unique_sketches,
        members,
        clustered_members,
        candidate_texts,
        tiles,
        initial_components,
        components,
    )
    return result


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, plus all null-id rows.

    Texts are evaluated independently, so sharing an id neither deduplicates unrelated texts nor
    merges their clusters. Ties between near-duplicates with the same id go to the smallest text hash.
    """
    keyed_docs = (
        docs.select(struct("*").alias("doc"), col("doc_id").cast("long"), text_hash())
        .dropna(subset="doc_id")
        .select("doc", struct("doc_id", "text_hash").alias("key"))
        .withColumn("node", xxhash64("key"))
    )
    clusters = cluster_near_duplicates(
        keyed_docs.selectExpr("node as doc_id", "doc.text"), config
    )
    representatives = store(
        clusters.withColumnRenamed("doc_id", "node")
        .distinct()
        .join(keyed_docs.select("node", "key").distinct(), "node")
        .groupBy("class_id")
        .agg(min_by("node", "key").alias("node"))
    )
    release_materialized(clusters)
    distinct_docs = get_first_per_key(keyed_docs, ["node"], [col("key")])
    deduplicated = distinct_docs.join(representatives, "node", "left_semi").select(
        "doc.*"
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        bags = build_shingle_bags(texts, config.shingle_words)
        matrices = compute_fingerprints(bags), compute_signatures(
            bags, config.registers
        )
        binary_columns = ([row.tobytes() for row in matrix] for matrix in matrices)
        return [*binary_columns, np.diff(bags.offsets) + MIN_LOAD]

    return map_texts(
        texts,
        sketch_batch,
        "fingerprint binary, signature binary, load long",
        _SKETCH_CHUNK_BYTES,
    )


def _get_bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return members of multi-document LSH buckets, with the bucket's `leader` and `bucket_load`."""
    band_bytes = 2 * config.band_registers
    bucket_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(config.bands)
    ]
    doc_buckets = sketches.select(
        "doc_id", "load", explode(array(*bucket_hashes)).alias("bucket")
    )
    shared_buckets = store(
        doc_buckets.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("leader"),
            F.sum("load").alias("bucket_load"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .drop("n")
    )
    members = store(join_dimension(doc_buckets, shared_buckets, "bucket", "inner"))
    release_materialized(shared_buckets)
    return members


def _get_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members' texts, dropping duplicate rows as they would all land in the same tile."""
    return join_dimension(
        texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()


def _with_cluster_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_dimension(
        rows, components.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    return joined.withColumn("class_id", coalesce("root", "doc_id")).drop("root")
