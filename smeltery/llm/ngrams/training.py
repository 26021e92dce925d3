"""Count all n-grams in a corpus, without pruning, and write them as trie shards.

The output folder contains one array file per shard, a `shards` Parquet table listing those files,
and an array file with the model's `ShardDirectory`, which is written last.
"""

from collections.abc import Iterator
from dataclasses import fields, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, floor, inline, log2

from smeltery.llm.common import ragged
from smeltery.llm.common.array_files import write_arrays
from smeltery.llm.common.documents import sanitize_text
from smeltery.llm.common.hashing import mix64
from smeltery.llm.common.tasks import (
    Batches,
    Columns,
    eager_shuffle_cleanup,
    map_batches,
    map_groups,
    pieces,
    store,
)
from smeltery.llm.ngrams.directory import (
    LIGHT,
    NOTHING,
    ROOT,
    START,
    ShardDirectory,
    encode_edges,
    decode_edge_parents,
    tokenise,
)
from smeltery.llm.ngrams.parcels import deserialize_rows, serialize_rows
from smeltery.llm.ngrams.trie import build_shard
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.scratch import release_materialized

# Maximum number of words, and of heavy prefixes of each length, in the shard directory.
_MAX_DIRECTORY_ENTRIES = 2**20
_LANES_PER_SHARD = 8
_COUNT_CHUNK_BYTES = 2**22


def train_language_model(
    docs: DataFrame, model_dir: str, order: int = 3, shard_tokens: int = 2**19
) -> None:
    """Train a model of n-grams up to `order` words on all rows and write it to a new `model_dir`.

    Text is split on ASCII whitespace, A-Z is lowercased, and words are identified by 62-bit hashes.
    An end token is appended to every text, including empty and null ones. Duplicate rows are counted
    each time they occur. Empty input produces a model that assigns probability 1 to every token.

    Each shard is built in memory from about `shard_tokens` tokens, at roughly 250 bytes per token.
    This setting controls partitioning and does not affect scores.
    """
    if order < 2:
        raise ValueError("an n-gram model needs an order of at least 2")
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession, model_dir)
    if fs.exists(model_dir):
        raise FileExistsError(model_dir)
    fs.make_folder(model_dir)
    model_dir = fs.absolute(model_dir)
    texts = docs.select(sanitize_text().alias("text"))
    directory = _build_unigram_directory(texts, order, shard_tokens)
    for depth in range(1, order - 1):
        directory = _add_heavy_prefixes(texts, directory, depth)
    with eager_shuffle_cleanup(spark):
        _build_shards(texts, directory, model_dir).write.parquet(f"{model_dir}/shards")
    successor_counts = _count_heavy_prefix_successors(
        spark.read.parquet(f"{model_dir}/shards"), directory
    )
    directory = replace(directory, heavy_successors=successor_counts)
    arrays = {
        f.name: np.atleast_1d(getattr(directory, f.name)) for f in fields(directory)
    }
    write_arrays(model_dir, "directory", arrays)


def _build_unigram_directory(
    texts: DataFrame, order: int, shard_tokens: int
) -> ShardDirectory:
    """Count all words and build a shard directory whose heavy prefixes are unigrams."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in pieces(batches, 4 * _COUNT_CHUNK_BYTES):
            hashes = [tokenise(chunk["text"])[0] for chunk in pieces([batch])]
            yield np.unique(np.concatenate(hashes), return_counts=True)

    word_counts = _sum_counts_by_key(
        map_batches(texts, count_words, "key long, count long")
    )
    n_words, n_tokens = (
        word_counts.filter(col("key") != START).agg(count("*"), F.sum("count")).first()
    )
    hashes, counts = _collect_top_keys(word_counts, 2)
    lane_tokens = max(shard_tokens // _LANES_PER_SHARD, 1)
    heavy_counts = np.append(0, counts[counts > lane_tokens])
    return ShardDirectory(
        order=order,
        n_tokens=n_tokens or 0,
        n_words=n_words,
        n_shards=(n_tokens or 0) // shard_tokens + 1,
        lane_tokens=lane_tokens,
        frequent=hashes,
        heavy_links=encode_edges(ROOT, np.arange(len(heavy_counts))),
        heavy_counts=heavy_counts,
        heavy_successors=np.zeros(0, np.int64),
    )


def _add_heavy_prefixes(
    texts: DataFrame, directory: ShardDirectory, depth: int
) -> ShardDirectory:
    """Add heavy prefixes of `depth` + 1 words. Each extends a heavy prefix with a heavy word."""
    n_heavy_words = (
        np.count_nonzero(decode_edge_parents(directory.heavy_links) == ROOT) - 1
    )
    if not n_heavy_words:
        return directory
    directory_bc = texts.sparkSession.sparkContext.broadcast(directory)

    def count_prefixes(batches: Batches) -> Iterator[Columns]:
        for chunk in pieces(batches, _COUNT_CHUNK_BYTES):
            windows = directory_bc.value.windows(*tokenise(chunk["text"]))
            windows = windows[
                (windows[:, depth] != NOTHING) & (windows[:, depth] <= n_heavy_words)
            ]
            prefix_ids = directory_bc.value.heavy_prefixes(windows)[depth - 1].astype(
                np.int64
            )
            edges = encode_edges(prefix_ids, windows[:, depth])
            yield np.unique(edges[prefix_ids != LIGHT], return_counts=True)

    prefix_counts = _sum_counts_by_key(
        map_batches(texts, count_prefixes, "key long, count long")
    )
    edges, counts = _collect_top_keys(prefix_counts, directory.lane_tokens + 1)
    sort_indices = np.argsort(edges)
    return replace(
        directory,
        heavy_links=np.append(directory.heavy_links, edges[sort_indices]),
        heavy_counts=np.append(directory.heavy_counts, counts[sort_indices]),
    )


def _sum_counts_by_key(counts: DataFrame) -> DataFrame:
    return store(counts.groupBy("key").agg(F.sum("count").alias("count")))


def _collect_top_keys(
    counts: DataFrame, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the top keys and their counts, up to the directory size limit. Releases `counts`."""
    candidates = counts.filter(col("count") >= min_count)
    log2_bucket = floor(log2("count"))
    n_entries, cutoff_bucket = 0, -1
    for bucket, n_keys in sorted(
        candidates.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        n_entries += n_keys
        if n_entries > _MAX_DIRECTORY_ENTRIES:
            cutoff_bucket = max(cutoff_bucket, bucket)
    top_keys = candidates.filter(log2_bucket > cutoff_bucket).toArrow()
    release_materialized(counts)
    top_keys = top_keys.sort_by([("count", "descending"), ("key", "ascending")])
    return top_keys["key"].to_numpy(), top_keys["count"].to_numpy()


def _build_shards(
    texts: DataFrame, directory: ShardDirectory, model_dir: str
) -> DataFrame:
    """Pre-aggregate window counts per text chunk, shuffle them by shard, and write the tries."""
    directory_bc = texts.sparkSession.sparkContext.broadcast(directory)
    row_width = directory.order + 1

    def partition_windows(batches: Batches) -> Iterator[Columns]:
        for chunk in pieces(batches, _COUNT_CHUNK_BYTES // 2):
            windows = directory_bc.value.windows(*tokenise(chunk["text"]))
            rows = _sum_duplicate_rows(
                np.column_stack([windows, np.ones(len(windows), np.int64)])
            )
            shard_ids = directory_bc.value.shards(rows)
            sort_indices = ragged.stable_argsort(shard_ids)
            shard_offsets = ragged.find_run_offsets(shard_ids[sort_indices])
            yield shard_ids[sort_indices[shard_offsets[:-1]]], serialize_rows(
                rows.take(sort_indices, axis=0), shard_offsets
            )

    def write_shard(batches: Batches) -> Iterator[Columns]:
        rows = np.zeros((0, row_width), np.int64)
        for chunk in pieces(batches, 2 * _COUNT_CHUNK_BYTES, "windows"):
            rows = np.concatenate(
                [
                    _sum_duplicate_rows(rows),
                    deserialize_rows(chunk["windows"], row_width),
                ]
            )
        arrays, successor_counts = build_shard(
            rows[:, :-1], rows[:, -1], directory_bc.value
        )
        shard_id = chunk["shard"][0].as_py()
        heavy_ids = np.flatnonzero(successor_counts)
        file_name = write_arrays(model_dir, f"shard-{shard_id:08d}", arrays)
        yield [shard_id], [file_name], [heavy_ids], [successor_counts[heavy_ids]]

    payloads = map_batches(texts, partition_windows, "shard long, windows binary")
    schema = "shard long, file string, heavy array<long>, successors array<long>"
    return map_groups(payloads, "shard", write_shard, schema)


def _sum_duplicate_rows(rows: np.ndarray) -> np.ndarray:
    """Sum the last column, grouping by all other columns."""
    hashes = np.zeros(len(rows), np.uint64)
    for key_column in rows.T[:-1]:
        hashes = mix64(hashes + key_column.view(np.uint64))
    rows = rows.take(np.argsort(hashes), axis=0)
    group_offsets = ragged.find_run_offsets(*rows.T[:-1])
    aggregated = rows.take(group_offsets[:-1], axis=0)
    aggregated[:, -1] = ragged.segment_sums(rows[:, -1], group_offsets)
    return aggregated


def _count_heavy_prefix_successors(
    shards: DataFrame, directory: ShardDirectory
) -> np.ndarray:
    """Count the distinct successors of each heavy prefix.

    The counts are additive because each light successor is stored in exactly one shard and each
    heavy successor is stored in the directory.
    """
    partial_counts = shards.select(inline(arrays_zip("heavy", "successors")))
    heavy_ids, light_successor_counts = (
        partial_counts.groupBy("heavy").sum("successors").toArrow().columns
    )
    edges = directory.heavy_links
    successor_counts = np.bincount(decode_edge_parents(edges[1:]), minlength=len(edges))
    successor_counts[heavy_ids.to_numpy()] += light_successor_counts.to_numpy()
    return successor_counts
