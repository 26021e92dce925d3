"""Score documents with an n-gram model that is too large to fit on a single executor.

Lookup requests are shuffled to the model's shards instead of broadcasting the model. For each chunk
of documents, every token's window is routed to the shard that would contain it. A task memory-maps
that shard's file and runs the lookups. The results are then restored to the chunk's token order,
where adjacent windows provide every context length for each token.
"""

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from smeltery.llm.common import ragged
from smeltery.llm.common.array_files import mmap_arrays
from smeltery.llm.common.documents import text_hash, select_texts
from smeltery.llm.common.tasks import (
    Batches,
    Columns,
    groups,
    map_batches,
    map_groups,
    pieces,
    store,
)
from smeltery.llm.ngrams.directory import ShardDirectory, tokenise
from smeltery.llm.ngrams.parcels import deserialize_rows, serialize_rows
from smeltery.llm.ngrams.smoothing import PROBABILITIES
from smeltery.llm.ngrams.trie import Shard
from smeltery.operators.joins import can_broadcast
from smeltery.operators.shaping import union_by_name
from smeltery.sources.filesystem import FileSystem

_CHUNK_BYTES = 2**21
_LOOKUP_CHUNK_BYTES = 2**19
# A payload has `size` rows, each starting with its token's delta-encoded position.
# One payload per chunk also includes the chunk's document IDs and lengths.
_PAYLOAD_SCHEMA = (
    "chunk long, doc_ids array<long>, lengths array<long>, size long, rows binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(docs: DataFrame, model_dir: str, waves: int = 2) -> DataFrame:
    """Score every row with a model written by `train_language_model`.

    Returns `doc_id`, `n_tokens` (including the end token), `n_known` (tokens seen in training), the
    model's `train_tokens`, and two log10 probabilities: `base_score` from add-one smoothed unigrams
    and `score` from the n-grams. An empty or null text consists of only the end token. Duplicate
    rows and null IDs are preserved.

    Lookup requests and results take about twice the size of the raw text. To reduce disk usage,
    documents are split across `waves` passes, each of which frees its shuffle files before the next.
    """
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession, model_dir)
    model_path = fs.absolute(model_dir)
    directory = _read_directory(fs, model_path)
    directory_bc = spark.sparkContext.broadcast(directory)
    shard_files = spark.read.parquet(f"{model_path}/shards").select("shard", "file")

    def score_texts(texts: DataFrame) -> DataFrame:
        # Sort so that a retried task produces the same chunks as the failed attempt.
        sorted_texts = texts.sortWithinPartitions("doc_id", text_hash())
        requests = map_batches(
            sorted_texts,
            lambda b: _build_lookup_requests(b, directory_bc.value),
            f"{_PAYLOAD_SCHEMA}, shard long",
        )
        routed_requests = _route_requests(requests, shard_files).sortWithinPartitions(
            "shard"
        )
        lookup_results = map_batches(
            routed_requests,
            lambda b: _run_shard_lookups(b, directory_bc.value, model_path),
            f"{_PAYLOAD_SCHEMA}, codes binary",
        )
        return store(
            map_groups(
                lookup_results,
                "chunk",
                lambda b: _aggregate_scores(b, directory_bc.value),
                _SCORES_SCHEMA,
            )
        )

    wave_col = pmod(xxhash64("doc_id"), waves)
    scores = union_by_name(
        score_texts(select_texts(docs.filter(wave_col == wave_id)))
        for wave_id in range(waves)
    )
    return scores.withColumn(
        "train_tokens", lit(directory.n_tokens).cast("long")
    ).select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _read_directory(fs: FileSystem, model_dir: str) -> ShardDirectory:
    path = fs.last_match(f"{model_dir}/directory-*.bin")
    if path is None:
        raise FileNotFoundError(f"there is no finished model in {model_dir}")
    arrays = mmap_arrays(path)
    int_fields = {
        f.name: arrays[f.name].item() for f in fields(ShardDirectory) if f.type is int
    }
    return ShardDirectory(**{**arrays, **int_fields})


def _route_requests(requests: DataFrame, shard_files: DataFrame) -> DataFrame:
    """Partition requests by shard and join the shard file names, using a single shuffle.

    Any number of tasks can memory-map a shard. Both join strategies let adaptive query execution
    split a skewed partition.
    """
    if can_broadcast(shard_files):
        return requests.hint("rebalance", "shard").join(
            broadcast(shard_files), "shard", "left"
        )
    return requests.join(shard_files.hint("merge"), "shard", "left")


def _build_lookup_requests(
    batches: Batches, directory: ShardDirectory
) -> Iterator[Columns]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, chunk in enumerate(pieces(batches, _CHUNK_BYTES), first_chunk_id):
        hashes, offsets = tokenise(chunk["text"])
        windows = directory.windows(hashes, offsets)
        shard_ids = directory.shards(windows)
        positions = ragged.stable_argsort(shard_ids)
        shard_offsets = ragged.find_run_offsets(shard_ids[positions])
        deltas = np.diff(positions, prepend=0)
        deltas[shard_offsets[:-1]] = positions[shard_offsets[:-1]]
        metadata_offsets = ragged.lengths_to_offsets(
            (positions[shard_offsets[:-1]] == 0) * len(chunk)
        )
        yield (
            np.full(len(shard_offsets) - 1, chunk_id),
            ragged.to_list_array(chunk["doc_id"], metadata_offsets),
            ragged.to_list_array(np.diff(offsets), metadata_offsets),
            np.diff(shard_offsets),
            serialize_rows(
                np.column_stack([deltas, windows.take(positions, axis=0)]),
                shard_offsets,
            ),
            shard_ids[positions[shard_offsets[:-1]]],
        )


def _run_shard_lookups(
    batches: Batches, directory: ShardDirectory, model_dir: str
) -> Iterator[Columns]:
    for _, requests in groups(batches, "shard"):
        shard = None
        for batch in pieces(requests, _LOOKUP_CHUNK_BYTES, "rows"):
            file_name = batch["file"][0].as_py()
            shard = shard or Shard(
                file_name and mmap_arrays(f"{model_dir}/{file_name}"), directory
            )
            rows = deserialize_rows(batch["rows"], directory.order + 1)
            counts, codes = shard.look_up(rows[:, 1:])
            payload_offsets = ragged.lengths_to_offsets(batch["size"].to_numpy())
            yield (
                *batch.select(["chunk", "doc_ids", "lengths", "size"]).columns,
                serialize_rows(np.column_stack([rows[:, 0], counts]), payload_offsets),
                ragged.to_binary_array(codes.ravel(), payload_offsets * codes[0].size),
            )


def _aggregate_scores(batches: Batches, directory: ShardDirectory) -> Iterator[Columns]:
    chunk = pa.concat_batches(list(batches))
    sizes = chunk["size"].to_numpy()
    rows = deserialize_rows(chunk["rows"], 2)
    prefix_sums = ragged.lengths_to_offsets(rows[:, 0])
    sort_indices = np.empty(len(rows), np.int64)
    positions = prefix_sums[1:] - np.repeat(
        prefix_sums[ragged.lengths_to_offsets(sizes)[:-1]], sizes
    )
    sort_indices[positions] = np.arange(len(rows))
    counts = rows[sort_indices, 1]
    codes = (
        ragged.from_binary_array(chunk["codes"])[0]
        .reshape(len(rows), -1, 2)
        .take(sort_indices, axis=0)
    )

    unigram_probs = (counts + 1) / (directory.n_tokens + directory.n_words + 1)
    ngram_probs = unigram_probs.copy()
    for context_length in range(1, directory.order):
        backoffs, discounted_probs = PROBABILITIES[
            codes[:-context_length, context_length - 1].T
        ]
        ngram_probs[context_length:] = (
            discounted_probs + backoffs * ngram_probs[context_length:]
        )

    offsets = ragged.lengths_to_offsets(chunk["lengths"].flatten().to_numpy())
    doc_starts = offsets[:-1]
    counts[doc_starts], unigram_probs[doc_starts], ngram_probs[doc_starts] = 0, 1, 1
    token_metrics = counts > 0, np.log10(unigram_probs), np.log10(ngram_probs)
    doc_totals = (ragged.segment_sums(values, offsets) for values in token_metrics)
    yield chunk["doc_ids"].flatten(), np.diff(offsets) - 1, *doc_totals
