"""Binary file storage for a corpus as one stream of token ids, sorted by ascending `doc_id`.

Each file is an array file holding a contiguous range of complete documents: their token ids in
Simple-8b encoding, plus each document's `doc_id` and offset. The `manifest` Parquet table lists the
files and their stream offsets. It is written last, and unlisted files are not part of the corpus.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from smeltery.llm.common import ragged
from smeltery.llm.common.array_files import mmap_arrays, write_arrays
from smeltery.llm.common.documents import text_hash, select_texts
from smeltery.llm.common.tasks import Batches, Columns, map_batches, pieces, store
from smeltery.llm.tokens.counts import CachingTokenizer
from smeltery.llm.tokens.pretokens import PRETOKEN_CHUNK_BYTES
from smeltery.llm.tokens.simple8b import PackedIds, pack, unpack
from smeltery.llm.tokens.vocabulary import load_vocabulary
from smeltery.operators.ranking import add_running_totals
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.scratch import release_materialized

_READ_BATCH_IDS = 2**19
_FILES_PER_TASK = 4


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Tokenize each row, append `end_id`, and write the ids to `folder`, which must not exist.

    Empty or null text is stored as just `end_id`. Rows with a null `doc_id` sort first. Rows that
    share a `doc_id` are all stored, in an order that depends only on their text. Documents are
    range-partitioned by id in a single shuffle, and each task writes its own files.
    """
    spark = docs.sparkSession
    fs = FileSystem(docs.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    folder = fs.absolute(folder)
    tokenizer_bc = spark.sparkContext.broadcast(
        CachingTokenizer(load_vocabulary(tokenizer_path))
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, chunk in enumerate(pieces(batches, PRETOKEN_CHUNK_BYTES)):
            ids, offsets = ragged.from_list_array(
                tokenizer_bc.value.encode(chunk["text"])
            )
            ids = np.insert(ids, offsets[1:], end_id)
            arrays = pack(ids)._asdict() | {
                "doc_ids": chunk["doc_id"].drop_null().to_numpy(),
                "doc_offsets": offsets + np.arange(len(offsets)),
            }
            yield [
                [
                    write_arrays(
                        folder, f"tokens-{partition_id:07d}-{chunk_idx:05d}", arrays
                    )
                ],
                [len(ids)],
            ]

    # Use the input partition id as the last range key so even duplicate rows can span partitions.
    texts = select_texts(docs, text_hash(), spark_partition_id().alias("origin"))
    ordered = texts.repartitionByRange("doc_id", "text_hash", "origin")
    ordered = ordered.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )
    written_files = store(
        map_batches(ordered, write_partition, "file string, n_ids long")
    )
    manifest = add_running_totals(written_files, [col("file")], {"end": col("n_ids")})
    start = (col("end") - col("n_ids")).alias("start")
    manifest.select("file", start, "n_ids").write.parquet(f"{folder}/manifest")
    release_materialized(written_files)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` offset in the full stream, and token `ids`."""
    folder = FileSystem(spark, folder).absolute(folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(f"{folder}/{entry['file']}", entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = max(
        manifest.count() // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    schema = "doc_id long, start long, ids array<int>"
    return map_batches(
        manifest.repartitionByRange(n_partitions, "start"), read_partition, schema
    )


def _read_file(path: str, file_start: int) -> Iterator[Columns]:
    arrays = mmap_arrays(path)
    packed = PackedIds(*map(arrays.get, PackedIds._fields))
    offsets = arrays["doc_offsets"]
    null_doc_ids = pa.nulls(len(offsets) - 1 - len(arrays["doc_ids"]), pa.int64())
    doc_ids = pa.concat_arrays([null_doc_ids, pa.array(arrays["doc_ids"])])
    for start_doc, end_doc in pairwise(
        ragged.find_run_offsets(offsets[:-1] // _READ_BATCH_IDS)
    ):
        bounds = offsets[start_doc : end_doc + 1]
        ids = unpack(packed, bounds[0], bounds[-1]).view(np.int32)
        starts = file_start + bounds[:-1]
        yield doc_ids[start_doc:end_doc], starts, ragged.to_list_array(
            ids, bounds - bounds[0]
        )
