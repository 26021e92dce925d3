"""Helpers for running vectorized code on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, pairwise
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import smeltery
from smeltery.llm.common import ragged
from smeltery.session import session_settings
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.scratch import materialize, new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]
Schema = str | StructType

# Intermediate arrays use tens of times as much memory as the input text.
CHUNK_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()
# Maps each `map_batches` result to its source DataFrame and the transform applied to that source.
_map_lineage: WeakKeyDictionary[DataFrame, tuple[DataFrame, Callable]] = (
    WeakKeyDictionary()
)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    package_dir = Path(smeltery.__file__).parent
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = new_scratch_path(spark, "library") + ".zip"
    FileSystem(spark, path).create_file(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: Schema
) -> DataFrame:
    """Apply `function` to each partition. It must yield the columns of `schema`, in order.

    If `df` is the direct, uncached result of `map_batches`, both steps are fused into one Python
    worker. Otherwise Spark would start a worker per step for every task and keep them all alive.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    can_fuse = df in _map_lineage and df.storageLevel == StorageLevel.NONE
    source_df, upstream_transform = _map_lineage[df] if can_fuse else (df, iter)

    def transform_batches(batches: Batches) -> Batches:
        for columns in function(upstream_transform(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    def run_task(batches: Batches) -> Batches:
        yield from transform_batches(batches)
        # Workers are reused, so release unused memory rather than hold it while idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    ship_library(df.sparkSession)
    mapped_df = source_df.mapInArrow(run_task, spark_schema)
    _map_lineage[mapped_df] = source_df, transform_batches
    return mapped_df


def map_texts(
    texts: DataFrame,
    function: Callable[[pa.Array], Columns],
    result_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the `result_schema` columns `function` computes."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in pieces(batches, chunk_bytes):
            yield [*chunk.drop_columns("text").columns, *function(chunk["text"])]

    passthrough_fields = texts.drop("text").schema.fields
    return map_batches(
        texts,
        process_partition,
        StructType(passthrough_fields + StructType.fromDDL(result_schema).fields),
    )


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[Batches], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Group rows by the integer column `key` and apply `function` to each group's batch iterator.

    Many small groups share one Arrow batch, which is far cheaper than sending one batch per group.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in groups(batches, key):
            yield from function(group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def pieces(
    batches: Batches, chunk_size: int = CHUNK_BYTES, column: str = "text"
) -> Batches:
    """Split batches into chunks of up to `chunk_size` bytes or items of `column`, plus one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_offsets = ragged.lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(ragged.find_run_offsets(row_offsets // chunk_size)):
            yield batch.slice(start, end - start)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split an array of texts into size-bounded chunks using `pieces`."""
    return (
        chunk["text"]
        for chunk in pieces([pa.record_batch({"text": texts})], chunk_bytes)
    )


def groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Group consecutive rows by the non-null integer `key`, with one batch iterator per group."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(ragged.find_run_offsets(batch[key].to_numpy()))
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete shuffle files on completion rather than on JVM GC."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage to survive executor loss, and delete its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)
