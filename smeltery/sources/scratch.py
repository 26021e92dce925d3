"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.filesystem import FileSystem, TemporaryFolder

_app_scratch_folders: dict[str, str] = {}
_step_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _app_scratch_folders:
        _app_scratch_folders[shared_dir] = create_temp_folder(spark).path
    return f"{_app_scratch_folders[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder in shared storage.

    Use it as a context manager for large intermediate data that no result depends on.
    """
    shared_dir = get_shared_folder(spark)
    return TemporaryFolder(FileSystem(spark, shared_dir), shared_dir, "smeltery-")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, truncating its lineage.

    The result is backed by Parquet, so it has a known size for join planning and supports pruning.
    """
    folder = create_temp_folder(df.sparkSession)
    df.write.parquet(f"{folder.path}/step")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/step"
    )
    _step_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again.

    Other DataFrames are ignored. Unreleased results are deleted when the application exits.
    """
    for df in dfs:
        if df in _step_folders:
            _step_folders.pop(df).remove()


@contextmanager
def short_lived_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` wrapper whose results are released when the block exits."""
    materialized_dfs: list[DataFrame] = []

    def materialize_temp(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    try:
        yield materialize_temp
    finally:
        release_materialized(*materialized_dfs)
