"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are durable. Instead, each
write goes to a new folder, and a numbered JSON commit file then lists the folders that make up
the table. A failed load leaves the table unchanged, concurrent readers are unaffected, and no
data is renamed or deleted. Each table assumes a single writer at a time.
"""

import datetime as dt
import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from smeltery.operators.joins import estimate_input_bytes
from smeltery.operators.shaping import conform_to_schema, create_literal_df
from smeltery.session import shared_setting
from smeltery.sources.filesystem import FileSystem
from smeltery.sources.partitioning import ByHash, Partitioning

# Maps each Parquet folder to its partition label, or to None for unpartitioned data.
PartitionFolders = dict[str, str | None]

PARTITION_COLUMN = "table_part"

# Shuffle before writing if the file count would otherwise grow by more than this factor.
_MAX_FILE_GROWTH = 3
# Number of partitions a task writes concurrently before it falls back to sorting by partition.
_MAX_OPEN_FILES = 32
# Spark falls back to sorting when this limit is reached, not when it is exceeded.
_MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class TableNotFoundError(LookupError):
    """Raised when a table was never created or has been dropped."""

    sql_state = "42P01"


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed, with the metrics collected during the write."""

    folders: PartitionFolders
    rows: int
    metrics: dict[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class BatchId:
    """Idempotency key for a write, such as a micro-batch that may be replayed after a restart."""

    source: str
    number: int


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: PartitionFolders = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A Parquet table at `path`. If `schema` is omitted, it must exist and its stored schema is used."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        on_commit: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self.partitioning = partitioning
        self._declared_schema = schema
        self._on_commit = on_commit
        self._seen = _Commit()

    @property
    def schema(self) -> StructType:
        """The schema that rows are conformed to on write."""
        return self._declared_schema or StructType.fromJson(self._current().schema)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._last_commit().schema is not None

    def create(self) -> "Table":
        """Create an empty table if it does not already exist."""
        last_commit = self._last_commit()
        if last_commit.schema is None:
            self._commit(last_commit, {})
        return self

    def drop(self) -> None:
        """Drop the table without deleting its files."""
        self._save(_Commit(self._last_commit().number + 1))

    def attach(self, parquet_path: str) -> None:
        """Replace the table's contents with external Parquet data, without copying it."""
        source_fs = FileSystem(self.spark, parquet_path)
        if not source_fs.exists(parquet_path):
            raise FileNotFoundError(parquet_path)
        self._commit(self._last_commit(), {source_fs.absolute(parquet_path): None})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the table; later commits do not affect the result.

        If `partitions` is given, folders that cannot contain their rows are pruned.
        """
        folders = self._current().folders
        return self.read_folders(
            folders if partitions is None else _prune_folders(folders, partitions)
        )

    def read_days(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Read an inclusive date range from a table partitioned by month."""
        months_df = self.read(self.partitioning.labels_between(start_date, end_date))
        return months_df.filter(
            col(self.partitioning.column).between(start_date, end_date)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders, such as those of a staged write."""
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def folders(self) -> PartitionFolders:
        """Return the data folders of the current commit."""
        return dict(self._current().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of `df`, which must have the partitioning column."""
        return [
            label for (label,) in df.select(self._layout().label()).distinct().collect()
        ]

    def is_clustered(self, df: DataFrame) -> bool:
        """Return whether `df` can skip the write shuffle without producing many small files.

        This evaluates the partitioning column. The result only affects how the rows are written.
        """
        assignments = df.select(spark_partition_id(), self._layout().label()).toDF(
            "task", PARTITION_COLUMN
        )
        num_files, num_tasks, num_partitions, max_files_per_task = (
            assignments.distinct()
            .withColumn("width", count("*").over(Window.partitionBy("task")))
            .agg(
                count("*"),
                count_distinct("task"),
                count_distinct(PARTITION_COLUMN),
                F.max("width"),
            )
            .first()
        )
        file_limit = _MAX_FILE_GROWTH * (
            max(num_tasks, len(df.inputFiles())) + num_partitions
        )
        return num_files <= file_limit and (max_files_per_task or 0) <= _MAX_OPEN_FILES

    def new_folder(self) -> str:
        """Return a unique path for a new data folder within the table."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def stage(
        self, df: DataFrame, clustered: bool = False, **metrics: Column
    ) -> StagedWrite:
        """Write `df` without committing it, evaluating aggregate `metrics` in the same pass.

        A partitioned write needs a shuffle, in which Spark splits partitions too large for one
        task. Set `clustered` to skip the shuffle when each task holds only a few partitions.
        """
        return self._stage(df, self._layout(), clustered, metrics)

    def publish(self, staged: StagedWrite) -> None:
        """Commit a staged write, replacing the table's contents."""
        self._commit(self._last_commit(), staged.folders)
        self._grow_if_full(staged)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        staged = self.stage(df)
        self.publish(staged)
        return staged.rows

    def append(self, staged: StagedWrite, batch_id: BatchId | None = None) -> None:
        """Append a staged write, unless `batch_id` has already been committed."""
        last_commit = self._last_commit()
        if batch_id is None or batch_id.number > last_commit.last_batches.get(
            batch_id.source, -1
        ):
            self._commit(last_commit, last_commit.folders | staged.folders, batch_id)

    def rewrite_partitions(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
        clustered: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying `transform`, leaving other files untouched.

        Attached unpartitioned data also passes through `transform` and is partitioned on write.
        `validate` receives the full resulting table before the commit and may raise to abort it.
        `clustered` applies to the transformed rows; see `stage`.
        """
        last_commit = self._current()
        replaced = _prune_folders(last_commit.folders, partitions)
        staged = StagedWrite({}, 0)
        if partitions:
            staged = self.stage(transform(self.read_folders(replaced)), clustered)
        retained = {
            folder: label
            for folder, label in last_commit.folders.items()
            if folder not in replaced
        }
        if validate:
            validate(self.read_folders(retained | staged.folders))
        if partitions:
            self._commit(last_commit, retained | staged.folders)
            self._grow_if_full(staged)

    def _layout(self) -> Partitioning | None:
        if self.partitioning is None:
            return None
        return self.partitioning.as_stored(
            filter(None, self._last_commit().folders.values())
        )

    def _stage(
        self, df: DataFrame, layout: Partitioning | None, clustered: bool, metrics: dict
    ) -> StagedWrite:
        folder = self.new_folder()
        output_df = conform_to_schema(df, self.schema)
        is_partitioned = layout is not None and not (
            isinstance(layout, ByHash) and layout.buckets == 1
        )
        if is_partitioned:
            output_df = output_df.withColumn(PARTITION_COLUMN, layout.label())
            output_df = (
                output_df
                if clustered
                else output_df.hint("rebalance", PARTITION_COLUMN)
            )
        metric_values = _write_with_metrics(
            output_df, folder, {"rows": count(lit(1)), **metrics}
        )
        folders: PartitionFolders = {folder: None}
        if is_partitioned:
            folders = {
                p: p.rpartition("=")[2]
                for p in self._files.matches(f"{folder}/{PARTITION_COLUMN}=*")
            }
        return StagedWrite(folders, metric_values.pop("rows"), metric_values)

    def _grow_if_full(self, staged: StagedWrite) -> None:
        """Increase the bucket count if the median bucket just written is over twice the target size.

        The table must double before it is rebucketed again, so the amortized cost per row is constant.
        """
        if not isinstance(self.partitioning, ByHash) or not staged.folders:
            return
        layout = self._layout()
        sizes = sorted(map(self._files.size, staged.folders))
        median_size = sizes[(len(sizes) - 1) // 2]
        if median_size > 2 * layout.bucket_bytes:
            new_layout = layout.sized_for(estimate_input_bytes(self.read()))
            if new_layout.buckets > layout.buckets:
                self._commit(
                    self._current(),
                    self._stage(self.read(), new_layout, False, {}).folders,
                )

    def _last_commit(self) -> _Commit:
        """Return the latest commit, listing commit files only if the cached one is stale or missing."""
        cached_path, next_path = (
            self._commit_path(self._seen.number + offset) for offset in (0, 1)
        )
        if not self._files.exists(cached_path) or self._files.exists(next_path):
            path = self._files.last_match(f"{self.path}/commits/*.json")
            self._seen = (
                _Commit(**json.loads(self._files.read_text(path)))
                if path
                else _Commit()
            )
        return self._seen

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _current(self) -> _Commit:
        last_commit = self._last_commit()
        if last_commit.schema is None:
            raise TableNotFoundError(f"there is no table at {self.path}")
        return last_commit

    def _commit(
        self,
        last_commit: _Commit,
        folders: PartitionFolders,
        batch_id: BatchId | None = None,
    ) -> None:
        last_batches = last_commit.last_batches | (
            {batch_id.source: batch_id.number} if batch_id else {}
        )
        self._save(
            _Commit(
                last_commit.number + 1, self.schema.jsonValue(), folders, last_batches
            )
        )

    def _save(self, commit: _Commit) -> None:
        self._files.create_text(
            self._commit_path(commit.number), json.dumps(asdict(commit))
        )
        self._seen = commit
        if self._on_commit:
            self._on_commit(self)


def stage_split(
    df: DataFrame, condition: Column, folder: str, **metrics: Column
) -> tuple[StagedWrite, StagedWrite]:
    """Split `df` on `condition` in one pass and return the staged false and true rows, in that order.

    `df` must have the columns of both target tables. Both staged writes carry the same
    `metrics`, which are evaluated over all rows.
    """
    count_exprs = {
        "false": count_if(~col(PARTITION_COLUMN)),
        "true": count_if(PARTITION_COLUMN),
    }
    metric_values = _write_with_metrics(
        df.withColumn(PARTITION_COLUMN, condition), folder, count_exprs | metrics
    )
    row_counts = {flag: metric_values.pop(flag) for flag in count_exprs}

    def build_staged_write(flag: str) -> StagedWrite:
        folders: PartitionFolders = (
            {f"{folder}/{PARTITION_COLUMN}={flag}": None} if row_counts[flag] else {}
        )
        return StagedWrite(folders, row_counts[flag], metric_values)

    return build_staged_write("false"), build_staged_write("true")


def _prune_folders(
    folders: PartitionFolders, partitions: Collection[str]
) -> PartitionFolders:
    """Return the folders that may contain rows from any of the given partitions."""
    selected_labels = {None, *partitions} if partitions else set()
    return {
        folder: label for folder, label in folders.items() if label in selected_labels
    }


def _write_with_metrics(
    df: DataFrame, folder: str, metrics: dict[str, Column]
) -> dict[str, object]:
    """Write `df` to a new folder, partitioned by `PARTITION_COLUMN` if present, and return the metrics.

    Metrics are observed in the write stage, so each task is counted once even if it is retried.
    Concurrent file writers avoid Spark's default of sorting each task's entire input first.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    with shared_setting(
        df.sparkSession, _MAX_OPEN_FILES_CONF_KEY, str(_MAX_OPEN_FILES + 1)
    ):
        observed_df.write.parquet(
            folder,
            partitionBy=PARTITION_COLUMN if PARTITION_COLUMN in df.columns else None,
        )
    return dict(observation.get)
