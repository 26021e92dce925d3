"""Streaming sinks that write to warehouse tables without data loss or duplicates across restarts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.session import session_settings
from smeltery.sources.table import BatchId, Table

# Every state partition is checkpointed after each batch, so use few partitions for small state.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
# Use RocksDB: the default state store lives on the executor heap, which unbounded state outgrows.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class ContinuousLoad:
    """A load that writes micro-batches to `table` via `handle` and checkpoints under the table path.

    After a restart, the last batch may be replayed with the same rows and batch ID.
    `settings` apply to this query only. `task_bytes` caps the input size per task when `drain`
    processes a file backlog, for streams that hold a task's rows in memory.
    """

    stream: DataFrame
    table: Table
    handle: Callable[[DataFrame, BatchId], object]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    task_bytes: int | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the load, with a trigger such as `processingTime="5 minutes"`."""
        self.table.create()
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .foreachBatch(self._handle_batch)
        )
        with session_settings(self.stream.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the table's rows."""
        with session_settings(self.stream.sparkSession, self._split_settings()):
            self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _split_settings(self) -> dict[str, str]:
        """Return the split size config, which file sources read from the session, not the query."""
        if self.task_bytes is None:
            return {}
        max_partition_bytes = self.stream.sparkSession._jconf.filesMaxPartitionBytes()
        return {
            "spark.sql.files.maxPartitionBytes": str(
                min(self.task_bytes, max_partition_bytes)
            )
        }

    def _handle_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so a fresh stream is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.handle(batch_df, BatchId(query_id, batch_number))


def sync_aggregate_to_table(aggregate_df: DataFrame, table: Table) -> ContinuousLoad:
    """Return a load that overwrites `table` with a low-cardinality streaming aggregate on each batch."""
    return ContinuousLoad(
        aggregate_df,
        table,
        lambda batch_df, _: table.overwrite(batch_df),
        "complete",
        SMALL_STATE_CONF,
    )
