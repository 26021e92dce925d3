"""Incremental file ingestion with Structured Streaming."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Cap the micro-batch size to limit the progress lost if a query stops while processing a backlog.
_BATCH_BYTES = 256 * 2**30


def arriving_files(spark: SparkSession, **options: object) -> DataStreamReader:
    """Return a stream reader for all new files, with options such as `maxBytesPerTrigger`.

    By default Spark silently skips files more than a week older than the newest one it has seen.
    `maxFileAge` is raised so late-arriving files with their original modification time are read.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", _BATCH_BYTES)
    return spark.readStream.option("maxFileAge", "36500d").options(**options)
