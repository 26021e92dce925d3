"""SparkSession setup. The library also works with an externally created session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # With thousands of shuffle partitions Spark reports average block sizes, which hides skew
    # from adaptive query execution unless skewed blocks are tracked individually.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A full load generates several hundred classes, and Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_DEFAULTS = {
    # Allow files of a few megabytes to be split across all local cores.
    "spark.sql.files.openCostInBytes": "512k",
    # On a local disk, listing monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

_shared_conf_lock = Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_restore_stacks: dict[tuple[SparkSession, str], ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("smeltery").config(map=_DEFAULTS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_DEFAULTS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting that multiple threads may need concurrently.

    The override is reference-counted: the last thread to exit restores the previous value.
    """
    ref_key = spark, key
    with _shared_conf_lock:
        if not _conf_ref_counts[ref_key]:
            _conf_restore_stacks[ref_key] = ExitStack()
            _conf_restore_stacks[ref_key].enter_context(
                session_settings(spark, {key: value})
            )
        _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        with _shared_conf_lock:
            _conf_ref_counts[ref_key] -= 1
            if not _conf_ref_counts[ref_key]:
                del _conf_ref_counts[ref_key]
                _conf_restore_stacks.pop(ref_key).close()
