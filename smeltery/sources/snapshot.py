"""Read snapshot folders, which store each raw table as an already typed `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import SNAPSHOT_SCHEMAS
from smeltery.sources.arrivals import arriving_files


def snapshot_path(folder: str, table: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SNAPSHOT_SCHEMAS[table]).parquet(
        snapshot_path(folder, table)
    )


def stream_snapshot(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Read a table as a file stream, with options such as `maxBytesPerTrigger`."""
    # File streams require a folder or a glob, so wrap the name in a glob to support a single file.
    pattern = snapshot_path(folder, f"{{{table}}}")
    return (
        arriving_files(spark, **options)
        .schema(SNAPSHOT_SCHEMAS[table])
        .parquet(pattern)
    )
