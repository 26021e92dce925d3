"""Restore a delivery from an archive table that stores one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    create_map,
    floor,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from smeltery.schemas import BRONZE_SCHEMAS
from smeltery.sources.extracts import Delivery
from smeltery.sources.filesystem import FileSystem

_PART_COLUMNS = ("target_table", "file", "part")


def restore_delivery(
    archive: DataFrame,
    output_dir: str,
    tables: Sequence[str] = tuple(BRONZE_SCHEMAS),
    lines_per_part: int = 250_000,
) -> Delivery:
    """Write archived lines as CSV files to a new `output_dir`, ready to be loaded.

    `archive` has one row per line, with `file_name`, `line_no`, `target_table` and `line_text`.
    Each file becomes a folder of part files, so large files are not written by a single task.
    The original header (line 1) is preserved, and a header is generated for each part without one.
    """
    table_lines = archive.filter(col("target_table").isin(*tables))
    lines = table_lines.withColumn("part", floor(col("line_no") / lines_per_part))
    is_header = col("line_no") == 1
    parts = lines.groupBy("target_table", "file_name", "part").agg(
        bool_or(is_header).alias("present")
    )
    new_headers = (
        parts.filter("not present")
        .drop("present")
        .withColumn("line_text", _csv_header())
    )
    (
        lines.unionByName(new_headers.withColumn("line_no", lit(1)))
        .repartition("target_table", "file_name", "part")
        .withColumn("file", _safe_folder_name(col("file_name")))
        .sortWithinPartitions(*_PART_COLUMNS, ~is_header, "line_no")
        .select(*_PART_COLUMNS, "line_text")
        .write.partitionBy(*_PART_COLUMNS)
        .text(output_dir)
    )
    delivery = Delivery(
        output_dir, {table: f"target_table={table}" for table in tables}
    )
    fs = FileSystem(archive.sparkSession, output_dir)
    for table in tables:
        fs.make_folder(delivery.path(table))
    return delivery


def _csv_header() -> Column:
    headers = [
        text
        for name, schema in BRONZE_SCHEMAS.items()
        for text in (name, ",".join(schema.names))
    ]
    return create_map(*map(lit, headers))[col("target_table")]


def _safe_folder_name(path: Column) -> Column:
    """Build a portable, unique folder name from the file name's safe prefix and a path hash."""
    prefix = regexp_extract(substring_index(path, "/", -1), r"[A-Za-z0-9._-]{0,80}", 0)
    return concat_ws("-", prefix, F.hex(xxhash64(path)))
