"""Read and parse CSV extracts from the source systems.

Each extract file starts with a header line. Every comma is a delimiter, quotes are literal
characters, lines end in LF or CRLF, and fields map to the declared columns by position.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.functions.logic import any_of
from smeltery.functions.parsing import parse_strictly
from smeltery.functions.text import null_if_empty

Reader = DataFrameReader | DataStreamReader

# Relative path of each table's source extract, without the extension.
EXTRACT_FILES = {
    schemas.CUSTOMERS: "source_crm/cust_info",
    schemas.PRODUCTS: "source_crm/prd_info",
    schemas.SALES: "source_crm/sales_details",
    schemas.DEMOGRAPHICS: "source_erp/cust_az12",
    schemas.LOCATIONS: "source_erp/loc_a101",
    schemas.CATEGORIES: "source_erp/px_cat_g1v2",
}

REJECT_SCHEMA = schemas.build_schema(
    source_file=schemas.TEXT, line_text=schemas.TEXT, reason=schemas.TEXT
)

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class Delivery:
    """A folder of extracts, each in one or more numbered files that may be compressed.

    `patterns` overrides the default glob pattern per table, relative to `folder`.
    """

    folder: str
    patterns: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the glob pattern for a table's source files."""
        default_pattern = EXTRACT_FILES[table] + "*.{csv,csv.gz,csv.bz2}"
        return f"{self.folder}/{self.patterns.get(table, default_pattern)}"


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read and parse the CSV files at `path` in a single scan with no shuffle."""
    return parse_lines(read_lines(spark, path), schema)


def read_lines(
    spark: SparkSession,
    path: str,
    reader_factory: Callable[[SparkSession], Reader] = lambda s: s.read,
) -> DataFrame:
    """Read all lines at `path`, including headers. `reader_factory` may return a stream reader.

    Lines are read as text because Spark's CSV reader accepts malformed values, fails a whole file
    on a very wide line, and treats the first non-blank line as the header. Each task reads one
    split of one file, so a header is the first row of a partition where `starts_file` is true.
    """
    lines = reader_factory(_clone_session_without_file_packing(spark)).text(
        path, **_READ_OPTIONS
    )
    return lines.select(
        col("_metadata.file_path").alias("source_file"),
        (col("_metadata.file_block_start") == 0).alias("starts_file"),
        col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a batch or streaming micro-batch from `read_lines` into one row per data line.

    Valid rows have the typed columns of `schema`, with empty fields as null, and a null `reason`.
    Rejected rows populate the `REJECT_SCHEMA` columns, with `reason` set to the first failed
    check: 'field_count', 'bad_value' or 'too_long'. Headers and blank lines are dropped.
    """
    line = col("line_text")
    fields = col("_fields")
    raw_columns = {
        name: null_if_empty(get(fields, i)) for i, name in enumerate(schema.names)
    }
    typed_columns = {
        column.name: parse_strictly(col(column.name), column.dataType)
        for column in schema
    }
    is_rejected = col("reason").isNotNull()
    is_first_in_partition = (
        monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    )
    return (
        lines.withColumn("_first", is_first_in_partition)
        .filter(~(col("_first") & col("starts_file")))
        .withColumn("line_text", _strip_trailing_cr(line))
        .filter(trim(line) != "")
        .withColumn("_fields", split(line, ","))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reason", _reject_reason(fields, schema))
        .select(
            *schema.names,
            when(is_rejected, _source_file_path(col("source_file"))).alias(
                "source_file"
            ),
            when(is_rejected, line).alias("line_text"),
            "reason",
        )
    )


def _reject_reason(fields: Column, schema: StructType) -> Column:
    bad_value_checks = [lit(False)]
    too_long_checks = [lit(False)]
    for position, column in enumerate(schema):
        if column.dataType == schemas.TEXT:
            too_long_checks.append(length(column.name) > schemas.MAX_TEXT_LENGTH)
        else:
            bad_value_checks.append(
                col(column.name).isNull() & (get(fields, position) != "")
            )
    return (
        when(size(fields) != len(schema), "field_count")
        .when(any_of(bad_value_checks), "bad_value")
        .when(any_of(too_long_checks), "too_long")
    )


def _clone_session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a clone of the session that never packs multiple files into one partition.

    File scans keep using the settings of the session that created them.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    split_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _source_file_path(path: Column) -> Column:
    """Strip trailing part segments so a folder of part files is reported as one source file."""
    return regexp_replace(path, r"(/part[-=][^/]*)+$", "")
