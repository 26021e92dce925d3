"""Helpers for building inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.jobs.definitions import get_sql_definition
from smeltery.operators.shaping import create_literal_df
from smeltery.schemas import BRONZE_SCHEMAS, SNAPSHOT_SCHEMAS
from smeltery.sources.extracts import EXTRACT_FILES


def make_df(spark, schema, rows):
    """Create a DataFrame from rows and a StructType or DDL string schema."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_literal_df(spark, rows, parsed_schema)


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df, *columns):
    """Return the result of `collect_rows` as a Counter for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.select("*", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_sales_row(
    order="SO1", product="P1", customer=1, day=20240110, amount=10, quantity=1, price=10
):
    """Build a raw sales row whose ship and due dates equal its order date."""
    return (order, product, customer, day, day, day, amount, quantity, price)


def write_parquet(path, schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_snapshot(snapshot_dir, **tables):
    """Write a Parquet snapshot and return its path. Unspecified tables are written empty."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        write_parquet(
            Path(snapshot_dir) / f"{name}.parquet", schema, tables.get(name, [])
        )
    return str(snapshot_dir)


def write_delivery(output_dir, line_ending="\n", **lines_by_table):
    """Write all six CSV extracts with headers and the given lines, and return the directory."""
    for name, schema in BRONZE_SCHEMAS.items():
        path = Path(output_dir) / f"{EXTRACT_FILES[name]}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        text = "".join(
            line + line_ending
            for line in [",".join(schema.names), *lines_by_table.get(name, [])]
        )
        path.write_bytes(text.encode())
    return str(output_dir)


def connect_duckdb(snapshot_dir, *definition_names):
    """Return a DuckDB connection with views for the snapshot tables and named SQL definitions."""
    connection = duckdb.connect()
    for name in SNAPSHOT_SCHEMAS:
        connection.sql(f"create view {name} as from '{snapshot_dir}/{name}.parquet'")
    for name in definition_names:
        connection.sql(f"create view {name} as {get_sql_definition(name)}")
    return connection


def assert_matches_definition(df, snapshot_dir, definition_name):
    """Assert that columns, types and rows match the named SQL definition run on the snapshot."""
    connection = connect_duckdb(snapshot_dir)
    actual = connection.from_arrow(df.toArrow())
    expected = connection.sql(get_sql_definition(definition_name))
    assert actual.columns == expected.columns, f"{actual.columns} != {expected.columns}"
    assert actual.types == expected.types, f"{actual.types} != {expected.types}"
    actual_rows, expected_rows = (
        sorted(r.fetchall(), key=_non_float_sort_key) for r in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or row == _approx_row(
            expected_row
        ), f"{row} != {expected_row}"


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _approx_row(row):
    return tuple(
        pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row
    )
