"""Register stored tables as Spark SQL views."""

from collections import defaultdict

from smeltery.sources.partitioning import ByMonth
from smeltery.sources.table import PARTITION_COLUMN, Table

MONTH_COLUMN = "order_month"
# Derive the month from the file path, so Spark can prune files without opening them.
_FILE_MONTH_EXPR = f"try_cast(regexp_extract(_metadata.file_path, '{PARTITION_COLUMN}=([0-9]+)/[^/]*$') as int)"


def update_view(table: Table, schema_name: str, view_name: str) -> None:
    """Create or replace a view over the table's current data, or drop it if the table does not exist.

    For tables partitioned by month, the view has an extra `order_month` column in yyyyMM format.
    Filtering on it reads only the matching partitions.
    """
    qualified_name = f"`{schema_name}`.`{view_name}`"
    if table.exists():
        table.spark.sql(f"create schema if not exists `{schema_name}`")
        table.spark.sql(
            f"create or replace view {qualified_name} as {' union all '.join(_build_select_queries(table))}"
        )
    else:
        table.spark.sql(f"drop view if exists {qualified_name}")


def _build_select_queries(table: Table) -> list[str]:
    """Build separate SELECT queries for the table's own folders and attached external folders."""
    schema = table.schema
    folder_groups = defaultdict(list)
    for folder, label in table.folders().items():
        parent = (
            table.path
            if folder.startswith(f"{table.path}/")
            else folder.rpartition("/")[0]
        )
        folder_groups[parent, label is not None].append(
            folder.removeprefix(f"{parent}/")
        )

    def build_select(source: str, partitioned: bool) -> str:
        columns = [f"`{name}`" for name in schema.names]
        if isinstance(table.partitioning, ByMonth):
            date_column = table.partitioning.column
            month_expr = (
                _FILE_MONTH_EXPR
                if partitioned
                else f"year({date_column}) * 100 + month({date_column})"
            )
            columns.append(f"{month_expr} as {MONTH_COLUMN}")
        return f"select {', '.join(columns)} from {source}"

    if not folder_groups:
        null_columns = (
            f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in schema
        )
        return [
            build_select(
                f"(select {', '.join(null_columns)} where false)", partitioned=False
            )
        ]
    return [
        build_select(f"parquet.`{parent}/{{{','.join(relative_paths)}}}`", partitioned)
        for (parent, partitioned), relative_paths in folder_groups.items()
    ]
